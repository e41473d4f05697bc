"""Column expressions for codes, dates, amounts and event runs. All are evaluated in the JVM."""

from claimtrail.functions.amounts import parse_charge, parse_signed_charge
from claimtrail.functions.codes import (
    Codes,
    all_clean,
    any_listed,
    as_flag,
    clean_code,
    drug_code_forms,
    ever,
    is_listed,
    matches_any,
)
from claimtrail.functions.dates import (
    complete_months,
    in_year_or_later,
    is_plausible,
    month_number,
)
from claimtrail.functions.runs import fold_runs

__all__ = [
    "Codes",
    "all_clean",
    "any_listed",
    "as_flag",
    "clean_code",
    "complete_months",
    "drug_code_forms",
    "ever",
    "fold_runs",
    "in_year_or_later",
    "is_listed",
    "is_plausible",
    "matches_any",
    "month_number",
    "parse_charge",
    "parse_signed_charge",
]
