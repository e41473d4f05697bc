"""Column expressions for normalizing, matching and flagging diagnosis, procedure and drug codes."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    overlay,
    regexp_replace,
    upper,
    when,
)

# A code list: literals, or a single-column DataFrame if too large to inline in the query plan.
Codes = Sequence[str] | DataFrame


def _validate_codes(codes: Sequence[str]) -> list[str]:
    """Reject an empty list (silently matches nothing) or a bare string (matches its characters)."""
    if isinstance(codes, str):
        raise TypeError(f"Expected a list of codes, got the single string {codes!r}")
    if not codes:
        raise ValueError("The code list is empty")
    return list(codes)


def is_listed(code: Column | str, codes: Codes) -> Column:
    """Check whether the code exactly matches one of ``codes``. Returns null for a null code."""
    column = col(code) if isinstance(code, str) else code
    return column.isin(
        codes if isinstance(codes, DataFrame) else _validate_codes(codes)
    )


def any_listed(columns: Sequence[Column | str], codes: Codes) -> Column:
    """Check whether any column matches one of ``codes``, even if other columns are null."""
    return reduce(operator.or_, (is_listed(column, codes) for column in columns))


def matches_any(column: str, patterns: Sequence[str]) -> Column:
    """Check whether the code matches any of the LIKE ``patterns``. Returns null for a null code."""
    return reduce(
        operator.or_,
        (col(column).like(pattern) for pattern in _validate_codes(patterns)),
    )


def clean_code(code: Column | str) -> Column:
    """Normalize a code to uppercase ASCII letters and digits, e.g. ' c78.7' becomes 'C787'."""
    return upper(regexp_replace(code, "[^A-Za-z0-9]", ""))


def all_clean(*columns: str) -> Column:
    """Check whether all codes in these string or array columns are already normalized.

    Nearly all claim lines pass, and this check is several times cheaper than normalizing each code.
    """
    return concat_ws("", *columns).rlike(r"\A[A-Z0-9]*+\z")


def drug_code_forms(code: Column | str) -> Column:
    """Return an array of a National Drug Code (NDC) and its zero-padded variants.

    Billing pads a 10-digit NDC to 11 digits with a zero before the labeler, product or package
    segment. The segment can't be inferred from the digits, so all three variants are included.
    """
    padded = [overlay(code, lit("0"), position, 0) for position in (1, 6, 10)]
    variants = array_distinct(array(code, *padded))
    return when(length(code) == 10, variants).otherwise(array(code))


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def ever(condition: Column) -> Column:
    """Aggregate to true if any row in the group meets the condition. Never returns null."""
    return coalesce(bool_or(condition), lit(False))
