"""Filter claim lines to a cohort, compute index dates and flag lines.

A patient's *index date* is their earliest date in the input lines. Filter to the cohort first,
so that it reflects the first claim with a cohort code rather than the first claim of any kind.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, rank

from claimtrail.functions import Codes, any_listed, as_flag, is_listed
from claimtrail.operators.keyset import KeySet
from claimtrail.operators.skew import Lookup


def filter_by_codes(
    claims: DataFrame, codes: Codes, columns: Sequence[str] = ("diagnosis_code_1",)
) -> DataFrame:
    """Return the lines where any of ``columns`` matches one of ``codes``, each line once."""
    return claims.filter(any_listed(columns, codes))


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return rows.filter(
        reduce(operator.and_, (col(column).isNotNull() for column in columns))
    )


def patient_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null patient ids."""
    return drop_nulls(rows, "patient_id").select("patient_id").distinct()


def build_patient_lookup(patients: DataFrame) -> Lookup:
    """Build a lookup from one row per patient, adding the surrogate key ``patient_no``.

    Patient ids are long strings, so exploding lines is much cheaper with a numeric key.
    """
    return Lookup(patients.withColumn("patient_no", monotonically_increasing_id()))


def filter_by_patients(lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the lines whose patient is in ``patients``, which may contain duplicates."""
    return KeySet(patient_ids(patients)).select(lines)


def first_dates(lines: DataFrame, date: str = "service_from_date") -> DataFrame:
    """Return the earliest date for each patient with a dated line, keeping the column name."""
    return (
        drop_nulls(lines, "patient_id", date)
        .groupBy("patient_id")
        .agg(F.min(date).alias(date))
    )


def filter_by_patient_days(lines: DataFrame, days: DataFrame | KeySet) -> DataFrame:
    """Return the lines that match one of the distinct (patient, date) keys in ``days``."""
    return KeySet.of(days).select(lines)


def index_lines(
    lines: DataFrame, date: str = "service_from_date", first_days: KeySet | None = None
) -> DataFrame:
    """Return all lines on each patient's index date, including ties and duplicates.

    Pass the lines' precomputed ``first_dates`` as ``first_days`` to avoid an extra scan.
    """
    return filter_by_patient_days(lines, first_days or first_dates(lines, date))


def index_day_values(lines: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column``, including null, on each patient's ``index_date``.

    This is sufficient for index date reports and requires only one scan and no join.
    """
    first_seen = (
        drop_nulls(lines, "patient_id", "service_from_date")
        .groupBy("patient_id", column)
        .agg(F.min("service_from_date").alias("index_date"))
    )
    date_rank = rank().over(Window.partitionBy("patient_id").orderBy("index_date"))
    return (
        first_seen.withColumn("place", date_rank)
        .filter(col("place") == 1)
        .drop("place")
    )


def flag_days(
    lines: DataFrame, days: DataFrame | KeySet, flag_column: str
) -> DataFrame:
    """Set ``flag_column`` to 1 on lines that match a (patient, date) key in ``days``, else to 0."""
    return KeySet.of(days).flag(lines, flag_column)


def flag_metastatic(
    lines: DataFrame, codes: Codes, column: str = "diagnosis_code_2"
) -> DataFrame:
    """Add ``secondary_diagnosis``: 1 if ``column`` matches one of ``codes``, else 0."""
    return lines.withColumn("secondary_diagnosis", as_flag(is_listed(column, codes)))


def flag_medical(
    cohort: DataFrame, metastatic_codes: Codes, first_days: KeySet | None = None
) -> DataFrame:
    """Add ``first_diagnosis`` (the line is on the index date) and ``secondary_diagnosis``.

    Pass the cohort's precomputed ``first_dates`` as ``first_days`` to avoid an extra scan.
    """
    flagged = flag_days(cohort, first_days or first_dates(cohort), "first_diagnosis")
    return flag_metastatic(flagged, metastatic_codes)


def flag_pharmacy(
    pharmacy: DataFrame,
    cohort: DataFrame,
    metastatic_codes: Codes,
    keep_first_flag: bool = False,
) -> DataFrame:
    """Return the cohort patients' pharmacy lines with the same two flags as ``flag_medical``.

    Here ``first_diagnosis`` marks the date of a patient's first fill. That date doesn't depend on
    the cohort, so set ``keep_first_flag`` to reuse a flag computed for a larger cohort.
    """
    patient_keys = KeySet(patient_ids(cohort))
    fills = patient_keys.select(pharmacy)
    if not keep_first_flag:
        first_fills = first_dates(pharmacy, "date_of_service").join(
            patient_keys.facts, "patient_id"
        )
        fills = flag_days(fills, first_fills, "first_diagnosis")
    return flag_metastatic(fills, metastatic_codes, "diagnosis_code")
