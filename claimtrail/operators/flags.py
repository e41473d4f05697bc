"""Validate the flags in an externally produced pharmacy table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from claimtrail.functions import Codes, as_flag, is_listed
from claimtrail.operators.cohort import first_dates, flag_days

FLAGS = ("first_diagnosis", "secondary_diagnosis")


def with_expected_flags(flagged: DataFrame, metastatic_codes: Codes) -> DataFrame:
    """Add each flag's expected value as ``right_<flag>``, recomputed from the input rows."""
    first_fills = first_dates(flagged, "date_of_service")
    return flag_days(flagged, first_fills, "right_first_diagnosis").withColumn(
        "right_secondary_diagnosis",
        as_flag(is_listed("diagnosis_code", metastatic_codes)),
    )


def is_wrong(flag: str) -> Column:
    return ~col(flag).eqNullSafe(col(f"right_{flag}"))


def count_errors(audited: DataFrame) -> DataFrame:
    """Return stored and expected patient counts, along with error counts, for each ``flag``."""
    conditions = {}
    for flag in FLAGS:
        stored = col(flag)
        expected = col(f"right_{flag}")
        conditions |= {
            f"{flag}_stored": stored == 1,
            f"{flag}_right": expected == 1,
            f"{flag}_false": (stored == 1) & (expected == 0),
            f"{flag}_missed": (stored == 0) & (expected == 1),
            f"{flag}_invalid": stored.isNull() | ~stored.isin(0, 1),
            f"{flag}_wrong": is_wrong(flag),
        }

    def count_matching_patients(column: str) -> Column:
        return count_if(isnotnull("patient_id") & (col(column) > 0))

    def summarize_flag(flag: str) -> Column:
        error_kinds = ("false", "missed", "invalid")
        return struct(
            lit(flag).alias("flag"),
            count_matching_patients(f"{flag}_stored").alias("num_stored"),
            count_matching_patients(f"{flag}_right").alias("num_recounted"),
            *(
                zeroifnull(F.sum(f"{flag}_{kind}")).alias(f"num_{kind}_rows")
                for kind in error_kinds
            ),
            count_matching_patients(f"{flag}_wrong").alias("num_patients_affected"),
        )

    return (
        audited.groupBy("patient_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .agg(array(*map(summarize_flag, FLAGS)).alias("flags"))
        .select(inline("flags"))
    )
