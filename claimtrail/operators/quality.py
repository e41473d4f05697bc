"""Data quality checks and arrival lag metrics for delivered claim lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit, trunc, when

from claimtrail.functions.dates import EARLY_PLACEHOLDER
from claimtrail.sources.schemas import MEDICAL_SCHEMA, require_columns

VALID = "valid"
CHECKED_COLUMNS = (
    "patient_id",
    "service_from_date",
    "service_to_date",
    "vendor_received_date",
    "diagnosis_code_1",
    "vendorname",
)


def impossible_date() -> Column:
    """Return whether a line's service date is a placeholder or later than its received date."""
    date = col("service_from_date")
    return (date <= lit(EARLY_PLACEHOLDER)) | (date > col("vendor_received_date"))


def with_verdict(medical: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the line's first failed check, or 'valid' if none fail.

    Raises if a checked column is missing or has the wrong type.
    """
    require_columns(medical, {name: MEDICAL_SCHEMA[name] for name in CHECKED_COLUMNS})

    def is_null_or_empty(column: str) -> Column:
        return isnull(column) | (col(column) == "")

    service_date = col("service_from_date")
    validation_status = (
        when(is_null_or_empty("patient_id"), "no_patient")
        .when(service_date.isNull(), "no_date")
        .when(impossible_date(), "bad_date")
        .when(col("service_to_date") < service_date, "reversed_dates")
        .when(is_null_or_empty("diagnosis_code_1"), "no_diagnosis")
        .when(col("diagnosis_code_1").rlike("[^A-Z0-9.]"), "bad_diagnosis")
        .otherwise(VALID)
    )
    return medical.withColumn("verdict", validation_status)


def arrival_lags(medical: DataFrame) -> DataFrame:
    """Summarize arrival lag per vendor and service month.

    Reports total lines, lines received within 30 and 90 days, and the exact median lag (the lower
    median for an even count). The median is computed from a histogram of lag days, so a large
    vendor's lines are never sorted or collected.
    """
    group_keys = ["vendorname", "service_month"]
    histogram = (
        medical.withColumn("service_month", trunc("service_from_date", "month"))
        .withColumn("lag", datediff("vendor_received_date", "service_from_date"))
        .filter(col("lag") >= 0)
        .groupBy(*group_keys, "lag")
        .count()
    )
    window = Window.partitionBy(*group_keys)
    reaches_median = 2 * F.sum("count").over(window.orderBy("lag")) >= F.sum(
        "count"
    ).over(window)

    def count_within(days: int) -> Column:
        line_count = when(col("lag") <= days, col("count")).otherwise(0)
        return F.sum(line_count).alias(f"num_within_{days}")

    return (
        histogram.withColumn("half_way", reaches_median)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("num_of_lines"),
            count_within(30),
            count_within(90),
            F.min(when(col("half_way"), col("lag"))).alias("median_lag_days"),
        )
    )
