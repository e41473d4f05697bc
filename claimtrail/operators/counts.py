"""Count patients overall, by group, by diagnosis year and over rolling windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    min_by,
    sequence,
    trunc,
    when,
)

from claimtrail.arguments import require_range
from claimtrail.functions import Codes, is_listed, month_number
from claimtrail.operators.cohort import index_day_values, drop_nulls


def count_patients(
    lines: DataFrame, *group_by: Column | str, name: str = "num_of_patients"
) -> DataFrame:
    """Return the exact count of distinct non-null patient ids, optionally per ``group_by``."""
    return lines.groupBy(*group_by).agg(count_distinct("patient_id").alias(name))


def ensure_grand_total_row(
    subtotals: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Ensure that a cube or rollup has its grand total row, which Spark omits for empty input.

    The added row has null in all ``keys``, 0 in ``count_columns`` and null in any other measure.
    """
    zero_row = subtotals.sparkSession.range(0, 1, 1, 1).select(
        *(lit(0).alias(c) for c in count_columns)
    )
    measures = [
        F.max(column).alias(column)
        for column in subtotals.columns
        if column not in keys
    ]
    return (
        subtotals.unionByName(zero_row, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*measures)
    )


def active_patients(lines: DataFrame) -> DataFrame:
    """Count patients per ``year``. A patient is counted in every year in which they have a line."""
    year = F.year("service_from_date").alias("year")
    return count_patients(drop_nulls(lines, "service_from_date"), year)


def new_patients(index_dates: DataFrame) -> DataFrame:
    """Count patients per index ``year``, given the output of ``first_dates``."""
    by_year = index_dates.groupBy(F.year("service_from_date").alias("year"))
    return by_year.agg(count("*").alias("num_of_new_patients"))


def index_day_mix(
    lines: DataFrame, column: str, by_year: bool = False, name: str = "num_of_patients"
) -> DataFrame:
    """Count patients by ``column`` on their index date, once for each distinct value they have."""
    year_columns = [F.year("index_date").alias("year")] if by_year else []
    return (
        index_day_values(lines, column)
        .groupBy(*year_columns, column)
        .agg(count("*").alias(name))
    )


def index_line_counts(lines: DataFrame) -> DataFrame:
    """Count each patient's lines on their index date, including duplicates."""
    by_patient_day = drop_nulls(lines, "patient_id", "service_from_date").groupBy(
        "patient_id", "service_from_date"
    )
    index_date_count = min_by("count", "service_from_date").alias("num_of_claims")
    return by_patient_day.count().groupBy("patient_id").agg(index_date_count)


def service_dates(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Union dated medical and pharmacy lines as patient, ``service_date`` and primary diagnosis."""
    visits = medical.select(
        "patient_id", col("service_from_date").alias("service_date"), "diagnosis_code_1"
    )
    fills = pharmacy.select("patient_id", col("date_of_service").alias("service_date"))
    return drop_nulls(
        visits.unionByName(fills, allowMissingColumns=True),
        "patient_id",
        "service_date",
    )


def new_patients_with_history(
    medical: DataFrame,
    pharmacy: DataFrame,
    cohort_codes: Codes,
    washout_days: int = 180,
) -> DataFrame:
    """Count new patients per year, and those with any claim over ``washout_days`` before index.

    Patients without that history may be prevalent cases that only recently entered the data.
    """
    in_cohort = is_listed("diagnosis_code_1", cohort_codes)
    patients = (
        service_dates(medical, pharmacy)
        .groupBy("patient_id")
        .agg(
            F.min(when(in_cohort, col("service_date"))).alias("index_date"),
            F.min("service_date").alias("first_seen"),
        )
    )
    return (
        drop_nulls(patients, "index_date")
        .groupBy(F.year("index_date").alias("year"))
        .agg(
            count("*").alias("num_of_new_patients"),
            count_if(datediff("index_date", "first_seen") > washout_days).alias(
                "num_with_history"
            ),
        )
    )


def trailing_patients(cohort: DataFrame, months: int = 12) -> DataFrame:
    """Count patients with any line, and with a metastatic line, in each trailing ``months`` window.

    Each active month starts a span that ends at the patient's next active month or when it leaves
    the window. Spans don't overlap, so they can be summed without a distinct count. They are
    aggregated before being exploded into months.
    """
    require_range("months", months, 1)
    patient_months = (
        drop_nulls(cohort, "patient_id", "service_from_date")
        .groupBy("patient_id", trunc("service_from_date", "month").alias("month"))
        .agg(F.max("secondary_diagnosis").alias("metastatic"))
    )
    month = month_number("month")
    metastatic_month = when(col("metastatic") == 1, month)
    later_months_window = (
        Window.partitionBy("patient_id")
        .orderBy(desc("month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def span_length(start_month: Column) -> Column:
        return least(F.min(start_month).over(later_months_window) - month, lit(months))

    spans = patient_months.select(
        "month",
        span_length(month).alias("span"),
        (span_length(metastatic_month) * col("metastatic")).alias("metastatic_span"),
    )
    offset = explode(sequence(lit(0), greatest("span", "metastatic_span") - 1))

    def count_in_span(span_column: str) -> Column:
        return F.sum(when(col("offset") < col(span_column), col("count")).otherwise(0))

    return (
        spans.groupBy(*spans.columns)
        .count()
        .withColumn("offset", offset)
        .groupBy(add_months("month", "offset").alias("month_start"))
        .agg(
            count_in_span("span").alias("num_of_patients"),
            count_in_span("metastatic_span").alias("num_metastatic"),
        )
    )


def new_patients_as_of(lines: DataFrame) -> DataFrame:
    """Count new patients per ``index_year`` as of the end of each year in which lines arrived.

    A patient's index year is valid from one of their delivery years until the next. These
    validity periods are aggregated first, so the input to the window and explode has at most one
    row per (``since``, ``until``, ``index_year``) combination.
    """
    deliveries = (
        drop_nulls(lines, "patient_id", "service_from_date", "vendor_received_date")
        .groupBy("patient_id", F.year("vendor_received_date").alias("since"))
        .agg(F.year(F.min("service_from_date")).alias("first_year"))
    )
    delivery_window = Window.partitionBy("patient_id").orderBy("since")
    periods = deliveries.select(
        "since",
        lead("since").over(delivery_window).alias("until"),
        F.min("first_year").over(delivery_window).alias("index_year"),
    )
    as_of = col("as_of_year")
    return (
        periods.groupBy(*periods.columns)
        .count()
        .withColumn("years", collect_set("since").over(Window.partitionBy()))
        .withColumn("as_of_year", explode("years"))
        .filter((as_of >= col("since")) & (isnull("until") | (as_of < col("until"))))
        .groupBy("as_of_year", "index_year")
        .agg(F.sum("count").alias("num_of_new_patients"))
    )
