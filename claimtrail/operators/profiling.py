"""Profile each vendor's feed for missing values, volumes and corrections."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    percentile,
    product,
    sequence,
    sqrt,
    struct,
    trim,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from claimtrail.arguments import require_range
from claimtrail.functions import month_number
from claimtrail.functions.dates import EARLY_PLACEHOLDER
from claimtrail.operators.cohort import drop_nulls
from claimtrail.operators.deliveries import LINE_KEY

# Maps each output count to the column checked for changes between versions of a line.
CORRECTABLE_COLUMNS = {
    "num_resent": "vendor_received_date",
    "num_other_patient": "patient_id",
    "num_other_date": "service_from_date",
    "num_other_diagnosis": "diagnosis_code_2",
    "num_other_charge": "total_claim_charge_amount_vendor",
}


def count_missing_values(lines: DataFrame, by: str) -> DataFrame:
    """Group on ``by`` and count rows, nulls and blank strings or arrays in every other column."""

    def column_stats(name: str, dtype: str) -> Column:
        is_blank = lit(False)
        if dtype == "string":
            is_blank = trim(name) == ""
        elif dtype.startswith("array"):
            is_blank = array_size(name) == 0
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("num_of_rows"),
            (count("*") - count(name)).alias("num_null"),
            count_if(is_blank).alias("num_blank"),
        )

    stats = array(
        *(column_stats(name, dtype) for name, dtype in lines.dtypes if name != by)
    )
    return lines.groupBy(by).agg(stats.alias("columns")).select(by, inline("columns"))


def monthly_volumes(
    medical: DataFrame,
    tolerance: float = 2.0,
    lookback_months: int = 12,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Count lines per vendor and received month, flagging volume anomalies in ``alert``.

    Every vendor is reported through the month of ``as_of``, which defaults to the latest month with
    data from any vendor. ``usual_lines`` is the median of the vendor's previous ``lookback_months``
    non-empty months. An empty month always gets an alert. Any other month must deviate from the
    median by more than both a factor of ``tolerance`` and four Poisson standard deviations.
    """
    latest = F.max("month").over(Window.partitionBy()) if as_of is None else lit(as_of)
    monthly_counts = (
        drop_nulls(medical, "vendor_received_date")
        .groupBy("vendorname", trunc("vendor_received_date", "month").alias("month"))
        .count()
        .withColumn("end", add_months(trunc(latest, "month"), 1))
        .filter(col("month") < col("end"))
    )
    vendor_window = Window.partitionBy("vendorname").orderBy("month")
    next_active_month = coalesce(lead("month").over(vendor_window), "end")
    median = percentile("count", 0.5)
    is_active = col("later") == 0
    gap_filled = (
        monthly_counts.withColumns(
            {
                "silent": month_number(next_active_month) - month_number("month") - 1,
                "before": median.over(vendor_window.rowsBetween(-lookback_months, -1)),
                "so_far": median.over(
                    vendor_window.rowsBetween(1 - lookback_months, 0)
                ),
            }
        )
        .withColumn("later", explode(sequence(lit(0), "silent")))
        .select(
            "vendorname",
            add_months("month", "later").alias("received_month"),
            when(is_active, col("count")).otherwise(0).alias("num_of_lines"),
            when(is_active, col("before"))
            .otherwise(col("so_far"))
            .alias("usual_lines"),
        )
    )
    line_count = col("num_of_lines")
    baseline = col("usual_lines")
    is_significant = F.abs(line_count - baseline) > 4 * sqrt(baseline)
    alert = (
        when(line_count == 0, "missing")
        .when(is_significant & (line_count > tolerance * baseline), "surge")
        .when(is_significant & (line_count * tolerance < baseline), "drop")
    )
    return gap_filled.withColumn("alert", alert)


def count_corrections(medical: DataFrame) -> DataFrame:
    """Count each vendor's distinct claim lines, redelivered lines and changes by column.

    A line's versions are compared by 64-bit hashes, which Spark aggregates without sorting.
    """
    change_checks = {
        name: F.min(xxhash64(column)) != F.max(xxhash64(column))
        for name, column in CORRECTABLE_COLUMNS.items()
    }
    checks = {"num_repeated": count("*") > 1, **change_checks}
    return (
        drop_nulls(medical, *LINE_KEY)
        .groupBy(*LINE_KEY)
        .agg(*(check.alias(name) for name, check in checks.items()))
        .groupBy("vendorname")
        .agg(
            count("*").alias("num_of_lines"),
            *(count_if(name).alias(name) for name in checks)
        )
    )


def estimate_final_volumes(
    medical: DataFrame, as_of: datetime.date, months: int = 12
) -> DataFrame:
    """Return known and estimated final line counts per vendor and recent service month.

    The estimate applies the chain-ladder method to lines received through the month of ``as_of``.
    For each delay, sufficiently mature service months give the ratio of new to cumulative arrivals.
    A month's completeness is derived from the ratios for all delays greater than its age, up to the
    longest observed delay.
    """
    require_range("months", months, 1)
    raw_date = col("service_from_date")
    service_date = when(raw_date > lit(EARLY_PLACEHOLDER), raw_date)
    lag = month_number("vendor_received_date") - month_number(service_date)
    delay_counts = medical.groupBy(
        "vendorname",
        (month_number(lit(as_of)) - month_number(service_date)).alias("age"),
        when(lag < 0, 0).otherwise(lag).alias("delay"),
    ).count()
    age = col("age")
    delay = col("delay")
    elapsed = col("elapsed")

    def count_lines(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    periods = array_union(sequence(lit(0), lit(months - 1)), array(age, delay))
    period_counts = (
        delay_counts.withColumn("elapsed", explode(periods))
        .filter(elapsed >= 0)
        .groupBy("vendorname", "elapsed")
        .agg(
            count_lines((delay == elapsed) & (delay <= age)).alias("arrivals"),
            count_lines((age == elapsed) & (delay <= age)).alias("num_known"),
            count_lines(age == elapsed).alias("num_arrived"),
        )
    )
    vendor_window = Window.partitionBy("vendorname")
    arrivals = col("arrivals")
    num_known = col("num_known")
    cumulative_lines = (
        F.sum(arrivals - num_known).over(vendor_window.orderBy(elapsed)) + num_known
    )
    tail_window = vendor_window.orderBy(elapsed.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    completeness = coalesce(product("in_earlier").over(tail_window), lit(1.0))
    return (
        period_counts.withColumn(
            "in_earlier", 1 - try_divide(arrivals, cumulative_lines)
        )
        .withColumn(
            "completeness", when(F.sum(arrivals).over(vendor_window) > 0, completeness)
        )
        .filter(elapsed < months)
        .select(
            "vendorname",
            add_months(lit(as_of.replace(day=1)), -elapsed).alias("service_month"),
            "num_known",
            "completeness",
            try_divide(num_known, "completeness").alias("expected_lines"),
            "num_arrived",
        )
    )
