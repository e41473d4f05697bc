"""Forecast a year of monthly new patient counts for each payer state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    make_date,
    month,
    sequence,
    sqrt,
    when,
)

from claimtrail.operators.cohort import drop_nulls
from claimtrail.operators.progression import min_on_index_date

# Periods counted per state and month, as inclusive ranges of years before the forecast year.
_PERIODS = {
    "num_of_new_patients": (0, 0),
    "latest": (1, 1),
    "recent": (1, 2),
    "earlier": (3, 4),
    "oldest": (4, 4),
    "history": (1, 4),
}
# Prior strengths: the patient count at which an observed ratio gets half the weight. 100 implies
# an expected 10% yearly drift in a state's share, and 400 implies 5% seasonality and growth.
_DRIFT_PRIOR = 100
_PATTERN_PRIOR = 400


def forecast_new_patients(cohort: DataFrame, year: int) -> DataFrame:
    """Return actual and forecast new patient counts per state and month of ``year``.

    A single state's monthly counts are too noisy to carry forward. The forecast takes the previous
    year's total, applies the historical growth rate, and allocates it by each state's historical
    share and the pooled seasonality. It then adjusts for the state's latest year and its own
    seasonality. Every ratio is shrunk towards 1, more strongly for small counts (a gamma-Poisson
    estimate). The forecast uses no data from ``year`` onwards.
    """
    state_col = "vendor_payer_state"
    month_col = "month_start"

    # The windows process only twelve rows per state, regardless of the number of patients.
    def window_sum(period: str, *partition_cols: str) -> Column:
        return F.sum(period).over(Window.partitionBy(*partition_cols))

    def shrink_ratio(
        observed: Column, expected: Column, prior: int = _PATTERN_PRIOR
    ) -> Column:
        return (observed + prior) / (expected + prior)

    # Skip growth if the data starts partway through the four-year lookback, which would inflate it.
    yearly_change = sqrt(shrink_ratio(window_sum("recent"), window_sum("earlier")))
    growth = when(window_sum("oldest") > 0, yearly_change).otherwise(1)
    baseline = (
        window_sum("history", state_col)
        / greatest(window_sum("history"), lit(1))
        * window_sum("latest")
    )
    drift = shrink_ratio(window_sum("latest", state_col), baseline, _DRIFT_PRIOR)
    seasonality = shrink_ratio(
        window_sum("history", month_col), window_sum("history") / 12
    )
    state_seasonality = shrink_ratio(
        col("history"), window_sum("history", state_col) / 12 * seasonality
    )
    forecast = (baseline / 12 * growth * drift * seasonality * state_seasonality).alias(
        "forecast"
    )
    return _monthly_counts(cohort, year).select(
        state_col, month_col, "num_of_new_patients", forecast
    )


def _monthly_counts(cohort: DataFrame, year: int) -> DataFrame:
    """Count new patients in each of ``_PERIODS``, for every month and state seen before ``year``."""
    new_patients = (
        drop_nulls(cohort, "patient_id", "service_from_date")
        .groupBy("patient_id")
        .agg(
            (year - F.year(F.min("service_from_date"))).alias("years_ago"),
            month(F.min("service_from_date")).alias("month"),
            min_on_index_date(col("vendor_payer_state")).alias("vendor_payer_state"),
        )
    )

    def count_in_period(min_years_ago: int, max_years_ago: int) -> Column:
        in_period = (col("month") == col("each_month")) & col("years_ago").between(
            min_years_ago, max_years_ago
        )
        return F.sum(when(in_period, col("count")).otherwise(0))

    month_start = make_date(lit(year), "each_month", lit(1)).alias("month_start")
    return (
        drop_nulls(new_patients, "vendor_payer_state")
        .groupBy("vendor_payer_state", "years_ago", "month")
        .count()
        .withColumn("each_month", explode(sequence(lit(1), lit(12))))
        .groupBy("vendor_payer_state", month_start)
        .agg(
            F.max("years_ago").alias("age"),
            *(
                count_in_period(*year_range).alias(period)
                for period, year_range in _PERIODS.items()
            ),
        )
        .filter(col("age") >= 1)
    )
