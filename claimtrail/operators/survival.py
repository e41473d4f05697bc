"""Time-to-event analysis with right censoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    make_date,
    product,
    sequence,
    sqrt,
    try_divide,
    when,
    year,
)

from claimtrail.functions import Codes, as_flag, is_listed
from claimtrail.operators.cohort import drop_nulls
from claimtrail.operators.progression import at_risk, patient_milestones


def follow_up(
    medical: DataFrame, cohort_codes: Codes, metastatic_codes: Codes, *aggs: Column
) -> DataFrame:
    """Return the milestones of at-risk patients, with ``duration_days`` and an ``event`` flag.

    Follow-up ends at metastasis, or is censored at the last claim line with any diagnosis. Lines
    outside the cohort are used only for censoring: the extra ``aggs`` see their dates as null.
    """
    in_cohort = is_listed("diagnosis_code_1", cohort_codes)
    is_metastatic = in_cohort & is_listed("diagnosis_code_2", metastatic_codes)
    lines = drop_nulls(medical, "service_from_date").withColumns(
        {
            "seen": col("service_from_date"),
            "service_from_date": when(in_cohort, col("service_from_date")),
            "secondary_diagnosis": as_flag(is_metastatic),
        }
    )
    return at_risk(
        patient_milestones(lines, F.max("seen").alias("last_seen"), *aggs)
    ).withColumns(
        {
            "duration_days": datediff(
                coalesce("metastasis_date", "last_seen"), "index_date"
            ),
            "event": isnotnull("metastasis_date"),
        }
    )


def kaplan_meier(
    patients: DataFrame, group_cols: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Estimate each group's Kaplan-Meier ``survival`` curve, one row per event or censoring time.

    ``effective_at_risk`` is the effective sample size of the weighted risk set. Patients are
    pre-aggregated by day, so the ordered windows process one row per day of follow-up regardless
    of the number of patients.
    """
    weight = col(weight_col) if weight_col else lit(1)
    daily_totals = patients.groupBy(*group_cols, "duration_days").agg(
        F.sum(weight).alias("ending"),
        F.sum(weight * weight).alias("ending_squared"),
        F.sum(when(col("event"), weight).otherwise(0)).alias("num_events"),
    )
    group_window = Window.partitionBy(*group_cols)
    risk_set_window = group_window.orderBy(desc("duration_days"))
    num_at_risk = F.sum("ending").over(risk_set_window)
    daily_survival = 1 - col("num_events") / col("num_at_risk")
    return daily_totals.select(
        *group_cols,
        "duration_days",
        num_at_risk.alias("num_at_risk"),
        (F.pow(num_at_risk, 2) / F.sum("ending_squared").over(risk_set_window)).alias(
            "effective_at_risk"
        ),
        "num_events",
    ).withColumn(
        "survival", product(daily_survival).over(group_window.orderBy("duration_days"))
    )


def yearly_rates(patients: DataFrame) -> DataFrame:
    """Compute time at risk and incidence rates per calendar ``year`` from ``follow_up`` output.

    Time at risk starts the day after the index date. Rates are per 100 person-years.
    """
    risk_periods = patients.filter(col("duration_days") > 0).select(
        date_add("index_date", 1).alias("first"),
        date_add("index_date", "duration_days").alias("last"),
        "event",
    )
    year_start = make_date("year", lit(1), lit(1))
    year_end = make_date("year", lit(12), lit(31))
    days_at_risk = datediff(least("last", year_end), greatest("first", year_start)) + 1
    rate = 100 * col("num_events") / col("person_years")
    ci_factor = exp(try_divide(lit(1.96), sqrt("num_events")))
    return (
        risk_periods.withColumn("year", explode(sequence(year("first"), year("last"))))
        .groupBy("year")
        .agg(
            count("*").alias("num_at_risk"),
            (F.sum(days_at_risk) / 365.25).alias("person_years"),
            count_if(col("event") & (col("last") <= year_end)).alias("num_events"),
        )
        .withColumns(
            {"rate": rate, "rate_low": rate / ci_factor, "rate_high": rate * ci_factor}
        )
    )
