"""Measure disease progression from first diagnosis to metastasis.

``cohort`` always refers to the cohort's lines with a ``secondary_diagnosis`` column, derived from
the claims or read from a saved flagged table. ``patient_milestones`` aggregates them to one row per
patient in a single shuffle. Most other operators here take that result as ``patients``.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    sqrt,
    struct,
    trim,
    try_divide,
    upper,
    when,
    year,
)

from claimtrail.arguments import require_range
from claimtrail.functions import Codes, complete_months, ever, is_listed
from claimtrail.operators.cohort import drop_nulls, patient_ids
from claimtrail.operators.counts import ensure_grand_total_row

INTERVAL_COLUMNS = {
    "patient_id": "string",
    "first_diagnosis_date": "date",
    "secondary_diagnosis_date": "date",
    "month_difference": "decimal(38,2)",
}
STAGE_COLUMNS = ("num_cohort", "num_metastatic", "num_later", "num_progressed")
FLAG_COLUMNS = ("num_first", "num_secondary", "num_both")


def patient_milestones(cohort: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``index_date``, ``metastasis_date``, ``metastatic`` and ``extra_aggs`` per patient.

    Lines with a null date still add the patient to the result and can still set ``metastatic``.
    """
    is_metastatic = col("secondary_diagnosis") == 1
    return (
        drop_nulls(cohort, "patient_id")
        .groupBy("patient_id")
        .agg(
            F.min("service_from_date").alias("index_date"),
            F.min(when(is_metastatic, col("service_from_date"))).alias(
                "metastasis_date"
            ),
            ever(is_metastatic).alias("metastatic"),
            *extra_aggs,
        )
    )


def broad_milestones(broad_cohort: DataFrame, cohort_codes: Codes) -> DataFrame:
    """Compute ``first_broad_date`` and ``in_cohort`` for each patient in ``broad_cohort``.

    The same shuffle computes the ``patient_milestones`` columns from cohort lines only.
    """
    in_cohort = is_listed("diagnosis_code_1", cohort_codes)
    service_date = col("service_from_date")
    lines = broad_cohort.withColumn("broad_date", service_date).withColumns(
        {
            "in_cohort": in_cohort,
            "service_from_date": when(in_cohort, service_date),
            "secondary_diagnosis": when(in_cohort, col("secondary_diagnosis")),
        }
    )
    return patient_milestones(
        lines,
        F.min("broad_date").alias("first_broad_date"),
        ever(col("in_cohort")).alias("in_cohort"),
    )


def min_on_index_date(value: Column) -> Column:
    """Aggregate: the minimum non-null value on the group's earliest date, else null."""
    service_date = col("service_from_date")
    sort_key = struct(
        service_date, value.isNull().alias("missing"), value.alias("value")
    )
    return F.min(when(service_date.isNotNull(), sort_key))["value"]


def coverage_on_index_date() -> Column:
    """Aggregate: the normalized insurance type on the group's earliest date, else 'UNKNOWN'."""
    trimmed = trim("vendor_type_coverage")
    coverage = when(trimmed != "", upper(trimmed))
    return coalesce(min_on_index_date(coverage), lit("UNKNOWN"))


def any_on_index_date(condition: Column) -> Column:
    """Aggregate: whether any line on the group's earliest date meets the condition."""
    service_date = col("service_from_date")
    return coalesce(
        F.min(when(condition, service_date)) == F.min(service_date), lit(False)
    )


def metastatic_at_index() -> Column:
    """Return whether a milestones row's metastasis date equals its index date. Never null."""
    return coalesce(col("metastasis_date") == col("index_date"), lit(False))


def at_risk(patients: DataFrame) -> DataFrame:
    """Return at-risk patients: those who have an index date and are not metastatic on it."""
    return drop_nulls(patients, "index_date").filter(~metastatic_at_index())


def interval_columns() -> list[Column]:
    """Return expressions that project a milestones row to the ``INTERVAL_COLUMNS`` schema."""
    columns = [
        col("patient_id"),
        col("index_date"),
        col("metastasis_date"),
        _months_to_metastasis(),
    ]
    return [
        column.cast(data_type).alias(name)
        for column, (name, data_type) in zip(columns, INTERVAL_COLUMNS.items())
    ]


def intervals(patients: DataFrame) -> DataFrame:
    """Return index date, metastasis date and complete months between, for patients with both."""
    return drop_nulls(patients, "metastasis_date").select(*interval_columns())


def _months_to_metastasis() -> Column:
    return complete_months("index_date", "metastasis_date")


def _stage_counts(months: int) -> dict[str, Column]:
    require_range("months", months, 0)
    return {
        "cohort": F.count("*"),
        "metastatic": count_if("metastatic"),
        "not_metastatic_at_index": count_if(col("metastatic") & ~metastatic_at_index()),
        "progressed": count_if(_months_to_metastasis() > months),
    }


def funnel_counts(patients: DataFrame, months: int = 6) -> DataFrame:
    """Count patients in four nested stages, ending with progression after more than ``months``."""
    stages = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            count.alias("num_of_patients"),
        )
        for stage_no, (stage, count) in enumerate(
            _stage_counts(months).items(), start=1
        )
    ]
    return patients.agg(array(*stages).alias("stages")).select(inline("stages"))


def stage_columns(months: int = 6) -> list[Column]:
    """Return the funnel count aggregates over milestones rows, named by ``STAGE_COLUMNS``."""
    return [
        count.alias(name)
        for name, count in zip(STAGE_COLUMNS, _stage_counts(months).values())
    ]


def funnel_breakdown(cohort: DataFrame, months: int = 6) -> DataFrame:
    """Compute the funnel by index year and insurance type at index; null keys mark subtotals."""
    patients = drop_nulls(
        patient_milestones(cohort, coverage_on_index_date().alias("coverage")),
        "index_date",
    )
    keys = ["index_year", "coverage"]
    cube = patients.withColumn("index_year", year("index_date")).cube(*keys)
    return ensure_grand_total_row(cube.agg(*stage_columns(months)), keys, STAGE_COLUMNS)


def compare_at_baseline(
    cohort: DataFrame, characteristics: Mapping[str, Column]
) -> DataFrame:
    """Compare the distributions of per-patient aggregates between two at-risk groups.

    The groups are patients with a later metastasis date and patients without one.
    """
    characteristic_structs = [
        struct(lit(name).alias("characteristic"), value.cast("string").alias("value"))
        for name, value in characteristics.items()
    ]
    counts = (
        at_risk(
            patient_milestones(
                cohort, array(*characteristic_structs).alias("described")
            )
        )
        .select(inline("described"), "metastasis_date")
        .groupBy("characteristic", "value")
        .agg(
            F.count("metastasis_date").alias("num_metastatic"),
            count_if(isnull("metastasis_date")).alias("num_other"),
        )
    )
    p_metastatic, p_other = (
        try_divide(
            count_column, F.sum(count_column).over(Window.partitionBy("characteristic"))
        )
        for count_column in ("num_metastatic", "num_other")
    )
    pooled_stddev = sqrt(
        (p_metastatic * (1 - p_metastatic) + p_other * (1 - p_other)) / 2
    )
    return counts.withColumns(
        {
            "share_metastatic": p_metastatic,
            "share_other": p_other,
            "standardized_difference": try_divide(
                p_metastatic - p_other, pooled_stddev
            ),
        }
    )


def threshold_sweep(patients: DataFrame, max_months: int = 24) -> DataFrame:
    """Count progressed patients at each threshold, in complete months and in 30-day periods.

    Patients are pre-aggregated by both durations, and the thresholds are applied to that histogram.
    """
    require_range("max_months", max_months, 0)
    periods = ceil(datediff("metastasis_date", "index_date") / 30)
    histogram = (
        drop_nulls(patients, "metastasis_date")
        .groupBy(_months_to_metastasis().alias("months"), periods.alias("periods"))
        .count()
    )
    # A zero-count row ensures every threshold appears even if no patient has progressed.
    zero_row = patients.sparkSession.range(0, 1, 1, 1).select(lit(0).alias("count"))

    def sum_above(duration_column: str) -> Column:
        exceeds_threshold = col(duration_column) > col("threshold_months")
        return F.sum(when(exceeds_threshold, col("count")).otherwise(0))

    return (
        histogram.unionByName(zero_row, allowMissingColumns=True)
        .withColumn("threshold_months", explode(sequence(lit(0), lit(max_months))))
        .groupBy("threshold_months")
        .agg(
            sum_above("months").alias("num_by_months"),
            sum_above("periods").alias("num_by_days"),
        )
    )


def progressed_after_baseline(
    lines: DataFrame, cohort_codes: Codes, metastatic_codes: Codes, days: int = 180
) -> DataFrame:
    """Return patients first coded as metastatic more than ``days`` after their baseline.

    The baseline is the date of their first line with a non-metastatic second diagnosis. Lines with
    a null second diagnosis are ignored. The metastasis must be on a line with a cohort code.
    """
    service_date = col("service_from_date")
    is_metastatic = is_listed("diagnosis_code_2", metastatic_codes)
    in_cohort = is_listed("diagnosis_code_1", cohort_codes)
    return (
        drop_nulls(lines, "patient_id", "service_from_date", "diagnosis_code_2")
        .groupBy("patient_id")
        .agg(
            F.min(when(~is_metastatic, service_date)).alias("baseline"),
            F.min(when(is_metastatic & in_cohort, service_date)).alias(
                "metastasis_date"
            ),
        )
        .filter(datediff("metastasis_date", "baseline") > days)
        .select("patient_id")
    )


def metastatic_indexed_by(patients: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return metastatic patients whose index date is null or on or before ``cutoff``."""
    within_cutoff = isnull("index_date") | (col("index_date") <= lit(cutoff))
    return patients.filter(col("metastatic") & within_cutoff).select("patient_id")


def flag_aggregates() -> list[Column]:
    """Return the ``FLAG_COLUMNS`` aggregates: whether any line has each flag, and both at once."""
    is_first = col("first_diagnosis") == 1
    is_secondary = col("secondary_diagnosis") == 1
    conditions = [is_first, is_secondary, is_first & is_secondary]
    return [
        ever(condition).alias(name) for name, condition in zip(FLAG_COLUMNS, conditions)
    ]


def count_flags(flagged: DataFrame, per_patient: bool = False) -> DataFrame:
    """Count patients with each flag, and with both on one line, in a flagged table of any origin.

    Set ``per_patient`` if the input already holds ``flag_aggregates`` per non-null patient id.
    """
    if not per_patient:
        matching = flagged.filter("first_diagnosis = 1 OR secondary_diagnosis = 1")
        flagged = (
            drop_nulls(matching, "patient_id")
            .groupBy("patient_id")
            .agg(*flag_aggregates())
        )
    return flagged.agg(*(count_if(name).alias(name) for name in FLAG_COLUMNS))


def expected_medical_flags(patients: DataFrame) -> DataFrame:
    """Compute the expected ``count_flags`` result for the medical lines without flagging them."""
    return patients.agg(
        F.count("index_date").alias("num_first"),
        count_if("metastatic").alias("num_secondary"),
        count_if(metastatic_at_index()).alias("num_both"),
    )


def expected_pharmacy_flags(
    pharmacy: DataFrame, cohort: DataFrame, metastatic_codes: Codes
) -> DataFrame:
    """Count cohort patients with a dated fill, and those with a metastatic code on any fill."""
    per_patient = (
        drop_nulls(pharmacy, "patient_id")
        .groupBy("patient_id")
        .agg(
            F.min("date_of_service").alias("first_fill"),
            ever(is_listed("diagnosis_code", metastatic_codes)).alias("metastatic"),
        )
    )
    return per_patient.join(patient_ids(cohort), "patient_id").agg(
        F.count("first_fill").alias("num_first"),
        count_if("metastatic").alias("num_secondary"),
    )
