"""Sensitivity analysis of the funnel under alternative interpretations of the claims."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from claimtrail.functions import (
    Codes,
    all_clean,
    any_listed,
    clean_code,
    ever,
    is_listed,
)
from claimtrail.operators.cohort import drop_nulls
from claimtrail.operators.progression import patient_milestones, stage_columns
from claimtrail.operators.quality import impossible_date
from claimtrail.sources.schemas import DIAGNOSIS_COLUMNS


class Scenario(NamedTuple):
    """Expressions that classify and date a medical line in one sensitivity scenario."""

    in_cohort: Column
    metastatic: Column
    date: Column


def funnel_per_scenario(
    medical: DataFrame, cohort_codes: Codes, metastatic_codes: Codes, months: int = 6
) -> DataFrame:
    """Compute the funnel on raw claims, with each of three adjustments, and with all three.

    All scenarios share one scan and one shuffle of the lines that match at least one scenario.
    """
    raw_codes = [col(column) for column in DIAGNOSIS_COLUMNS]
    cleaned_codes = [col("cleaned")[i] for i in range(len(raw_codes))]
    service_date = col("service_from_date")
    valid_date = when(impossible_date(), None).otherwise(service_date)

    def build_scenario(codes: Sequence[Column], date: Column) -> Scenario:
        in_cohort = is_listed(codes[0], cohort_codes)
        return Scenario(
            in_cohort, in_cohort & any_listed(codes[1:], metastatic_codes), date
        )

    scenarios = {
        "as_written": build_scenario(raw_codes[:2], service_date),
        "possible_dates": build_scenario(raw_codes[:2], valid_date),
        "cleaned_codes": build_scenario(cleaned_codes[:2], service_date),
        "any_further_code": build_scenario(raw_codes, service_date),
        "all_repairs": build_scenario(cleaned_codes, valid_date),
    }
    cleaned_array = when(all_clean(*DIAGNOSIS_COLUMNS), array(*raw_codes)).otherwise(
        array(*map(clean_code, raw_codes))
    )
    return (
        drop_nulls(medical, "patient_id")
        .filter(any_listed([raw_codes[0], clean_code(raw_codes[0])], cohort_codes))
        .withColumn("cleaned", cleaned_array)
        .groupBy("patient_id")
        .agg(
            array(*(_scenario_milestones(*item) for item in scenarios.items())).alias(
                "readings"
            )
        )
        .select(inline("readings"))
        .filter("in_cohort")
        .groupBy("reading")
        .agg(*stage_columns(months))
    )


def _scenario_milestones(name: str, scenario: Scenario) -> Column:
    return struct(
        lit(name).alias("reading"),
        ever(scenario.in_cohort).alias("in_cohort"),
        F.min(when(scenario.in_cohort, scenario.date)).alias("index_date"),
        F.min(when(scenario.metastatic, scenario.date)).alias("metastasis_date"),
        ever(scenario.metastatic).alias("metastatic"),
    )


def confirmed_milestones(cohort: DataFrame, days_apart: int = 30) -> DataFrame:
    """Compute milestones, requiring each diagnosis on two lines at least ``days_apart`` days apart.

    Patients with an unconfirmed metastasis are kept as non-metastatic. Milestone dates still come
    from the earliest lines.
    """
    service_date = col("service_from_date")

    def is_confirmed(date: Column) -> Column:
        return coalesce(datediff(F.max(date), F.min(date)) >= days_apart, lit(False))

    patients = patient_milestones(
        cohort,
        is_confirmed(service_date).alias("confirmed"),
        is_confirmed(when(col("secondary_diagnosis") == 1, service_date)).alias(
            "spread_confirmed"
        ),
    )
    metastasis_confirmed = col("spread_confirmed")
    return patients.filter("confirmed").select(
        "patient_id",
        "index_date",
        when(metastasis_confirmed, col("metastasis_date")).alias("metastasis_date"),
        metastasis_confirmed.alias("metastatic"),
    )


def merge_persons(patients: DataFrame, components: DataFrame) -> DataFrame:
    """Merge per-id milestones by person, using the output of ``linkage.connected_components``."""
    return (
        patients.join(
            components.withColumnRenamed("high", "patient_id"), "patient_id", "left"
        )
        .groupBy(coalesce("low", "patient_id").alias("person_id"))
        .agg(
            F.min("index_date").alias("index_date"),
            F.min("metastasis_date").alias("metastasis_date"),
            bool_or("metastatic").alias("metastatic"),
        )
    )
