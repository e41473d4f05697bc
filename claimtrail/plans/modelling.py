"""Modelling jobs: risk scores, hazard ratios, segmentation, forecasts and adjusted comparisons."""

import datetime
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, struct

from claimtrail.codes import SURGERY_CODE, THYROID, StudyCodes
from claimtrail.models import flow, forecast, hazards, matching, outcomes, risk
from claimtrail.models.features import coded_history
from claimtrail.models.segments import segment_patients
from claimtrail.operators.cohort import build_patient_lookup, patient_ids
from claimtrail.operators.comorbidity import additional_diagnoses
from claimtrail.operators.progression import any_on_index_date
from claimtrail.operators.survival import follow_up
from claimtrail.plans.terms import STUDY_CTES_SQL, Study
from claimtrail.sources.claims import Claims


def progression_risk(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    train_through: str = "2018-07-01",
    horizon_days: int = 730,
) -> DataFrame:
    """Score recently diagnosed patients' risk of metastasis within ``horizon_days``.

    A logistic regression is trained on patients indexed up to ``train_through`` and scores those
    indexed later. Features use only claims up to each patient's index date. ``label`` is the
    observed outcome. Patients who are metastatic at baseline are excluded.
    """
    study = Study(spark, data_dir, codes)
    cutoff = datetime.date.fromisoformat(train_through)
    return risk.score_progression(
        study.patients(), study.medical, study.pharmacy, cutoff, horizon_days
    )


def uncoded_metastasis_score(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Score each cohort patient's likelihood of metastasis from their procedures and drugs.

    A high ``score`` with ``label`` 0 suggests a metastasis that was treated but never coded.
    Diagnoses are not used as features, and all scores are out-of-sample.
    """
    study = Study(spark, data_dir, codes)
    return risk.score_uncoded(study.patients(), study.medical, study.pharmacy)


def progression_hazard_ratios(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    recent_after: str = "2018-07-01",
) -> DataFrame:
    """Fit a Cox model of time to metastasis and return hazard ratios for four baseline covariates.

    The covariates are surgery, Medicare coverage, any second diagnosis, and an index date after
    ``recent_after``. A ratio above 1 means faster progression with the other three held constant.
    Follow-up is defined as in ``metastasis_free_survival``.
    """
    study = Study(spark, data_dir, codes)
    covariates = {
        "surgery": any_on_index_date(col("procedure_code") == SURGERY_CODE),
        "medicare": any_on_index_date(col("vendor_type_coverage") == "MEDICARE"),
        "second_code": any_on_index_date(isnotnull("diagnosis_code_2")),
        "recent": F.min("service_from_date")
        > lit(datetime.date.fromisoformat(recent_after)),
    }
    covariate_columns = [expr.alias(name) for name, expr in covariates.items()]
    survival_data = follow_up(
        study.medical, codes.primary, study.metastatic_codes, *covariate_columns
    )
    hazard_ratios = [
        struct(lit(name).alias("factor"), lit(math.exp(coef)).alias("hazard_ratio"))
        for name, coef in hazards.cox_coefficients(
            survival_data, list(covariates)
        ).items()
    ]
    return spark.tvf.inline(array(*hazard_ratios))


def patient_segments(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    segments: int = 5,
    num_of_codes: int = 50,
) -> DataFrame:
    """Cluster cohort patients into ``segments`` groups by comorbidity using k-means.

    Features are indicators for the ``num_of_codes`` most frequent additional diagnoses. Segment
    numbers are arbitrary but deterministic across runs.
    """
    study = Study(spark, data_dir, codes)
    patients = build_patient_lookup(patient_ids(study.cohort_lines()))
    diagnoses = additional_diagnoses(study.medical, patients)
    return segment_patients(patients, diagnoses, segments, num_of_codes)


def new_patient_forecast(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    year: int = 2021,
) -> DataFrame:
    """Forecast monthly new patient counts by payer state for ``year``, using earlier years.

    Actual counts are returned with the forecast, so a past year can be used as a backtest.
    Patients are assigned to their payer state as of the index date.
    """
    return forecast.forecast_new_patients(
        Study(spark, data_dir, codes).cohort_lines(), year
    )


def matched_controls(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    caliper: float = 0.05,
) -> DataFrame:
    """Match treated metastatic patients to untreated controls by propensity score.

    Matched pairs give a less biased comparison than the full groups. ``propensity`` is estimated
    from claims before the metastasis date. Pairs have the same metastasis year and scores that
    differ by at most ``caliper``. Unmatched patients have a null ``partner_id``.
    """
    study = Study(spark, data_dir, codes)
    history = coded_history(study.medical, study.pharmacy)
    propensities = matching.treatment_propensity(
        study.metastasis_dates(), study.fills(), history
    )
    return matching.match_pairs(propensities, caliper)


def therapy_outcome_comparison(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    horizon_days: int = 730,
    min_patients: int = 5,
    pool: bool = False,
) -> DataFrame:
    """Compare first-line regimens after metastasis by time to next treatment.

    Returns one row per regimen with the crude and weighted mean days, restricted to
    ``horizon_days``, and the difference from the most common regimen, with 95% confidence
    intervals. The weights adjust for treatment selection, but only on confounders recorded in the
    claims. Regimens with fewer than ``min_patients`` get crude estimates only; ``pool`` merges
    them into one arm. Lines with implausible dates are ignored.
    """
    study = Study(spark, data_dir, codes, plausible=True)
    history = coded_history(study.medical, study.pharmacy)
    treated = outcomes.first_therapy_lines(
        study.metastasis_dates(), study.fills(), history
    )
    return outcomes.compare_regimens(
        treated, history, horizon_days, min_patients=min_patients, pool=pool
    )


def therapy_flow_projection(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    steps: int = 24,
) -> DataFrame:
    """Project each therapy's share of newly treated patients per refill using a Markov chain.

    The observed transition probabilities between fills (continue, switch or discontinue) are
    applied ``steps`` times to the initial therapy distribution. 'STOPPED' is the absorbing state
    that patients enter after their last fill.
    """
    return flow.project_shares(
        flow.count_transitions(Study(spark, data_dir, codes).fills()), steps
    )


THERAPY_FLOW_PROJECTION_SQL = f"""{STUDY_CTES_SQL},
sequences AS (
    SELECT list_append(list(therapy ORDER BY fill_date), 'STOPPED') AS visited
    FROM (SELECT patient_id, fill_date, min(therapy) AS therapy FROM fills GROUP BY ALL)
    GROUP BY patient_id
),
moves AS (
    SELECT unnest(visited) AS source, unnest(list_append(visited[2:], 'STOPPED')) AS target
    FROM sequences
),
chances AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS chance
    FROM moves GROUP BY source, target
),
reached(step, state, share) AS (
    SELECT 0, visited[1], count(*) / (SELECT count(*) FROM sequences) FROM sequences GROUP BY 2
    UNION ALL
    SELECT step + 1, target, sum(share * chance) FROM reached JOIN chances ON state = source
    WHERE step < 24 GROUP BY ALL
),
grid AS (SELECT unnest(range(25))::INT AS step, source AS state FROM moves GROUP BY source)
SELECT step, state, coalesce(share, 0) AS share FROM grid LEFT JOIN reached USING (step, state)
"""
