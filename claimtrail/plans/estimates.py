"""Approximate aggregates and patient sampling for exploring the data before a full study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from claimtrail.codes import THYROID, StudyCodes
from claimtrail.operators import sketches
from claimtrail.plans.terms import Study
from claimtrail.session import run_concurrently
from claimtrail.sources.claims import Claims
from claimtrail.sources.workspace import Workspace


def approx_patient_counts(spark: SparkSession, data_dir: Claims) -> DataFrame:
    """Estimate distinct patients per primary diagnosis and year; null keys mark subtotals.

    A single scan estimates the size of every candidate cohort, usually to within 2%. Lines missing
    a patient ID, date or primary diagnosis are excluded.
    """
    return sketches.estimate_patients(Study(spark, data_dir).medical)


def approx_progression_quantiles(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Estimate the quartiles of the days from the index date to a later metastasis date.

    Use these to choose a late-progression threshold. Returns one row per index year plus an overall
    row with a null year. Right censoring biases recent years towards shorter intervals.
    """
    return sketches.estimate_gap_quartiles(Study(spark, data_dir, codes).patients())


def heavy_patient_ids(
    spark: SparkSession, data_dir: Claims, *, share: float = 0.01
) -> DataFrame:
    """Find patient IDs that account for more than ``share`` of the medical lines with an ID.

    These heavy hitters are placeholders for unidentified patients and skew per-patient metrics.
    Line counts are approximate, so the result may include IDs with a frequency as low as half of
    ``share``.
    """
    return sketches.find_heavy_hitter_ids(Study(spark, data_dir).medical, share)


def patient_panel_sample(
    spark: SparkSession,
    data_dir: Claims,
    *,
    share: float = 0.1,
    seed: int = 1,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save all medical and pharmacy lines for a random ``share`` of patients.

    Sampling by patient rather than by line keeps histories intact, so an analysis can be tested at
    a fraction of the cost. The sample is deterministic for a given ``seed``. Returns the saved row
    counts per patient.
    """
    workspace = workspace or Workspace.scratch(spark)
    study = Study(spark, data_dir)

    def save_and_count(claims: DataFrame, kind: str) -> DataFrame:
        sampled_claims = claims.filter(sketches.in_panel(share, seed))
        table = workspace.table(f"panel_{kind}_claims").save(sampled_claims, overwrite)
        return (
            table.read()
            .groupBy("patient_id")
            .agg(count("*").alias(f"num_of_{kind}_rows"))
        )

    medical_counts, pharmacy_counts = run_concurrently(
        spark,
        lambda: save_and_count(study.medical, "mx"),
        lambda: save_and_count(study.pharmacy, "rx"),
    )
    return medical_counts.join(pharmacy_counts, "patient_id", "full").fillna(0)
