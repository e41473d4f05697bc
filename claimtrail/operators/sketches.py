"""Approximate aggregates from mergeable sketches, and deterministic patient sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
    year,
)

from claimtrail.arguments import require_range
from claimtrail.operators.cohort import drop_nulls
from claimtrail.operators.counts import ensure_grand_total_row

# 2^14 registers per sketch give a standard error of 0.8%; small sets are counted almost exactly.
_HLL_BITS = 14
# Per-task sketches are first merged in this many groups, so no single task receives all of them.
_MERGE_GROUPS = 1024


def estimate_patients(medical: DataFrame) -> DataFrame:
    """Estimate distinct patients per year and primary diagnosis; null keys mark subtotals.

    HyperLogLog sketches are built once at the finest grain and unioned for every subtotal, so no
    patient ids are shuffled.
    """
    keys = ["year", "diagnosis_code_1"]
    sketches = (
        drop_nulls(medical, "patient_id", "service_from_date", "diagnosis_code_1")
        .select(
            year("service_from_date").alias("year"),
            "diagnosis_code_1",
            xxhash64("patient_id").alias("patient"),
        )
        .groupBy(*keys)
        .agg(hll_sketch_agg("patient", _HLL_BITS).alias("sketch"))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients")
    return ensure_grand_total_row(
        sketches.cube(*keys).agg(estimate), keys, ["approx_patients"]
    )


def estimate_gap_quartiles(patients: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quartiles of days from index to a later metastasis, per index year and overall.

    Each quartile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    gap_days = datediff("metastasis_date", "index_date")
    quartiles = percentile_approx(gap_days, [0.25, 0.5, 0.75], accuracy)
    by_year = (
        patients.filter(gap_days > 0)
        .withColumn("index_year", year("index_date"))
        .rollup("index_year")
        .agg(
            count("*").alias("num_of_patients"),
            quartiles[0].alias("p25_days"),
            quartiles[1].alias("p50_days"),
            quartiles[2].alias("p75_days"),
        )
    )
    return ensure_grand_total_row(by_year, ["index_year"], ["num_of_patients"])


def find_heavy_hitter_ids(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all patient ids that appear on more than ``share`` of the lines with a non-null id.

    Ids below ``share / 2`` are never returned. A single pass builds a frequent-items sketch per
    task, sized to keep its error below ``share / 4``. The cutoff is midway between the two bounds.
    """
    require_range("share", share, 0.0001, 1)
    max_items = int(16 / share)
    partial_sketches = (
        drop_nulls(lines, "patient_id")
        .select(
            "patient_id", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(patient_id, {max_items})").alias("sketch"),
            count("*").alias("lines"),
        )
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {max_items})"
    )
    return (
        partial_sketches.groupBy(lit(True))
        .agg(expr(top_k_expr).alias("top"), F.sum("lines").alias("lines"))
        .select("lines", inline("top").alias("patient_id", "approx_lines"))
        .filter(col("approx_lines") > 0.75 * share * col("lines"))
        .drop("lines")
    )


def in_panel(share: float, seed: int) -> Column:
    """Return whether the row's patient is sampled into the panel, with probability ``share``.

    Sampling depends only on a hash of the id and seed, so the panel is consistent across tables
    and later deliveries without a join.
    """
    require_range("share", share, 0, 1)
    num_buckets = 1 << 30
    bucket = pmod(xxhash64(lit(seed), "patient_id"), num_buckets)
    return isnotnull("patient_id") & (bucket < int(share * num_buckets))
