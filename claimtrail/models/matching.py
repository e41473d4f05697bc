"""One-to-one propensity score matching of treated and untreated patients.

Greedy matching is sequential, but it doesn't need patient-level rows. Scores are quantized to a
fine grid, matching runs on the counts per grid level, and patients are then joined to their pair
by row number within their level. This avoids pairwise comparison of patients.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, collect_list, get, isnull, when

from claimtrail.arguments import require_range
from claimtrail.functions import as_flag
from claimtrail.models.classify import predict
from claimtrail.models.features import with_features
from claimtrail.operators.cohort import build_patient_lookup
from claimtrail.operators.skew import number_rows
from claimtrail.sources.workspace import materialize

# A power of two, so that quantized scores and their differences are exact as doubles.
GRID = 1024


def treatment_propensity(
    patients: DataFrame, fills: DataFrame, history: DataFrame
) -> DataFrame:
    """Flag patients ``treated`` on or after metastasis and estimate their ``propensity`` score.

    The predictors are the claims dated before the ``metastasis_date``, and its ``year``.
    """
    last_fills = fills.groupBy("patient_id").agg(F.max("fill_date").alias("last_fill"))
    patient_lookup = build_patient_lookup(
        patients.join(last_fills, "patient_id", "left").select(
            "patient_id",
            "metastasis_date",
            F.year("metastasis_date").alias("year"),
            as_flag(col("last_fill") >= col("metastasis_date")).alias("treated"),
        )
    )
    baseline_history = patient_lookup.join(history).where(
        "service_date < metastasis_date"
    )
    features_df = with_features(patient_lookup, baseline_history, "year")
    scored = predict(features_df, features_df, "treated", "propensity")
    return scored.select("patient_id", "year", "treated", "propensity")


def match_pairs(patients: DataFrame, caliper: float = 0.05) -> DataFrame:
    """Match patients to a ``partner_id`` with the same ``year`` and the opposite ``treated`` value.

    The nearest scores are paired first, until no unmatched pair remains within ``caliper``.
    The returned ``propensity`` is the quantized score.
    """
    require_range("caliper", caliper, 0, 1)
    bin_keys = ["year", "level", "treated"]
    level = F.round(col("propensity") * GRID).cast("int")
    binned = materialize(
        patients.withColumn("level", level).select("patient_id", *bin_keys)
    )
    blocks = materialize(
        _pair_blocks(binned.groupBy(*bin_keys).count(), int(caliper * GRID))
    )
    numbered = number_rows(binned, bin_keys, "patient_id", "number")

    offset = numbered["number"] - blocks["first_number"]
    join_condition = [
        *(numbered[key] == blocks[key] for key in bin_keys),
        offset >= 0,
        offset < blocks["size"],
    ]
    paired = numbered.join(blocks, join_condition, "left").select(
        numbered["*"], (blocks["first_pair"] + offset).alias("pair")
    )
    unmatched_key = when(isnull("pair"), col("patient_id"))
    pair_members = collect_list("patient_id").over(
        Window.partitionBy("year", "pair", unmatched_key)
    )
    return paired.select(
        "patient_id",
        "treated",
        (col("level") / GRID).alias("propensity"),
        get(array_remove(pair_members, col("patient_id")), 0).alias("partner_id"),
    )


def _pair_blocks(histogram: DataFrame, max_distance: int) -> DataFrame:
    """Build per-year blocks that map a range of row numbers in a bin to a range of pair numbers.

    A year's histogram has at most ``2 * (GRID + 1)`` bins. Each match exhausts one of them, which
    also bounds the number of blocks.
    """
    num_levels = GRID + 1
    offsets = sorted(range(-max_distance, max_distance + 1), key=abs)
    columns = ["year", "level", "treated", "first_number", "size", "first_pair"]

    def match_within_year(bins: pd.DataFrame) -> pd.DataFrame:
        year = bins["year"].iloc[0]
        counts = np.zeros((2, num_levels), dtype=np.int64)
        counts[bins["treated"], bins["level"]] = bins["count"]
        unmatched = counts.copy()
        num_pairs = 0
        blocks = []
        for offset in offsets:
            for treated_level in np.flatnonzero(unmatched[1]):
                control_level = treated_level + offset
                if 0 <= control_level < num_levels and (
                    size := min(
                        unmatched[1, treated_level], unmatched[0, control_level]
                    )
                ):
                    for treated, level in (1, treated_level), (0, control_level):
                        num_matched = counts[treated, level] - unmatched[treated, level]
                        blocks.append(
                            (year, level, treated, num_matched, size, num_pairs)
                        )
                        unmatched[treated, level] -= size
                    num_pairs += size
        return pd.DataFrame(blocks, columns=columns, dtype=np.int64)

    schema = ", ".join(f"{name} bigint" for name in columns)
    return histogram.groupBy("year").applyInPandas(match_within_year, schema)
