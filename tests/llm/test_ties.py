"""Tests for salting the hashes of rows with a skewed id."""

from pyspark.sql.functions import expr, xxhash64

from claimtrail.llm.ties import LARGE_TIE_THRESHOLD, spread_ties
from tests.support import assert_rows_equal, collect_rows


def create_skewed_ids_df(spark, n_partitions):
    """Create rows where a third of ids are null, ``LARGE_TIE_THRESHOLD`` are -1, the rest unique."""
    doc_id_expr = f"CASE WHEN id < {2 * LARGE_TIE_THRESHOLD} THEN NULL WHEN id < {3 * LARGE_TIE_THRESHOLD} THEN -1 ELSE id END"
    ids_df = spark.range(0, 6 * LARGE_TIE_THRESHOLD, 1, n_partitions).select(
        expr(doc_id_expr).alias("doc_id")
    )
    return ids_df.withColumn("draw", xxhash64("doc_id"))


def test_salting_affects_only_large_ties_and_is_partition_independent(spark):
    skewed_df = create_skewed_ids_df(spark, 3)
    salted_df = spread_ties(skewed_df, "draw")
    assert (
        len(set(collect_rows(salted_df.filter("doc_id IS NULL"))))
        == 2 * LARGE_TIE_THRESHOLD
    )
    assert_rows_equal(salted_df.dropna(), collect_rows(skewed_df.dropna()))
    assert_rows_equal(
        spread_ties(create_skewed_ids_df(spark, 7), "draw"), collect_rows(salted_df)
    )


def test_returns_input_unchanged_without_large_ties(spark):
    input_df = create_skewed_ids_df(spark, 3).dropna()
    assert spread_ties(input_df, "draw") is input_df
