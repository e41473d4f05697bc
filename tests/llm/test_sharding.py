"""Tests for k-d tree sharding: balance, locality and contiguous slot numbers."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col, length, lit

from claimtrail.llm.sharding import assign_shards, write_shards
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    create_docs_df,
)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_partitions_grid_into_quadrants_and_writes_shards(spark, tmp_path):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "id % 20 AS x", "id DIV 20 * 1e6 AS y"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], target_bytes=1000, size=lit(10))
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")).collect())
    assert {
        shard: {(r.x // 10, r.y // 1e7) for r in rows} for shard, rows in shards.items()
    } == {
        0: {(0, 0)},
        1: {(0, 1)},
        2: {(1, 0)},
        3: {(1, 1)},
    }
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 4


def test_splits_at_weighted_median(spark):
    points_df = spark.range(1, 21).selectExpr(
        "id AS doc_id", "if(id = 1, double('nan'), id) AS x"
    )
    shards = group_by_shard(
        assign_shards(points_df, ["x"], shards=2, size=col("doc_id")).collect()
    )
    assert sorted(row.doc_id for row in shards[0]) == list(range(1, 15))


def test_splits_hot_keys_and_colocates_small_groups(spark):
    rng = random.Random(0)
    docs = [Doc(n, "copy" * 25, source="hot") for n in range(1000)]
    for doc_id in range(1000, 3000):
        group_id = rng.randrange(1200)
        docs.append(
            Doc(
                doc_id,
                f"{group_id:{group_id % 200}}",
                source=rng.choice(["a", "b", None]),
            )
        )
    sharded_df = assign_shards(
        create_docs_df(spark, docs),
        ["source", length("text")],
        shards=5,
        group=col("text"),
    )
    shards = group_by_shard(sharded_df.collect())
    shard_sizes = [
        sum(len(row.text) + 1 for row in shards[shard]) for shard in range(5)
    ]
    assert max(shard_sizes) < 1.03 * min(shard_sizes)
    shard_count_by_text = Counter(
        text for rows in shards.values() for text in {row.text for row in rows}
    )
    assert shard_count_by_text.pop("copy" * 25) > 1
    assert set(shard_count_by_text.values()) == {1}


def test_shards_stay_balanced_with_heavily_duplicated_row(spark):
    docs = [Doc(None, "copy")] * 1500 + [Doc(n, "text") for n in range(1500)]
    shards = group_by_shard(
        assign_shards(create_docs_df(spark, docs), ["source"], shards=4).collect()
    )
    assert all(abs(len(shards[shard]) - 750) <= 2 for shard in range(4))


def test_deep_tree_assigns_contiguous_ranges(spark):
    ids_df = spark.range(3000).selectExpr("id AS doc_id")
    shards = group_by_shard(
        assign_shards(ids_df, ["doc_id"], target_bytes=20, size=lit(1)).collect()
    )
    assert all(
        row.doc_id // 20 == shard for shard, rows in shards.items() for row in rows
    )


def test_handles_edge_case_documents(spark):
    sharded_df = assign_shards(
        create_docs_df(spark, EDGE_CASE_DOCS, clashing=True),
        ["lang", "doc_id"],
        shards=3,
    )
    rows = assert_columns_preserved(sharded_df, ("shard", "slot"))
    assert Counter(Doc(*list(row.values())[:4]) for row in rows) == Counter(
        EDGE_CASE_DOCS
    )
    assert group_by_shard(rows).keys() <= {0, 1, 2}
    assert len({row["shard"] for row in rows if row["doc_id"] == 6}) == 1


def test_handles_empty_input(spark):
    assert (
        assign_shards(
            create_docs_df(spark, []), ["source"], shards=2, group=col("text")
        ).count()
        == 0
    )
