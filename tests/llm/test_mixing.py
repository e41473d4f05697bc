"""Tests for temperature mixing: the exponent meets its targets and the mix matches its weights."""

import math
from collections import Counter

import pytest

from claimtrail.llm.mixing import OUTPUT_COLUMNS, mix_sources, source_weights
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    create_docs_df,
)
from tests.support import collect_rows

SIZES = [(900_000,), (90_000,), (10_000,)]


def weights(spark, sizes=SIZES, **options):
    return source_weights(
        spark.createDataFrame(sizes, "tokens bigint"), **options
    ).collect()


def test_exponent_meets_target_entropy(spark):
    rows = weights(spark, entropy=0.8, max_epochs=100)
    assert sum(row.weight for row in rows) == pytest.approx(1)
    entropy = -sum(row.weight * math.log(row.weight, 3) for row in rows)
    assert entropy == pytest.approx(0.8, abs=1e-5)
    assert rows[0].weight / rows[1].weight == pytest.approx(10 ** rows[0].exponent)


def test_max_epochs_takes_precedence_over_entropy(spark):
    rows = weights(spark, entropy=0.99, max_epochs=3, budget=0.5)
    assert rows[2].quota == pytest.approx(30_000, abs=1)
    assert sum(row.quota for row in rows) == pytest.approx(500_000, abs=2)


def test_source_weights_boundary_cases(spark):
    assert [row.quota for row in weights(spark, entropy=0.1)] == [
        900_000,
        90_000,
        10_000,
    ]
    assert {row.exponent for row in weights(spark, entropy=1, max_epochs=100)} == {0}
    assert [(row.weight, row.quota) for row in weights(spark, [(7,)], budget=2)] == [
        (1, 14)
    ]
    with pytest.raises(ValueError):
        weights(spark, max_epochs=2, budget=3)


def test_source_proportions_match_weights_throughout_mix(spark):
    sources = ["hot"] * 2600 + ["small"] * 300 + [None] * 100
    docs = [
        Doc(n, "word " * (1 + n % 9), source=source) for n, source in enumerate(sources)
    ]
    mixed_rows = mix_sources(create_docs_df(spark, docs), entropy=0.8).collect()
    total_tokens = sum(len(doc.text.split()) for doc in docs)
    sample_counts = Counter(row.doc_id for row in mixed_rows)
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert max(sample_counts.values()) == 4
    for source in set(sources):
        source_rows = [row for row in mixed_rows if row.source == source]
        for cutoff in (0.25, 1):
            n_tokens = sum(row.n_tokens for row in source_rows if row.position < cutoff)
            assert n_tokens == pytest.approx(
                source_rows[0].weight * total_tokens * cutoff, abs=5
            )
        counts = [sample_counts[doc.doc_id] for doc in docs if doc.source == source]
        assert max(counts) - min(counts) <= 1
    null_source_rows = sorted(
        (row for row in mixed_rows if row.source is None), key=lambda row: row.position
    )
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in null_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )

    remixed_df = mix_sources(create_docs_df(spark, docs[::-1]), entropy=0.8).select(
        "doc_id", "epoch"
    )
    assert set(collect_rows(remixed_df)) == {
        (row.doc_id, row.epoch) for row in mixed_rows
    }


def test_heavily_duplicated_row_is_distributed_evenly(spark):
    docs = [Doc(None, "copy")] * 1500 + [Doc(n, "text") for n in range(3000)]
    mixed_rows = mix_sources(create_docs_df(spark, docs), budget=0.5).collect()
    assert len(mixed_rows) == 2250
    counts_by_quartile = Counter(
        int(4 * row.position) for row in mixed_rows if row.doc_id is None
    )
    assert [counts_by_quartile[quartile] for quartile in range(4)] == pytest.approx(
        [187] * 4, rel=0.2
    )


def test_handles_edge_case_documents(spark):
    mixed_df = mix_sources(
        create_docs_df(spark, EDGE_CASE_DOCS, clashing=True), entropy=0, budget=2
    )
    mixed_rows = assert_columns_preserved(mixed_df, OUTPUT_COLUMNS)
    assert Counter(Doc(*list(row.values())[:4]) for row in mixed_rows) == Counter(
        EDGE_CASE_DOCS * 2
    )
    assert {row["n_tokens"] for row in mixed_rows if not row["text"]} == {1}


def test_handles_empty_input(spark):
    assert mix_sources(create_docs_df(spark, [])).count() == 0
