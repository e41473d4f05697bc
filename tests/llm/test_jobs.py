"""Integration tests for the jobs and the pipeline on a realistic sample of documents."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimtrail.llm import jobs
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    create_docs_df,
    generate_text,
)
from tests.support import assert_rows_equal, assert_tables_equal


@pytest.fixture(scope="module")
def documents(small):
    return pq.read_table(Path(small, "documents.parquet"))


@pytest.fixture(scope="module")
def texts(documents):
    return {row["doc_id"]: row["text"].encode() for row in documents.to_pylist()}


def test_quality_verdicts_match_reference_sql(spark, small, documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        expected = connection.sql(jobs.QUALITY_VERDICTS_SQL).to_arrow_table()
    assert_tables_equal(jobs.quality_verdicts(spark, small), expected)


def test_language_prediction_accuracy_on_held_out_documents(spark, small, documents):
    labels = {row["doc_id"]: row["lang"] for row in documents.to_pylist()}
    predictions = jobs.language_predictions(spark, small).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_repeated_words_below_byte_threshold_are_counted_but_not_removed(
    spark, tmp_path
):
    # Synthetic texts.
    short_passage = generate_text(50, 60, "a b c")
    duplicate_text = generate_text(51, 55, "a b c")
    long_run = "x" * 401
    texts = [
        f"one {short_passage} two",
        f"three {short_passage} four",
        duplicate_text,
        duplicate_text,
        long_run,
        generate_text(52, 90),
        None,
    ]
    docs_df = create_docs_df(spark, [Doc(*pair) for pair in enumerate(texts)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.repeated_passages(spark, str(tmp_path))
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "n_repeated_words"),
        [
            (0, 0, 60),
            (1, 0, 60),
            (2, 0, 55),
            (3, 0, 55),
            (4, 401, 0),
            (5, 0, 0),
            (6, 0, 0),
        ],
    )


def test_assigns_sixteen_shards_balanced_by_bytes(spark, small, texts):
    shard_sizes = Counter()
    for row in jobs.shard_assignment(spark, small).collect():
        text = texts[row.doc_id]
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shard_sizes[row.shard] += row.size
    max_group_bytes = max(
        len(text) * count for text, count in Counter(texts.values()).items()
    )
    assert sorted(shard_sizes) == list(range(16))
    assert all(
        abs(size - shard_sizes.total() / 16) < max_group_bytes
        for size in shard_sizes.values()
    )


def test_training_sequences_and_packed_pieces_have_equal_token_counts(spark, small):
    pieces = jobs.packed_pieces(spark, small).collect()
    sequences = jobs.training_order(spark, small).collect()
    assert sum(row.length for row in pieces) == sum(row.n_tokens for row in sequences)
    assert sorted(row.sequence for row in sequences) == list(range(len(sequences)))


def test_pipeline_packs_deduplicated_documents_once(spark, small, texts):
    pieces = corpus_pipeline.run(spark, small).collect()
    assert len({(row.doc_id, row.piece) for row in pieces}) == len(pieces)
    packed_ids = {row.doc_id for row in pieces}
    assert 0.6 * len(texts) < len(packed_ids)
    assert packed_ids < {
        row.component_id for row in jobs.near_duplicate_groups(spark, small).collect()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    assert stage(spark, create_docs_df(spark, []), "").count() == 0
    result_df = stage(spark, create_docs_df(spark, EDGE_CASE_DOCS, clashing=True), "")
    if name == "best_fit_packing":
        assert result_df.filter("piece = 0").count() == len(EDGE_CASE_DOCS)
        return
    id_counts = Counter(row["doc_id"] for row in assert_columns_preserved(result_df))
    if name == "source_mixing":
        assert (
            id_counts <= Counter(doc.doc_id for doc in EDGE_CASE_DOCS)
            and id_counts[5] == 1
        )
        return
    expected_ids = {
        "language_id": [4, 5, None, None, 6, 6, 6, 7, 7, -8, 2**62],
        "simhash_near_dedup": [1, 4, 5, None, 6, 7, 7, -8, 2**62],
        "suffix_array_dedup": [1, 2, 3, 4, 5, None, None, 7, 7, 2**62],
    }
    assert id_counts == Counter(expected_ids[name])
