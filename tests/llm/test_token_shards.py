"""Test token ids against the reference tokenizer, and token shard write/read round trips."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from claimtrail.llm import scratch, token_shards
from claimtrail.llm.token_shards import (
    Permutation,
    read_sequences,
    scan_token_shards,
    shard_name,
    write_token_shards,
)
from claimtrail.llm.tokens import Vocabulary
from tests.llm.samples import EDGE_CASE_DOCS, Doc, create_docs_df
from tests.support import collect_rows

SMALL_SHARD_OPTIONS = {"sequence_length": 100, "shard_sequences": 450, "key": 7}


@pytest.mark.parametrize("literal", [False, True])
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, file, literal):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0 aZé1٣½.'😀漢\0",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 40)) for i in range(2000)]
    texts += [" " * 1_100_000 + "x", "a" * 100_000]
    vocabulary = Vocabulary(Path(os.environ["TOKENIZER_DIR"], file))
    docs_df = create_docs_df(spark, [Doc(0, text) for text in texts])
    token_ids_col = vocabulary.encode(spark, col("text"), 2, 4, literal)
    vocabulary.tokenizer.encode_special_tokens = literal
    for text, token_ids in collect_rows(docs_df.select("text", token_ids_col)):
        expected = vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(token_ids, "<u4").tolist() == [*expected, 2]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, key=3)
    values = np.arange(size)
    assert sorted(permutation.forward(values)) == list(values)
    assert list(permutation.backward(permutation.forward(values))) == list(values)


def test_different_keys_produce_uncorrelated_permutations():
    values = np.arange(20_000)
    first_order, second_order = (
        Permutation(len(values), key).forward(values) for key in (0, 1)
    )
    correlations = np.corrcoef(
        [values, first_order, second_order, np.roll(first_order, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.03


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("tokens") / "first run"
    return shard_dir, write_token_shards(
        create_docs_df(spark, EDGE_CASE_DOCS, clashing=True),
        shard_dir,
        **SMALL_SHARD_OPTIONS,
    )


def test_all_documents_round_trip(spark, written):
    shard_dir, layout = written
    sequences = np.concatenate(
        [
            np.memmap(shard_dir / shard_name(shard), "<u2", "r")
            for shard in range(layout.shards)
        ]
    ).reshape(layout.sequences, 100)
    token_stream = sequences[layout.order.forward(np.arange(layout.sequences))].ravel()
    assert set(token_stream[layout.tokens - 1 :]) == {layout.end_id}
    decoded = Vocabulary().tokenizer.decode(
        token_stream[: layout.tokens - 1].tolist(), False
    )
    assert Counter(decoded.split("<|endoftext|>")) == Counter(
        doc.text or "" for doc in EDGE_CASE_DOCS
    )

    resumed_sequences = np.concatenate(list(read_sequences(shard_dir, start=449)))
    assert np.array_equal(resumed_sequences, sequences[449:])
    scanned_rows = scan_token_shards(spark, shard_dir).orderBy("slot").collect()
    assert [row.ids for row in scanned_rows] == [
        sequence.tobytes() for sequence in sequences
    ]
    assert sum(row.n_tokens for row in scanned_rows) == layout.tokens
    assert (scanned_rows[451].shard, scanned_rows[451].byte_offset) == (1, 200)


def test_interrupted_run_resumes_with_different_partitioning(
    spark, written, tmp_path, configure
):
    shard_dir, layout = written
    for name in ("layout.json", shard_name(1)):
        (tmp_path / name).write_bytes((shard_dir / name).read_bytes())
    original_mtime = (tmp_path / shard_name(1)).stat().st_mtime_ns
    configure("spark.sql.shuffle.partitions", "3")
    write_token_shards(
        create_docs_df(spark, EDGE_CASE_DOCS[::-1]),
        tmp_path,
        waves=1,
        **SMALL_SHARD_OPTIONS,
    )
    assert (tmp_path / shard_name(1)).stat().st_mtime_ns == original_mtime
    for name in map(shard_name, range(layout.shards)):
        assert (tmp_path / name).read_bytes() == (shard_dir / name).read_bytes()


def test_duplicate_rows_are_evenly_shuffled_regardless_of_file_layout(
    spark, tmp_path, monkeypatch
):
    docs = [Doc(None, "copy")] * 1200 + [
        Doc(n, f"text {n} " * (n % 5)) for n in range(2400)
    ]
    layout = write_token_shards(
        create_docs_df(spark, docs).coalesce(1), tmp_path / "one", **SMALL_SHARD_OPTIONS
    )
    sequences = np.concatenate(list(read_sequences(tmp_path / "one")))
    token_stream = sequences[layout.order.forward(np.arange(layout.sequences))].ravel()
    decoded = Vocabulary().tokenizer.decode(
        token_stream[: layout.tokens - 1].tolist(), False
    )
    texts = decoded.split("<|endoftext|>")
    assert Counter(texts) == Counter(doc.text for doc in docs)
    assert texts[:900].count("copy") == pytest.approx(300, rel=0.2)

    monkeypatch.setattr(token_shards, "_DOCUMENTS_PER_FILE", 200)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: tmp_path / "shared 100%+")
    assert (
        write_token_shards(
            create_docs_df(spark, docs[::-1]), tmp_path / "many", **SMALL_SHARD_OPTIONS
        )
        == layout
    )
    assert np.array_equal(
        np.concatenate(list(read_sequences(tmp_path / "many"))), sequences
    )


def test_rejects_output_dir_containing_different_corpus(spark, written):
    with pytest.raises(FileExistsError):
        write_token_shards(
            create_docs_df(spark, EDGE_CASE_DOCS[:5]), written[0], **SMALL_SHARD_OPTIONS
        )


def test_literal_end_token_is_encoded_as_plain_text(spark, tmp_path):
    # Synthetic document containing the literal end token.
    text = "one<|endoftext|>two"
    layout = write_token_shards(create_docs_df(spark, [Doc(1, text)]), tmp_path)
    *token_ids, end_id = next(read_sequences(tmp_path))[0, : layout.tokens].tolist()
    assert end_id == layout.end_id and end_id not in token_ids
    assert Vocabulary().tokenizer.decode(token_ids) == text


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_token_shards(create_docs_df(spark, []), tmp_path).shards == 0
    assert scan_token_shards(spark, tmp_path).count() == 0
