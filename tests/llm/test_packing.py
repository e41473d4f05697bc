"""Tests for sequence packing: swap search against brute force, and round trips of token pieces."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtrail.llm.bin_search import SwapSearch, best_fit_decreasing
from claimtrail.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from claimtrail.llm.tokens import Vocabulary
from tests.llm.samples import EDGE_CASE_DOCS, create_docs_df
from tests.support import collect_rows


def test_swap_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert len(initial_bins) == 3
    assert len(SwapSearch(lengths, 10, initial_bins).run()) == 2


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_swap_search_converges_to_local_optimum(lengths, from_singletons):
    initial_bins = (
        [[item] for item in range(len(lengths))]
        if from_singletons
        else best_fit_decreasing(lengths, 30)
    )
    bins = SwapSearch(lengths, 30, initial_bins).run()
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert len(bins) <= len(initial_bins)
    lengths_by_bin = [[lengths[item] for item in items] for items in bins]
    assert all(sum(item_lengths) <= 30 for item_lengths in lengths_by_bin)

    def get_subset_sums(item_lengths):
        return {
            sum(subset)
            for count in range(3)
            for subset in combinations(item_lengths, count)
        }

    for source_bin, target_bin in permutations(lengths_by_bin, 2):
        for gain in {
            added - removed
            for added in get_subset_sums(source_bin)
            for removed in get_subset_sums(target_bin)
        }:
            assert not (gain > 0 and sum(source_bin) < sum(target_bin) + gain <= 30)


def test_edge_case_documents_round_trip_through_packing(spark):
    tokenizer = Vocabulary().tokenizer
    expected = Counter()
    for doc in EDGE_CASE_DOCS:
        token_ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -128))):
            start = max(end - 128, 0)
            expected[doc.doc_id, piece, start, tuple(token_ids[start:end])] += 1

    packed_df = pack_pieces(
        tokenize_into_pieces(create_docs_df(spark, EDGE_CASE_DOCS, clashing=True), 128),
        128,
        pool_size=500,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 128
    assert expected == Counter(
        (
            *row[:3],
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )


def test_pooled_packing_is_efficient_and_order_independent(spark):
    rng = random.Random(0)
    pieces = [(doc_id, 0, rng.randint(20, 600), "x") for doc_id in range(3000)]
    schema = "doc_id bigint, piece int, length bigint, offset string"
    forward_result, reversed_result = (
        sorted(
            collect_rows(
                pack_pieces(spark.createDataFrame(input_rows, schema), pool_size=1000)
            )
        )
        for input_rows in (pieces, pieces[::-1])
    )
    assert forward_result == reversed_result
    assert (
        len({row[3] for row in forward_result})
        < 1.01 * sum(row[2] for row in pieces) / 1024
    )


def test_heavily_duplicated_piece_is_distributed_across_pools(spark):
    pieces_df = spark.range(900).selectExpr("1 AS doc_id", "0 AS piece", "1 AS length")
    sequence_lengths = Counter(
        row.sequence_id for row in pack_pieces(pieces_df, pool_size=300).collect()
    )
    assert len(sequence_lengths) == 3 and max(sequence_lengths.values()) < 400


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError):
        pack_pieces(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "1025 AS length")
        )


def test_handles_empty_input(spark):
    assert pack_pieces(tokenize_into_pieces(create_docs_df(spark, []))).count() == 0
