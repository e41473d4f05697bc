"""Tests for fingerprints against a reference SimHash, and neighbour search against brute force."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from claimtrail.llm.fingerprints import (
    find_neighbours,
    fingerprint_documents,
    hamming_similarity,
)
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    generate_clustered_fingerprints,
    hamming_distance,
    create_docs_df,
    generate_text,
    to_signed_int64,
)
from tests.support import assert_rows_equal


def reference_simhash(text):
    bit_sums = [0] * 64
    for term, count in Counter((text or "").lower().encode().split()).items():
        weight = min(count, 3) * min(len(term.decode()), 16)
        term_hash = xxh64_intdigest(term, 42)
        for bit in range(64):
            bit_sums[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def test_edge_case_fingerprints_match_reference(spark):
    expected = [
        (doc_id, reference_simhash(text))
        for doc_id, text in {doc[:2] for doc in EDGE_CASE_DOCS}
    ]
    assert_rows_equal(
        fingerprint_documents(create_docs_df(spark, EDGE_CASE_DOCS, clashing=True)),
        expected,
    )


def test_similarity_decreases_with_edit_size(spark):
    variants = [
        f"{generate_text(1, 1000 - n)} {generate_text(2, n, 'a b c d e f')}"
        for n in (0, 20, 500, 1000)
    ]
    similarities = [
        hamming_similarity(
            *(lit(reference_simhash(text)) for text in (variants[0], variant))
        )
        for variant in variants
    ]
    identical, lightly_edited, half_edited, unrelated = (
        spark.range(1).select(*similarities).first()
    )
    assert 1 == identical >= lightly_edited > 0.9 > half_edited > unrelated


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(0, 512), (3, 512), (3, 16), (7, 64)]
)
def test_finds_all_neighbours_within_radius(spark, radius, tile_size):
    fingerprints = generate_clustered_fingerprints(600)
    fingerprints_df = spark.createDataFrame(
        zip([*fingerprints, *fingerprints[:9], None]), "fingerprint bigint"
    )
    adjacency = {
        query: tuple(
            v for v in fingerprints if 0 < hamming_distance(query, v) <= radius
        )
        for query in fingerprints
    }
    expected = [
        (query, neighbours) for query, neighbours in adjacency.items() if neighbours
    ]
    assert_rows_equal(
        find_neighbours(fingerprints_df, radius, tile_size=tile_size), expected
    )


def test_handles_empty_input(spark):
    assert (
        find_neighbours(fingerprint_documents(create_docs_df(spark, []))).count() == 0
    )
