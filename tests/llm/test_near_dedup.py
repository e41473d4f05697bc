"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, shiftleft
from xxhash import xxh64_intdigest

from claimtrail.llm.gray_index import GrayIndex, gray_rank
from claimtrail.llm.near_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    hamming_components,
)
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    generate_clustered_fingerprints,
    hamming_distance,
    create_docs_df,
    generate_text,
    to_signed_int64,
)
from tests.support import assert_rows_equal, collect_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_connected_components(fingerprints, radius):
    roots = {}
    for root in sorted(set(fingerprints)):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for node in queue:
            neighbours = {
                candidate
                for candidate in fingerprints
                if hamming_distance(node, candidate) <= radius
            } - roots.keys()
            roots |= dict.fromkeys(neighbours, root)
            queue += neighbours
    return roots


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    patterns_df = spark.range(256).select(shiftleft("id", 56).alias("bits"))
    sorted_patterns = [
        bits for (bits,) in collect_rows(patterns_df.orderBy(gray_rank(col("bits"))))
    ]
    assert sorted_patterns == [
        to_signed_int64((rank ^ rank >> 1) << 56) for rank in range(256)
    ]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1500])
@pytest.mark.parametrize("radius", [0, 3, 9])
def test_gray_index_search_matches_brute_force(size, radius):
    fingerprints = np.array(generate_clustered_fingerprints(1500))[:size]
    within_radius = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    for upper_bounds, expected in (
        (None, within_radius),
        (np.arange(size), np.tril(within_radius, -1)),
    ):
        match_batches = GrayIndex(fingerprints).search(
            fingerprints, radius, upper_bounds
        )
        assert sorted(pair for batch in match_batches for pair in zip(*batch)) == [
            *zip(*expected.nonzero())
        ]


def test_components_merge_transitively_across_slabs(spark):
    chain = [to_signed_int64((1 << 3 * step) - 1) for step in range(22)]
    fingerprints = sorted({*generate_clustered_fingerprints(600), *chain})
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint bigint")
    assert dict(
        collect_rows(hamming_components(fingerprints_df, 3, slab_size=25))
    ) == find_connected_components(fingerprints, 3)


def test_groups_and_deduplicates_edge_case_and_edited_documents(spark):
    rng, docs = random.Random(0), list(EDGE_CASE_DOCS)
    for doc_id in range(100, 160):
        words = generate_text(doc_id % 4 + 10, 400).split()
        for _ in range(doc_id % 5):
            words[rng.randrange(400)] = "edited"
        docs.append(
            Doc(doc_id, rng.choice(" \n").join(words).replace("ta", "TA", doc_id % 2))
        )
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    roots = find_connected_components(fingerprints, 3)
    component_ids = {}
    for doc, fingerprint in zip(docs, fingerprints):
        if doc.doc_id is not None:
            component_ids[roots[fingerprint]] = min(
                doc.doc_id, component_ids.get(roots[fingerprint], doc.doc_id)
            )
    assert len(set(roots.values())) < len(roots)

    docs_df = create_docs_df(spark, docs, clashing=True)
    expected = [
        (doc.doc_id, fingerprint, component_ids.get(roots[fingerprint]))
        for doc, fingerprint in zip(docs, fingerprints)
    ]
    assert_rows_equal(group_near_duplicates(docs_df), expected)
    deduped_rows = assert_columns_preserved(drop_near_duplicates(docs_df))
    assert sorted(
        roots[reference_simhash(row["text"])] for row in deduped_rows
    ) == sorted(set(roots.values()))
    assert all(
        row["doc_id"] == component_ids.get(roots[reference_simhash(row["text"])])
        for row in deduped_rows
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_docs_df(spark, [])).count() == 0
