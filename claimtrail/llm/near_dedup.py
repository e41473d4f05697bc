"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into sorted slabs. Each slab is a subtree
of the index held by one task; only the top-level tree, with one leaf per slab, is broadcast. Each
fingerprint queries that tree to prune slabs, then searches the remaining ones. Each task reduces
the edges it finds to spanning stars, so a group's full set of pairs is never written out.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, xxhash64
from xxhash import xxh64_intdigest

from claimtrail.arguments import require_range
from claimtrail.llm.batches import map_texts, chunk_by_size
from claimtrail.llm.columns import with_working_columns, text_or_empty
from claimtrail.llm.gray_index import GrayIndex, gray_rank
from claimtrail.llm.scratch import Scratch, store
from claimtrail.operators.linkage import connected_components

SLAB_SIZE = 1 << 20
# The top-level tree takes 24 bytes per slab. Beyond this limit, slabs get larger instead.
MAX_SLABS = 1 << 16
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_PROBES_PER_BATCH = 1 << 13
_EDGES_PER_BATCH = 1 << 19


def shingle_simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash: the bitwise majority of the XXH64 hashes of the word shingles.

    Only A to Z are lowercased, and repeated shingles count every time. A text with too few words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    require_range("shingle_words", shingle_words, 1)

    def compute_simhash(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = zip(
            *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
            )
            n_shingles += len(batch)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def compute_simhash_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(np.frombuffer(b"".join(map(compute_simhash, texts)), np.int64))

    return map_texts(text.cast("binary"), compute_simhash_batch, "bigint")


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    slab_size: int = SLAB_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the minimum ``doc_id`` in the connected component. No match is missed for any ``slab_size``.

    Null and blank texts have fingerprint 0 and match like any other; long texts are not truncated.
    Rows with null ids are matched too, but ``component_id`` is null only if every id in the
    component is null. Duplicate rows are preserved and other columns are ignored. Empty input
    produces empty output.
    """
    groups = _assign_components(docs, shingle_words, max_distance, slab_size)
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    slab_size: int = SLAB_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``group_near_duplicates``.

    The row with the smallest id is kept, with nulls sorted last. Ties, including duplicate rows,
    are broken arbitrarily but deterministically.
    """

    def build_join_key(text_hash: Column) -> Column:
        # A struct key would be cast for the join, forcing the window to shuffle the texts again.
        return concat_ws(":", text_hash, "doc_id")

    canonical_keys = store(
        _assign_components(docs, shingle_words, max_distance, slab_size)
        .filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("root", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"))
        .select(build_join_key(col("text_hash")).alias("identity"))
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("tie"))
    return (
        with_working_columns(docs, identity=build_join_key(xxhash64("text")))
        .join(canonical_keys, "identity", "left_semi")
        .withColumn("tie", xxhash64(col("row").dropFields("text").cast("string")))
        .withColumn("copy", row_number)
        .filter(col("copy") == 1)
        .select("row.*")
    )


def hamming_components(
    fingerprints: DataFrame, max_distance: int, slab_size: int = SLAB_SIZE
) -> DataFrame:
    """Label each distinct ``fingerprint`` with ``root``, the minimum of its connected component."""
    require_range("max_distance", max_distance, 0, 63)
    require_range("slab_size", slab_size, 1)
    with Scratch() as scratch:
        edges = _build_edges(
            fingerprints.select("fingerprint"), max_distance, slab_size, scratch
        )
        roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, slab_size: int
) -> DataFrame:
    """Fingerprint each document and assign it to a connected component.

    All join inputs are materialized so that Spark can split partitions skewed by a large group.
    """
    fingerprint = shingle_simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = store(
        docs.select("doc_id", fingerprint, xxhash64("text").alias("text_hash"))
    )
    with Scratch() as scratch:
        distinct_fingerprints = scratch.store(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), count("*").alias("copies")
            )
        )
        members = scratch.store(
            hamming_components(distinct_fingerprints, max_distance, slab_size)
        )
        component_ids = scratch.store(
            members.groupBy("root")
            .agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("size"))
            .filter(col("size") > 1)
        )
        assignments = store(
            members.join(component_ids, "root").select(
                "fingerprint", "root", "component_id"
            )
        )
    return fingerprints.join(assignments, "fingerprint", "left").withColumns(
        {
            "root": coalesce("root", "fingerprint"),
            "component_id": coalesce("component_id", "doc_id"),
        }
    )


def _build_edges(
    distinct_fingerprints: DataFrame, radius: int, slab_size: int, scratch: Scratch
) -> DataFrame:
    """Return distinct (``high``, ``low``) edges with the same connectivity as all near pairs."""
    sc = distinct_fingerprints.sparkSession.sparkContext
    target_slabs = max(
        math.ceil(distinct_fingerprints.count() / slab_size), sc.defaultParallelism
    )
    slabs = scratch.store(
        distinct_fingerprints.withColumn("rank", gray_rank(col("fingerprint")))
        .repartitionByRange(min(target_slabs, MAX_SLABS), "rank")
        .sortWithinPartitions("rank")
        .mapInArrow(
            _build_slab, "rank bigint, pattern bigint, mask bigint, members binary"
        )
    )
    summaries = sorted(slabs.drop("members").collect())
    broadcast_summaries = sc.broadcast(
        np.array(summaries, np.int64).reshape(-1, 3).T.copy()
    )

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rank, members in zip(batch["rank"], batch["members"]):
                yield from _generate_probes(
                    broadcast_summaries.value, rank.as_py(), _unpack(members), radius
                )

    def search_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(_find_near_pairs(batches, radius), _EDGES_PER_BATCH):
            yield pa.record_batch(
                _spanning_stars(np.concatenate(chunk)), ["high", "low"]
            )

    return (
        slabs.mapInArrow(route_probes, "slab int, visiting boolean, members binary")
        .repartitionById(max(len(summaries), 1), "slab")
        .sortWithinPartitions("slab", "visiting")
        .mapInArrow(search_slabs, "high bigint, low bigint")
        .distinct()
    )


def _unpack(members: pa.Scalar) -> np.ndarray:
    return np.frombuffer(members.as_py(), np.int64)


def _build_slab(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a sorted partition of fingerprints into one row, with their common bit pattern."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        members = table["fingerprint"].to_numpy()
        index = GrayIndex(members)
        yield pa.record_batch(
            {
                "rank": [table["rank"][0]],
                "pattern": [index.pattern.view(np.int64)],
                "mask": [index.mask.view(np.int64)],
                "members": [members.tobytes()],
            }
        )


def _generate_probes(
    summaries: np.ndarray, rank: int, members: np.ndarray, radius: int
) -> Iterator:
    """Yield the slab itself, then the members that must be looked up in each other slab."""

    def build_batch(
        slab_ids: list[int], is_probe: bool, groups: list[np.ndarray]
    ) -> pa.RecordBatch:
        packed = [group.tobytes() for group in groups]
        columns = [pa.array(slab_ids, pa.int32()), [is_probe] * len(packed), packed]
        return pa.record_batch(columns, ["slab", "visiting", "members"])

    ranks, patterns, masks = summaries
    source_slab = int(np.searchsorted(ranks, rank))
    yield build_batch([source_slab], False, [members])
    index = GrayIndex(patterns, masks)
    for start in range(0, len(members), _PROBES_PER_BATCH):
        queries = members[start : start + _PROBES_PER_BATCH]
        query_indices, slabs = map(np.concatenate, zip(*index.search(queries, radius)))
        # Probe each slab pair in one direction only, chosen by parity to balance the load.
        selected = np.flatnonzero(
            np.where(
                (slabs + source_slab) % 2, slabs < source_slab, slabs > source_slab
            )
        )
        if len(selected):
            selected = selected[np.argsort(slabs[selected], kind="stable")]
            target_slabs, offsets = np.unique(slabs[selected], return_index=True)
            yield build_batch(
                target_slabs.tolist(),
                True,
                np.split(queries[query_indices[selected]], offsets[1:]),
            )


def _find_near_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[np.ndarray]:
    """Yield near pairs within each slab, and between the slab and the probe rows that follow it."""
    for batch in batches:
        for is_probe, packed in zip(batch["visiting"].to_pylist(), batch["members"]):
            queries, upper_bounds = _unpack(packed), None
            if not is_probe:
                members = queries
                index = GrayIndex(queries)
                upper_bounds = np.arange(len(queries))
            for query_indices, leaf_indices in index.search(
                queries, radius, upper_bounds
            ):
                yield np.column_stack([queries[query_indices], members[leaf_indices]])


def _spanning_stars(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce ``pairs`` to one edge from each non-root node to the minimum node of its component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(root, edges.max(1), edges.min(1))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_non_root = root != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[root[is_non_root]]]
