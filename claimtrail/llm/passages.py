"""Exact substring deduplication using a partitioned suffix array.

A *window* is any ``min_bytes`` consecutive bytes of a text. It is repeated if its suffix shares a
prefix of that length with a neighbour in the suffix array. Such neighbours have the same *anchor*
(minimizer), the minimum rolling hash in the window, so the array is partitioned by anchor and each
task works independently. A *segment* is a run of consecutive windows with the same anchor.

The first shuffle carries only segment positions, because a segment whose anchor occurs once cannot
contain a repeat. The bytes of the remaining segments are then grouped by anchor. Each group is
highly repetitive, which prefix-free parsing sorts efficiently (see ``suffix_array``).

A skewed anchor with too many bytes for one sort is salted. Each salt bucket emits its deduplicated
windows, which go through another pass with longer, more selective anchors.

Word-level deduplication runs the same search after encoding each word as a fixed-width hash.
"""

import logging
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_digest

from claimtrail.arguments import require_range
from claimtrail.llm.batches import map_texts, chunk_by_size, iter_rows, values_of
from claimtrail.llm.columns import (
    with_working_columns,
    let,
    int_divide,
    text_hash,
    text_or_empty,
)
from claimtrail.llm.scratch import Scratch, shuffle_partitions, store
from claimtrail.llm.suffix_array import rolling_hashes, sort_suffixes

log = logging.getLogger(__name__)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# Long texts are split into overlapping chunks of this many windows.
_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_BITS = 24
_SORT_BYTES = 1 << 20
_SORT_BATCH_SIZE = 1 << 17
_ANCHOR_NARROWING = 16
_CHUNK_KEY = ["text_key", "offset"]
_CODE_BYTES = 6
_IS_WHITESPACE = np.array([bytes([value]).isspace() for value in range(256)])


def find_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 400, sort_bytes: int = _SORT_BYTES
) -> DataFrame:
    """Return the ``text_key`` and maximal repeated ``spans`` of each distinct text with a repeat.

    Spans are sorted, half-open UTF-8 byte ranges. ``sort_bytes`` is the approximate input limit of
    a single sort, which needs about 150 bytes of memory per input byte. It does not affect results.
    """
    require_range("min_bytes", min_bytes, 2, 1 << 20)
    return _find_repeated_windows(
        _keyed_text_bytes(docs, min_bytes), min_bytes, sort_bytes
    )


def find_repeated_words(
    docs: DataFrame, *, min_words: int = 50, sort_bytes: int = _SORT_BYTES
) -> DataFrame:
    """Return ``text_key`` and ``word_spans`` for each distinct text with a ``min_words`` repeat.

    Spans are the sorted, half-open ranges of word indices covered by repeats, regardless of their
    byte length. Words are compared by their 48-bit hashes, ignoring the ASCII whitespace between
    them.
    """
    require_range("min_words", min_words, 1, 1 << 17)
    min_bytes = min_words * _CODE_BYTES

    def encode_words(text: bytes) -> bytes:
        hashes = np.frombuffer(b"".join(map(xxh64_digest, text.split())), np.uint8)
        return hashes.reshape(-1, 8)[:, :_CODE_BYTES].tobytes()

    def encode_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(list(map(encode_words, texts)), pa.binary())

    def to_word_span(span: Column) -> Column:
        start = int_divide(span.start + _CODE_BYTES - 1, _CODE_BYTES)
        return struct(
            start.alias("start"), int_divide(span.end, _CODE_BYTES).alias("end")
        )

    texts = _keyed_text_bytes(docs, 2 * min_words - 1)
    with Scratch() as scratch:
        encoded = scratch.store(
            texts.withColumn("data", map_texts(col("data"), encode_batch, "binary"))
        )
        spans_df = _find_repeated_windows(
            encoded.filter(length("data") >= min_bytes), min_bytes, sort_bytes
        )
    return spans_df.select(
        "text_key", transform("spans", to_word_span).alias("word_spans")
    )


def _find_repeated_windows(
    texts: DataFrame, min_bytes: int, sort_bytes: int
) -> DataFrame:
    """Find and materialize the ``spans`` of repeated windows in ``data``, per ``text_key``."""
    require_range("sort_bytes", sort_bytes, 4 * min_bytes)
    chunks = _split_into_chunks(texts, min_bytes)
    num_candidates = min_bytes - min_bytes // 6
    with Scratch() as scratch:
        range_dfs = []
        while True:
            summaries = scratch.store(
                _summarize_chunks(chunks, min_bytes, num_candidates)
            )
            shared_anchors = scratch.store(_find_shared_anchors(summaries, sort_bytes))
            results = scratch.store(
                _find_repeated_ranges(
                    _gather_segments(chunks, summaries, shared_anchors), min_bytes
                )
            )
            duplicate_chunks = summaries.filter(col("copies") > 1)
            repeated = results.filter(col("data").isNull())
            range_dfs += [
                df.select(*_CHUNK_KEY, "end") for df in (duplicate_chunks, repeated)
            ]
            chunks = results.filter(col("data").isNotNull()).drop("end")
            if chunks.isEmpty():
                return store(_merge_ranges(reduce(DataFrame.union, range_dfs)))
            log.info("Sorting the distinct windows of salted anchors again")
            # Once anchors cover whole windows, only hash collisions can keep a group oversized.
            sort_bytes *= 2 if num_candidates == 1 else 1
            num_candidates = max(num_candidates // _ANCHOR_NARROWING, 1)


def mark_repeated_passages(docs: DataFrame, **options: int) -> DataFrame:
    """Add ``spans`` (byte ranges covered by repeated windows) and ``kept`` (the remaining bytes).

    ``options`` are passed to ``find_repeated_spans``. A window is repeated if it also occurs at
    any other position, including overlapping positions in the same text. Every occurrence is
    marked, and matches never cross text boundaries. ``kept`` is binary because a span may end
    inside a multi-byte character.

    Null texts are treated as empty and long texts are not truncated. Only ``text`` is read, so
    null or duplicate ids have no effect, and duplicate rows count as repeats of each other. Empty
    input produces empty output.
    """
    marked = _with_spans(docs, ("spans", "kept"), find_repeated_spans(docs, **options))
    data = coalesce("row.text", lit("")).cast("binary")
    return marked.select(
        "row.*", "spans", _remove_spans(data, col("spans")).alias("kept")
    )


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int | None = None, **options: int
) -> DataFrame:
    """Remove the ``mark_repeated_passages`` spans from ``text``, keeping the input columns.

    If ``min_words`` is set, passages found by ``find_repeated_words`` are removed too. Both
    searches run independently on the original input.

    A character is removed if its first byte is in a span. A row is dropped if removal leaves only
    whitespace. Rows without repeats, including null and empty texts, are unchanged.
    """

    def remove_aligned_spans(data: Column) -> Column:
        def align_offset(position: Column) -> Column:
            lookahead_hex = F.hex(substr(data, position + 1, lit(3)))
            return position + regexp_count(lookahead_hex, lit(r"\G[89AB]."))

        def align_span(span: Column) -> Column:
            return struct(
                align_offset(span.start).alias("start"),
                align_offset(span.end).alias("end"),
            )

        return _remove_spans(data, transform("spans", align_span)).cast("string")

    no_repeats = size("spans") == 0
    text = col("row.text")
    clean_text = when(no_repeats, text).otherwise(
        let(text.cast("binary"), remove_aligned_spans)
    )
    spans_df = find_repeated_spans(docs, **options)
    if min_words is None:
        marked = _with_spans(docs, (), spans_df)
    else:
        sort_bytes = options.get("sort_bytes", _SORT_BYTES)
        word_spans_df = find_repeated_words(
            docs, min_words=min_words, sort_bytes=sort_bytes
        )
        all_spans_df = store(spans_df.join(word_spans_df, "text_key", "full"))
        marked = _add_word_spans(_with_spans(docs, (), all_spans_df))
    return (
        marked.withColumn("row", col("row").withField("text", clean_text))
        .filter(no_repeats | text.rlike(r"\S"))
        .select("row.*")
    )


def _with_spans(
    docs: DataFrame, replaced_cols: tuple[str, ...], spans_df: DataFrame
) -> DataFrame:
    """Attach spans to documents with a left sort-merge join.

    Spans are never broadcast: they grow with the corpus and are far larger in memory than on disk.
    They are materialized, which lets Spark split a join skewed by a heavily duplicated text.
    """
    return (
        with_working_columns(docs, replaced_cols, text_key=text_hash(text_or_empty()))
        .join(spans_df.hint("merge"), "text_key", "left")
        .withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))
    )


def _add_word_spans(marked: DataFrame) -> DataFrame:
    """Convert ``word_spans`` to byte ranges (first to last word) and merge them into ``spans``."""

    def find_runs(mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)

    def merge(
        data: bytes | None, spans: list[dict], word_spans: list[dict] | None
    ) -> list[dict]:
        if not word_spans:
            return spans
        word_bounds = find_runs(~_IS_WHITESPACE[np.frombuffer(data, np.uint8)])
        covered = np.zeros(len(data), bool)
        for span in spans:
            covered[span["start"] : span["end"]] = True
        for span in word_spans:
            covered[word_bounds[span["start"], 0] : word_bounds[span["end"] - 1, 1]] = (
                True
            )
        return [
            {"start": start, "end": end} for start, end in find_runs(covered).tolist()
        ]

    def merge_batch(data: pa.Array, spans: pa.Array, word_spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(merge, *map(values_of, (data, spans, word_spans)))), spans.type
        )

    text_bytes = when(isnotnull("word_spans"), col("row.text").cast("binary"))
    merge_udf = arrow_udf(merge_batch, SPANS_TYPE).asNondeterministic()
    return marked.withColumn("spans", merge_udf(text_bytes, "spans", "word_spans"))


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gaps(value: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("bigint"))
        ends = array_append(spans["start"], length(value).cast("bigint"))
        return zip_with(
            starts, ends, lambda start, end: substr(value, start + 1, end - start)
        )

    # Casting between binary and string preserves the bytes.
    return array_join(let(data, extract_gaps).cast("array<string>"), "").cast("binary")


def _keyed_text_bytes(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the binary ``data`` and ``text_key`` of each text of at least ``min_bytes`` bytes."""
    return (
        docs.filter(octet_length("text") >= min_bytes)
        .select(col("text").cast("binary").alias("data"))
        .withColumn("text_key", text_hash(col("data")))
    )


def _split_into_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into (``text_key``, ``offset``, ``data``) chunks that cover each window once."""
    last_offset = (length("data") - min_bytes).cast("bigint")
    offsets = sequence(lit(0), last_offset, lit(_WINDOWS_PER_CHUNK))
    chunk = substr("data", col("offset") + 1, lit(_WINDOWS_PER_CHUNK + min_bytes - 1))
    return texts.withColumn("offset", explode(offsets)).select(
        *_CHUNK_KEY, chunk.alias("data")
    )


def _summarize_chunks(
    chunks: DataFrame, min_bytes: int, num_candidates: int
) -> DataFrame:
    """Return the segments and occurrence count of each distinct chunk."""
    segments = map_texts(
        col("data"),
        lambda batch: _split_into_segments(batch, min_bytes, num_candidates),
        "array<struct<anchor: bigint, start: bigint, size: bigint, hits: bigint>>",
    )
    end = col("offset") + length("data")
    return (
        chunks.select(*_CHUNK_KEY, end.alias("end"), segments.alias("segments"))
        .groupBy(*_CHUNK_KEY, "end")
        .agg(count("*").alias("copies"), first("segments").alias("segments"))
    )


def _split_into_segments(
    chunks: list[bytes], min_bytes: int, num_candidates: int
) -> pa.Array:
    """Split chunks into segments, choosing each window's anchor from ``num_candidates`` positions.

    ``hits`` counts the distinct anchor positions selected by a segment's windows. If it is 1, each
    window has the anchor at a different offset, so no two of them are equal.
    """
    lengths = np.fromiter(map(len, chunks), np.int64)
    chunk_starts = lengths.cumsum() - lengths
    hashes = rolling_hashes(
        np.frombuffer(b"".join(chunks), np.uint8), min_bytes - num_candidates + 1
    )
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, num_candidates - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    runs = np.union1d(
        chunk_starts, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    )
    chunk_ids = np.searchsorted(chunk_starts, runs, "right") - 1
    limits = (chunk_starts + lengths - min_bytes + 1)[chunk_ids]
    runs, chunk_ids, limits = (
        values[runs < limits] for values in (runs, chunk_ids, limits)
    )
    anchors = hashes[minimizers[runs] & position_mask].view(np.int64)
    first_runs = np.flatnonzero(
        np.r_[True, (np.diff(anchors) != 0) | (np.diff(chunk_ids) != 0)]
    )
    starts, chunk_ids = runs[first_runs], chunk_ids[first_runs]
    window_counts = (
        np.minimum(np.r_[starts[1:], len(minimizers)], limits[first_runs]) - starts
    )
    fields = {
        "anchor": anchors[first_runs],
        "start": starts - chunk_starts[chunk_ids],
        "size": window_counts + min_bytes - 1,
        "hits": np.diff(first_runs, append=len(runs)),
    }
    return pa.ListArray.from_arrays(
        np.searchsorted(chunk_ids, np.arange(len(chunks) + 1)),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )


def _find_shared_anchors(summaries: DataFrame, sort_bytes: int) -> DataFrame:
    """Return anchors selected more than once, with their number of salt buckets (``pieces``)."""
    bucket_bytes = greatest(F.max("size") * 4, lit(sort_bytes))
    return (
        summaries.select(inline("segments"))
        .groupBy("anchor")
        .agg(
            F.sum("hits").alias("hits"),
            ceil(F.sum("size") / bucket_bytes).alias("pieces"),
        )
        .filter(col("hits") > 1)
        .drop("hits")
    )


def _gather_segments(
    chunks: DataFrame, summaries: DataFrame, shared_anchors: DataFrame
) -> DataFrame:
    """Extract segment bytes for shared anchors, partitioned and sorted by anchor and salt."""
    candidate_segments = (
        summaries.select(*_CHUNK_KEY, inline("segments"))
        .join(shared_anchors, "anchor")
        .groupBy(*_CHUNK_KEY)
        .agg(
            collect_list(struct("anchor", "start", "size", "pieces")).alias("segments")
        )
    )
    return (
        chunks.dropDuplicates(_CHUNK_KEY)
        .join(candidate_segments, _CHUNK_KEY)
        .select(*_CHUNK_KEY, "data", inline("segments"))
        .select(
            "anchor",
            pmod(xxhash64(*_CHUNK_KEY, "start"), "pieces").alias("piece"),
            (col("pieces") > 1).alias("salted"),
            "text_key",
            (col("offset") + col("start")).alias("offset"),
            substr("data", col("start") + 1, "size").alias("data"),
        )
        .repartition(shuffle_partitions(chunks), "anchor", "piece")
        .sortWithinPartitions("anchor", "piece", *_CHUNK_KEY)
    )


def _find_repeated_ranges(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return repeated byte ranges (with null ``data``) and the chunks that need another pass."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = (
            list(rows) for _, rows in groupby(iter_rows(batches), itemgetter(0, 1))
        )
        for batch in chunk_by_size(
            buckets, _SORT_BATCH_SIZE, lambda rows: sum(len(r[-1]) for r in rows)
        ):
            yield from _compare_neighbours(
                [row for rows in batch for row in rows], min_bytes
            )

    return segments.mapInArrow(
        search, "text_key binary, offset bigint, end bigint, data binary"
    )


def _compare_neighbours(
    segments: list[tuple], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    _, _, salted, keys, offsets, texts = zip(*segments)
    lengths = np.fromiter(map(len, texts), np.int64)
    segment_starts = lengths.cumsum() - lengths

    def build_ranges(windows: np.ndarray, with_data: bool) -> pa.RecordBatch:
        mask = np.zeros(lengths.sum(), bool)
        mask[windows] = True
        run_starts, run_ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        )
        segment_ids = np.searchsorted(segment_starts, run_starts, "right") - 1
        starts = run_starts - segment_starts[segment_ids]
        ends = run_ends - segment_starts[segment_ids] + min_bytes - 1
        data = [
            texts[i][a:b] if with_data else None
            for i, a, b in zip(segment_ids, starts, ends)
        ]
        base_offsets = np.array(offsets)[segment_ids]
        return pa.record_batch(
            {
                "text_key": pa.array(keys).take(segment_ids),
                "offset": starts + base_offsets,
                "end": ends + base_offsets,
                "data": pa.array(data, pa.binary()),
            }
        )

    suffix_array, lcp = sort_suffixes(texts, min_bytes)
    matches_previous = lcp >= min_bytes
    yield build_ranges(
        suffix_array[matches_previous | np.roll(matches_previous, -1)], False
    )
    if any(salted):
        distinct = np.minimum.reduceat(suffix_array, np.flatnonzero(~matches_previous))
        yield build_ranges(distinct[np.repeat(salted, lengths)[distinct]], True)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each text."""
    by_offset = Window.partitionBy("text_key").orderBy("offset", "end")
    prev_max_end = F.max("end").over(
        by_offset.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", col("offset") > prev_max_end)
        .withColumn("span", count_if("opens").over(by_offset))
        .groupBy("text_key", "span")
        .agg(F.min("offset").alias("start"), F.max("end").alias("end"))
        .groupBy("text_key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
