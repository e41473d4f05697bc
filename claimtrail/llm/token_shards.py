"""Write a corpus as binary token shards, pre-shuffled into training order.

The documents' token ids are concatenated and split into fixed-length sequences. A keyed Feistel
permutation maps each sequence to a global slot, without a lookup table or a global sort. Each
range of slots is one file of fixed-size records, so a trainer reads sequentially and needs only
the next slot number to resume.

The token ids are shuffled only once, to their shards. Until then they are staged in files in the
shared folder, while their offsets are computed from the document lengths alone.

A folder holds ``layout.json`` and the shards: raw little-endian ids that can be memory-mapped.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    least,
    length,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from claimtrail.arguments import require_range
from claimtrail.llm.batches import iter_rows
from claimtrail.llm.columns import array_literal, int_divide, text_or_empty
from claimtrail.llm.scratch import Scratch, shuffle_partitions
from claimtrail.llm.ties import spread_ties
from claimtrail.llm.tokens import Vocabulary
from claimtrail.sources.folders import Folder

_LAYOUT_FILE = "layout.json"
_FEISTEL_STEPS = 6
# The two multipliers of the SplitMix64 finalizer.
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# The token stream is split into at most 2^17 hash buckets. Only per-bucket totals are collected.
_MAX_CELL_BITS = 17
# A file's document offsets are stored in a single row. This limit caps that row at 2 MB.
_DOCUMENTS_PER_FILE = 1 << 18
_DOCUMENTS_AT_ONCE = 1024
_BUFFER_BYTES = 1 << 22


class Permutation:
    """A keyed bijection of ``range(size)``.

    A Feistel network permutes the smallest even number of bits that covers the range. Out-of-range
    results are permuted again until they fall within the range (cycle walking).
    """

    def __init__(self, size: int, key: int):
        self.size = size
        self._half = max(math.ceil((size - 1).bit_length() / 2), 1)
        digest = hashlib.blake2b(
            str(key).encode(), digest_size=8 * _FEISTEL_STEPS
        ).digest()
        self._keys = np.frombuffer(digest, "<u8")

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys)

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        pending = np.arange(len(values))
        while len(pending):
            left, right = np.divmod(values[pending], 1 << self._half)
            for key in round_keys:
                mixed = right + key
                for multiplier in _MIXERS:
                    mixed = (mixed ^ mixed >> 30) * multiplier
                left, right = right, left ^ mixed >> (64 - self._half)
            values[pending] = right << self._half | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a shard folder. ``corpus`` is a checksum of its tokens."""

    tokens: int
    corpus: int
    sequence_length: int
    shard_sequences: int
    id_bytes: int
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def order(self) -> Permutation:
        return Permutation(self.sequences, self.key)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    *,
    vocabulary: Vocabulary | None = None,
    end_id: int | None = None,
    sequence_length: int = 2048,
    shard_sequences: int = 1 << 14,
    key: int = 0,
    waves: int = 4,
) -> ShardLayout:
    """Tokenize all documents and write them to ``folder`` in the training order seeded by ``key``.

    Each document ends with ``end_id``, by default the vocabulary's last id, which also pads the
    last sequence. The output depends only on the rows and the arguments, not on the partitioning.
    Shards are written in ``waves`` passes, each of which shuffles only its own shards' tokens.
    Rerunning an interrupted job writes only the missing shards. A folder that holds other data is
    rejected.

    Null text is treated as empty and produces only ``end_id``; long text spans multiple sequences.
    Special token strings are encoded as ordinary text, so input cannot inject a document boundary.
    Duplicate rows and rows with null or duplicate ids are all written. Other columns are ignored,
    and empty input produces a layout with no shards.
    """
    vocabulary = vocabulary or Vocabulary()
    end_id = vocabulary.size - 1 if end_id is None else end_id
    require_range("end_id", end_id, 0, vocabulary.size - 1)
    require_range("sequence_length", sequence_length, 1)
    require_range("shard_sequences", shard_sequences, 1)
    require_range("waves", waves, 1)
    id_bytes = 2 if vocabulary.size <= 2**16 else 4
    target = Folder(docs.sparkSession, str(folder))
    with Scratch() as scratch:
        file_index, num_tokens, checksum = _write_token_stream(
            docs, vocabulary, end_id, id_bytes, scratch
        )
        layout = ShardLayout(
            num_tokens,
            checksum,
            sequence_length,
            shard_sequences,
            id_bytes,
            end_id,
            key,
        )
        existing_files = _init_or_validate_folder(target, layout)
        missing_shards = [
            shard
            for shard in range(layout.shards)
            if shard_name(shard) not in existing_files
        ]
        for wave in range(min(waves, len(missing_shards))):
            scratch.store(
                _write_shards(
                    file_index, layout, target.uri(), missing_shards[wave::waves]
                )
            )
    return layout


def shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def read_layout(folder: str) -> ShardLayout:
    filesystem, path = _open(folder)
    with filesystem.open_input_stream(f"{path}/{_LAYOUT_FILE}") as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(
    folder: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the sequences in slots ``[start, stop)`` as 2D arrays with one sequence per row."""
    layout = read_layout(folder)
    filesystem, path = _open(folder)
    stop = layout.sequences if stop is None else min(stop, layout.sequences)
    while start < stop:
        shard, record_index = divmod(start, layout.shard_sequences)
        shard_stop = min(stop, (shard + 1) * layout.shard_sequences)
        with filesystem.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(record_index * layout.stride)
            while count := min(shard_stop - start, _BUFFER_BYTES // layout.stride + 1):
                ids = np.frombuffer(
                    file.read(count * layout.stride), f"<u{layout.id_bytes}"
                )
                yield ids.reshape(count, layout.sequence_length)
                start += count


def scan_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a shard folder into a DataFrame with one row per ``slot``.

    The other columns are ``sequence`` (its index before the permutation), ``shard``,
    ``byte_offset``, ``n_tokens`` (excluding padding) and the record's ``ids``.
    """
    uri = Folder(spark, str(folder)).uri()
    layout = read_layout(uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (slot,) in iter_rows(batches):
            for block in read_sequences(uri, slot, slot + layout.shard_sequences):
                slots = np.arange(slot, slot + len(block))
                columns = [
                    slots,
                    layout.order.backward(slots),
                    [row.tobytes() for row in block],
                ]
                yield pa.record_batch(columns, ["slot", "sequence", "ids"])
                slot += len(block)

    shard_starts = spark.range(
        0, layout.sequences, layout.shard_sequences, max(layout.shards, 1)
    )
    remaining_tokens = layout.tokens - col("sequence") * layout.sequence_length
    return shard_starts.mapInArrow(
        read_partition, "slot bigint, sequence bigint, ids binary"
    ).select(
        "slot",
        "sequence",
        int_divide(col("slot"), layout.shard_sequences).cast("int").alias("shard"),
        (col("slot") % layout.shard_sequences * layout.stride).alias("byte_offset"),
        least(remaining_tokens, lit(layout.sequence_length)).alias("n_tokens"),
        "ids",
    )


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or a Hadoop-style URI to an Arrow filesystem and path."""
    uri = quote(str(folder).replace("s3a://", "s3://", 1), safe=":/@")
    return fs.FileSystem.from_uri(f"file:{uri}" if uri.startswith("/") else uri)


def _init_or_validate_folder(target: Folder, layout: ShardLayout) -> set[str]:
    """Initialize an empty folder, or check that its layout matches. Return its existing entries."""
    existing_files = set(target.names())
    if not existing_files:
        filesystem, path = _open(target.uri())
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{_LAYOUT_FILE}") as file:
            file.write(json.dumps(asdict(layout), indent=2).encode())
    elif _LAYOUT_FILE not in existing_files or asdict(
        read_layout(target.uri())
    ) != asdict(layout):
        raise FileExistsError(f"{target.uri()} holds something other than these shards")
    return existing_files


def _write_token_stream(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    id_bytes: int,
    scratch: Scratch,
) -> tuple[DataFrame, int, int]:
    """Stage the token ids and return a file index, the total token count and a checksum.

    The index lists each ``file`` with its documents' global token offsets, ``starts``. Documents
    are ordered by a hash whose leading bits select a bucket (``cell``). Each offset is a running
    total within the bucket plus the token count of all preceding buckets.
    """
    bucket_bits = min((4 * shuffle_partitions(docs)).bit_length(), _MAX_CELL_BITS)
    ids = vocabulary.encode(
        docs.sparkSession, text_or_empty(), end_id, id_bytes, literal=True
    )
    doc_hash = xxhash64("doc_id", text_or_empty())
    tokenized = scratch.store(
        docs.select("doc_id", doc_hash.alias("draw"), ids.alias("ids"))
        .withColumn("n_tokens", int_divide(length("ids"), id_bytes))
        .withColumn("digest", crc32("ids")),
        maxRecordsPerFile=_DOCUMENTS_PER_FILE,
    )
    doc_lengths = (
        tokenized.select(
            "*", col("_metadata.file_path").alias("file"), "_metadata.row_index"
        )
        .drop("ids")
        .transform(spread_ties, "draw")
        .withColumn(
            "cell",
            (shiftright("draw", 64 - bucket_bits) + 2 ** (bucket_bits - 1)).cast("int"),
        )
    )
    bucket_totals = doc_lengths.groupBy("cell").agg(
        F.sum("n_tokens"), F.sum(F.hash("draw", "digest"))
    )
    bucket_rows = bucket_totals.collect()
    bucket_sizes = {bucket: size for bucket, size, _ in bucket_rows}
    bucket_offsets = list(
        accumulate(
            (bucket_sizes.get(bucket, 0) for bucket in range(2**bucket_bits)), initial=0
        )
    )

    bucket_window = Window.partitionBy("cell").orderBy("draw", "digest")
    running_total = F.sum("n_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        array_literal(bucket_offsets, "bigint")[col("cell")]
        + running_total
        - col("n_tokens")
    )
    file_entries = sort_array(collect_list(struct("row_index", "start")))
    file_index = scratch.store(
        doc_lengths.withColumn("start", start)
        .groupBy("file")
        .agg(file_entries["start"].alias("starts"))
    )
    checksum = sum(checksum for _, _, checksum in bucket_rows)
    return (
        file_index.repartition(max(file_index.count(), 1)),
        bucket_offsets[-1],
        checksum,
    )


def _split_at_sequence_boundaries(
    uri: str, starts: np.ndarray, layout: ShardLayout
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Split a file's documents at sequence boundaries. Yield batches of chunk offsets and ids."""
    seq_len = layout.sequence_length
    id_bytes = layout.id_bytes
    filesystem, path = _open(unquote(uri))
    with parquet.ParquetFile(
        path, filesystem=filesystem, buffer_size=_BUFFER_BYTES
    ) as file:
        for batch in file.iter_batches(
            _DOCUMENTS_AT_ONCE, columns=["ids"], use_threads=False
        ):
            ids = batch["ids"]
            doc_starts, starts = np.split(starts, [len(ids)])
            _, offsets, data = ids.buffers()
            offsets = np.frombuffer(offsets, np.int32, ids.offset + len(ids) + 1)[
                ids.offset :
            ]
            chunk_counts = (
                doc_starts % seq_len + np.diff(offsets) // id_bytes - 1
            ) // seq_len + 1
            doc_idx = np.repeat(np.arange(len(ids)), chunk_counts)
            seq_idx = (
                np.arange(len(doc_idx))
                + (doc_starts // seq_len + chunk_counts - chunk_counts.cumsum())[
                    doc_idx
                ]
            )
            chunk_starts = np.maximum(doc_starts[doc_idx], seq_idx * seq_len)
            byte_offsets = np.append(
                offsets[doc_idx] + (chunk_starts - doc_starts[doc_idx]) * id_bytes,
                offsets[-1],
            )
            buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), data]
            yield chunk_starts, pa.Array.from_buffers(
                pa.binary(), len(chunk_starts), buffers
            )


def _write_shards(
    file_index: DataFrame, layout: ShardLayout, folder: str, shards: list[int]
) -> DataFrame:
    """Return a DataFrame of shard numbers that, when evaluated, writes one shard per task."""
    seq_len = layout.sequence_length
    permutation = layout.order
    shard_to_task = np.full(layout.shards, -1, np.int32)
    shard_to_task[shards] = np.arange(len(shards))

    def assign_chunks_to_tasks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file, doc_starts in iter_rows(batches):
            for starts, ids in _split_at_sequence_boundaries(
                file, np.array(doc_starts), layout
            ):
                slots = permutation.forward(starts // seq_len)
                tasks = shard_to_task[slots // layout.shard_sequences]
                chunks = pa.record_batch(
                    {"task": tasks, "slot": slots, "start": starts, "ids": ids}
                )
                yield chunks.filter(tasks >= 0)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _open(folder)
        padding = layout.end_id.to_bytes(layout.id_bytes, "little") * seq_len
        for task, rows in groupby(iter_rows(batches), itemgetter(0)):
            # Rename the file only once it is complete. Task retries write identical bytes.
            temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, buffer_size=_BUFFER_BYTES
            ) as file:
                for _, chunks in groupby(rows, itemgetter(1)):
                    record = b"".join(ids for _, _, ids in chunks)
                    file.write(record + padding[len(record) :])
            filesystem.move(temp_path, f"{path}/{shard_name(shards[task])}")
            yield pa.record_batch({"shard": [shards[task]]})

    return (
        file_index.mapInArrow(
            assign_chunks_to_tasks, "task int, slot bigint, start bigint, ids binary"
        )
        .repartitionById(len(shards), "task")
        .sortWithinPartitions("slot", "start")
        .drop("start")
        .mapInArrow(write_partition, "shard bigint")
    )
