"""Helpers for processing Arrow batches in size-bounded chunks in Python workers."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Small enough for one chunk's intermediate arrays to fit in a CPU core's cache.
CHUNK_BYTES = 1 << 16
_ROWS_PER_BATCH = 256


def chunk_by_size(
    items: Iterable, limit: int, size_func: Callable = len
) -> Iterator[list]:
    """Yield chunks of consecutive items, ending each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_func(item) + 1
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def values_of(array: pa.Array) -> Iterator:
    for start in range(0, len(array), _ROWS_PER_BATCH):
        yield from array.slice(start, _ROWS_PER_BATCH).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def map_texts(
    texts: Column, func: Callable[[list], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of a non-null string or binary column using an Arrow UDF."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, chunk_by_size(values_of(batch), CHUNK_BYTES))

    # Marked nondeterministic only to stop the optimizer from duplicating this expensive UDF in
    # downstream filters.
    return arrow_udf(apply, return_type).asNondeterministic()(texts)
