"""Bin packing of documents into as few fixed-length training sequences as possible.

Documents are split only when necessary, and packing uses only the piece lengths. These are
hash-partitioned into bounded-size pools, each a representative sample of the corpus, and each pool
is packed using the local search in ``bin_search``.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from claimtrail.arguments import require_range
from claimtrail.llm.bin_search import SwapSearch, best_fit_decreasing
from claimtrail.llm.columns import with_working_columns, int_divide, text_or_empty
from claimtrail.llm.scratch import store
from claimtrail.llm.tokens import Vocabulary

ID_BYTES = 4


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    *,
    vocabulary: Vocabulary | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as little-endian 32-bit token ids followed by ``end_id``. Only
    documents longer than ``capacity`` tokens are split: the first piece holds the remainder, and
    the rest are full.

    Null texts are treated as empty and produce only ``end_id``. Duplicate rows and rows with null
    or duplicate ids each produce their own pieces. Other columns are ignored. Empty input produces
    empty output.
    """
    require_range("capacity", capacity, 1)
    ids = (vocabulary or Vocabulary()).encode(
        docs.sparkSession, text_or_empty(), end_id, ID_BYTES
    )
    n_tokens = int_divide(F.length("ids"), ID_BYTES)
    end_offsets = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))
    length = least("end", lit(capacity))
    start = col("end") - length
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select("doc_id", "ids", posexplode(end_offsets).alias("piece", "end"))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            substr("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, *, pool_size: int = 1 << 16
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``, as returned by ``tokenize_into_pieces``.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``. Each task packs
    about ``pool_size`` pieces at a time. Ties are broken by ``doc_id`` and ``piece``, so the result
    doesn't depend on row order. Duplicate pieces are all packed. Empty input produces empty output.
    """
    require_range("pool_size", pool_size, 1)
    # Materialize to keep the generated row ids stable. They also distinguish duplicate rows.
    indexed_pieces = store(
        with_working_columns(
            pieces,
            ("sequence_id", "offset"),
            number=monotonically_increasing_id(),
            draw=xxhash64("doc_id", "piece", "length"),
            length=col("length"),
        )
    )
    valid_count_expr = count_if(col("length").between(1, capacity))
    n_pieces, n_valid = indexed_pieces.agg(count("*"), valid_count_expr).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces don't have from 1 to {capacity} tokens"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("draw", "ascending"), ("number", "ascending")])
        lengths = pool["length"].to_pylist()
        first_id = pool["pool"][0].as_py() << 32
        sequence_ids = [0] * len(pool)
        offsets = [0] * len(pool)
        bins = SwapSearch(
            lengths, capacity, best_fit_decreasing(lengths, capacity)
        ).run()
        for sequence_id, items in enumerate(bins, first_id):
            offset = 0
            for item in items:
                sequence_ids[item], offsets[item] = sequence_id, offset
                offset += lengths[item]
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    n_pools = max(math.ceil(n_pieces / pool_size), 1)
    assignments = (
        _assign_pools(indexed_pieces.drop("row"), n_pools, pool_size)
        .repartition(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, "number bigint, sequence_id bigint, offset bigint")
    )
    return indexed_pieces.join(assignments, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark where attention masks and position ids must be reset.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_pools(lengths: DataFrame, n_pools: int, pool_size: int) -> DataFrame:
    """Assign a ``pool`` by hash, salting heavily duplicated pieces by row id to avoid skew."""
    hot_keys = store(
        lengths.groupBy("draw").count().filter(col("count") > pool_size // 16 + 1)
    )
    salt = when(col("count").isNotNull(), col("number"))
    pool = pmod(xxhash64("draw", salt), n_pools)
    return lengths.join(hot_keys, "draw", "left").withColumn("pool", pool).drop("count")
