"""Skew-aware joins, clustering and row numbering."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from claimtrail.arguments import require_range
from claimtrail.sources.workspace import materialize

TASK_SETTING = "spark.claimtrail.lookup.linesPerTask"
# About 60 MB to sort per task, at 250 bytes per claim line.
DEFAULT_LINES_PER_TASK = 250_000

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 256
SAMPLE_SHARE = 0.001

_NUMBERING_SHARDS = 256


class Lookup:
    """A lookup table with one row per key, materialized once and joined to many claim lines.

    Spark chooses the join strategy. Materializing the table gives it accurate size statistics and
    enables skew handling: it can split a skewed partition only if the other side of the join is a
    plain table rather than an aggregate.

    However, Spark detects skew by compressed size, and a repeated long id compresses to almost
    nothing. When the only join key is ``patient_id``, hot keys therefore use a broadcast join. If
    the remaining rows need a shuffle, each task gets at most about ``TASK_SETTING`` rows, so larger
    inputs increase the task count rather than the task size.

    Set ``stored`` to skip materialization when the input only filters or projects a stored result.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str] = ("patient_id",),
        stored: bool = False,
    ):
        self.keys = list(keys)
        self.facts = lookup_df if stored else materialize(lookup_df)

    @cached_property
    def count(self) -> int:
        return self.facts.count()

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        self._require_same_types(df)
        size, hot_keys = (
            _estimate_skew(df, self.keys) if self.keys == ["patient_id"] else (0, [])
        )
        joined = skew_join(
            df, self.facts, self.keys, how, hot_keys, self._tasks(size, hot_keys)
        )
        lookup_cols = [name for name in self.facts.columns if name in joined.columns]
        return joined.select(*dict.fromkeys([*df.columns, *lookup_cols]))

    def _tasks(self, size: int, hot_keys: Sequence[int]) -> int | None:
        """Return the partition count for joining ``size`` rows, or None to let Spark decide.

        A ``hot_keys`` list at its size limit may be incomplete, and Spark does not split skewed
        partitions after an explicit repartition.
        """
        min_partitions = math.ceil(size / _lines_per_task(self.facts))
        if (
            min_partitions <= 1
            or len(hot_keys) >= MAX_HOT_KEYS
            or self._fits_broadcast_limit()
        ):
            return None
        return max(min_partitions, _shuffle_partitions(self.facts))

    def _fits_broadcast_limit(self) -> bool:
        sql_conf = self.facts.sparkSession._jsparkSession.sessionState().conf()
        files = self.facts.select(
            "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        total_bytes = files.agg(zeroifnull(F.sum("file_size"))).first()[0]
        return total_bytes <= sql_conf.autoBroadcastJoinThreshold()

    def _require_same_types(self, df: DataFrame) -> None:
        if df.select(*self.keys).dtypes != self.facts.select(*self.keys).dtypes:
            raise TypeError(f"{self.keys} must have the same types on both sides")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys that reach about ``HOT_KEY_ROWS`` rows and would skew a partition.

    The estimate is based on a sample and affects only the execution plan, never the result.
    Any key outside the ``MAX_HOT_KEYS`` most frequent holds under 0.4% of the rows, and is left to
    Spark's adaptive skew join.
    """
    return _estimate_skew(df, keys)[1]


def _estimate_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, list[int]]:
    """Return the estimated row count of ``df`` and the hashes of its hot keys."""
    sample = df.select(xxhash64(*keys).alias("key")).sample(
        fraction=SAMPLE_SHARE, seed=0
    )
    ranked_keys = sample.rollup("key").count().orderBy(desc("count"), "key")
    counts = dict(ranked_keys.take(MAX_HOT_KEYS + 1))
    total = counts.pop(None, 0)
    samples_per_task = min(
        total / _shuffle_partitions(df), _lines_per_task(df) * SAMPLE_SHARE
    )
    threshold = max(samples_per_task, HOT_KEY_ROWS * SAMPLE_SHARE)
    return round(total / SAMPLE_SHARE), [
        key for key, count in counts.items() if count >= threshold
    ]


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Sequence[int],
    num_partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup with one row per key, handling hot keys that Spark wouldn't split.

    Hot-key rows avoid the shuffle by joining to a broadcast of the matching lookup rows. This
    scans ``rows`` twice. The remaining rows are repartitioned into ``num_partitions``, if given.
    """

    def repartition(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *keys) if num_partitions else df

    if not hot_keys:
        return repartition(rows).join(repartition(lookup_df), list(keys), how)
    is_hot = xxhash64(*keys).isin(list(hot_keys))
    hot_df = rows.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), list(keys), how
    )
    return hot_df.union(
        repartition(rows.filter(~is_hot)).join(repartition(lookup_df), list(keys), how)
    )


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition and sort ``df`` so rows with the same key are adjacent, except for hot keys."""
    is_hot = xxhash64(*keys).isin(find_hot_keys(df, keys))
    clustered = (
        df.filter(~is_hot).repartition(*keys).sortWithinPartitions(*keys, *order_by)
    )
    return clustered.union(df.filter(is_hot))


def number_rows(
    rows: DataFrame, group: Sequence[str], key: str, name: str
) -> DataFrame:
    """Number each group's rows from 0, in an arbitrary order determined by their unique ``key``.

    To avoid sending a whole group to one task, each shard is numbered independently and then
    offset by the row count of the preceding shards. The ``group`` columns must not be null.
    """
    sharded = rows.withColumn("_shard", pmod(xxhash64(key), _NUMBERING_SHARDS))
    shard_keys = [*group, "_shard"]
    rows_before = F.sum("count").over(
        Window.partitionBy(*group).orderBy("_shard")
    ) - col("count")
    offsets = (
        sharded.groupBy(*shard_keys)
        .count()
        .select(*shard_keys, rows_before.alias(name))
    )
    row_index = (
        col(name) + row_number().over(Window.partitionBy(*shard_keys).orderBy(key)) - 1
    )
    return sharded.join(offsets, shard_keys).select(
        *rows.columns, row_index.alias(name)
    )


def _lines_per_task(rows: DataFrame) -> int:
    max_lines = int(
        rows.sparkSession.conf.get(TASK_SETTING, str(DEFAULT_LINES_PER_TASK))
    )
    require_range(TASK_SETTING, max_lines, 1)
    return max_lines


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
