"""Append claim lines to a table, dropping exact duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, isnull, lit, month, year

from claimtrail.sources.tables import StoredTable
from claimtrail.streaming.feed import Feed

PARTITION_COLUMN = "received_month"


def build_distinct_lines_feed(lines_df: DataFrame) -> Feed:
    """Build a feed that appends new medical lines to a table partitioned by ``PARTITION_COLUMN``.

    Lines are deduplicated against the table itself, so the stream is stateless. A duplicate has
    the same received date as its original, however late it arrives, so each batch is compared only
    with the partitions for its received months. A batch replayed after an interruption appends
    only the lines that the first attempt didn't write.
    """
    received_date = col("vendor_received_date")
    changes_df = lines_df.withColumn(
        PARTITION_COLUMN, year(received_date) * 100 + month(received_date)
    )
    return Feed(
        changes_df,
        dict(changes_df.dtypes),
        _append_new_lines,
        lambda df: df.drop(PARTITION_COLUMN),
    )


def build_received_date_filter(batch: DataFrame) -> Column:
    """Build a predicate that prunes to the batch's month partitions and received date range."""
    received_date = col("vendor_received_date")
    months, min_date, max_date, has_null_dates = batch.agg(
        collect_set(PARTITION_COLUMN),
        F.min(received_date),
        F.max(received_date),
        bool_or(received_date.isNull()),
    ).first()
    in_range = col(PARTITION_COLUMN).isin(months) & received_date.between(
        min_date, max_date
    )
    return in_range | isnull(PARTITION_COLUMN) if has_null_dates else in_range


def _append_new_lines(batch: DataFrame, _batch_id: int, table: StoredTable) -> None:
    existing_df = table.read()
    if not table.has_partitions():
        # With no partitions to prune, the batch is read only once and doesn't need caching.
        table.append(_find_new_lines(batch, existing_df))
        return
    batch.persist()
    try:
        table.append(
            _find_new_lines(
                batch, existing_df.filter(build_received_date_filter(batch))
            )
        )
    finally:
        batch.unpersist()


def _find_new_lines(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the batch's distinct lines that are not in ``existing_df``.

    The result is rebalanced by month and sorted by received date for writing.
    """
    return (
        batch.withColumn("stored", lit(False))
        .unionByName(existing_df.withColumn("stored", lit(True)))
        .groupBy(*batch.columns)
        .agg(bool_or("stored").alias("stored"))
        .filter(~col("stored"))
        .select(*existing_df.columns)
        .hint("rebalance", PARTITION_COLUMN)
        .sortWithinPartitions(PARTITION_COLUMN, "vendor_received_date")
    )
