"""Write a stream to a stored table."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimtrail.sources.schemas import Columns
from claimtrail.sources.tables import StoredTable

log = logging.getLogger(__name__)

# State has one row per patient, which is too large for the executor heaps. RocksDB keeps it on
# local disk and uploads only each batch's changelog to the checkpoint.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A stream of ``changes`` and an ``apply`` callback that writes each micro-batch to a table.

    ``columns`` is the table's schema, and ``current`` derives the current result from its rows.
    """

    changes: DataFrame
    columns: Columns
    apply: Callable[[DataFrame, int, StoredTable], None]
    current: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self, table: StoredTable, checkpoint_path: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that processes new files and stops, or polls at the ``every`` interval.

        The table is created if it doesn't exist. Always use it with the same checkpoint.
        """

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            self.apply(batch, batch_id, table)
            log.info("Applied batch %d to %s", batch_id, table.name)

        table.open(self.columns)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(apply_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
        )
        with _use_default_config(table.spark, _STATE_STORE_CONFIG):
            return writer.start()


@contextmanager
def _use_default_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
