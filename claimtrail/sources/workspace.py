"""Storage locations for job tables, stream checkpoints and intermediate results."""

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimtrail.sources.folders import Folder
from claimtrail.sources.tables import StoredTable


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, used for data that must survive executor loss.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimtrail-"))
    return sc.getCheckpointDir()


def _generate_unique_name() -> str:
    return f"claimtrail_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back.

    This truncates the lineage, survives executor loss and lets several steps share one result. It
    also gives the planner the actual size to use when choosing broadcast joins. The files are
    deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{_generate_unique_name()}"
    df.write.parquet(path)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Workspace:
    """A database and the path under which its tables are stored."""

    spark: SparkSession
    database: str
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Return a new, empty workspace in the checkpoint directory, for a job not given one."""
        name = _generate_unique_name()
        return cls(spark, name, f"{shared_folder(spark)}/{name}")

    def folder(self, name: str) -> str:
        return f"{str(self.path).rstrip('/')}/{name}"

    def table_name(self, name: str) -> str:
        """Return the qualified table name, creating the database if it doesn't exist."""
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
                {
                    "name": self.database,
                    "path": Folder(self.spark, str(self.path)).uri(),
                },
            )
        return f"{self.database}.{name}"

    def table(
        self, name: str, partition_by: Sequence[str] = (), bucket_by: Sequence[str] = ()
    ) -> StoredTable:
        path = self.folder(name)
        return StoredTable(
            self.spark, self.table_name(name), path, partition_by, bucket_by
        )

    def finished_tables(self) -> dict[str, StoredTable]:
        """Return the committed tables under the path by name, whichever session wrote them."""
        tables = {
            name: StoredTable(self.spark, f"{self.database}.{name}", self.folder(name))
            for name in Folder(self.spark, str(self.path)).names()
        }
        return {name: table for name, table in tables.items() if table.exists()}
