"""Materialize intermediate DataFrames in shared storage so they survive executor loss."""

import uuid

from pyspark.sql import DataFrame

from claimtrail.sources.folders import Folder
from claimtrail.sources.workspace import shared_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager that materializes intermediate results and deletes their files on exit."""

    def __init__(self):
        self._folders: list[Folder] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        for folder in self._folders:
            folder.remove()

    def store(self, rows: DataFrame, **options: int) -> DataFrame:
        """Write rows to Parquet with ``options``, clean up shuffle files, and read them back."""
        spark = rows.sparkSession
        folder = Folder(spark, f"{shared_folder(spark)}/corpus_{uuid.uuid4().hex}")
        self._folders.append(folder)
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            rows.write.options(**options).parquet(folder.uri(), compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
        folder.remove_at_exit()
        return spark.read.schema(rows.schema).parquet(folder.uri())


def store(rows: DataFrame) -> DataFrame:
    """Materialize rows that a returned DataFrame depends on, until the application exits."""
    return Scratch().store(rows)


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
