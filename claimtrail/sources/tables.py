"""Versioned Parquet catalog tables that can be overwritten and updated during concurrent reads.

Parquet files are immutable, so a table is stored in numbered version directories under its path.
Each change is written to a new directory, and the catalog is pointed there once the write has
committed. An interrupted job leaves the previous version in use.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimtrail.arguments import require_range
from claimtrail.sources.folders import Folder
from claimtrail.sources.schemas import Columns, to_ddl

log = logging.getLogger(__name__)

# Bucketed files don't record the bucket count, so it is encoded in the version directory name.
_VERSION_PATTERN = re.compile(r"v(?P<number>[0-9]{9})(-b(?P<buckets>[0-9]+))?")
_WRITE_OPTIONS = {
    "compression": "snappy",
    # The _SUCCESS marker distinguishes a committed version from an abandoned one.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"
# Retain recently superseded versions, since in-flight queries may still be reading them.
_MAX_RETAINED_VERSIONS = 3
# Per-version sidecar file with the storage format, schema and provenance notes.
_METADATA_FILE = "_table.json"


def register_table(
    spark: SparkSession,
    name: str,
    schema: Columns,
    path: str,
    layout_clause: str = "",
    storage_format: str = "parquet",
) -> None:
    """Register an external table over existing files, without copying or modifying them.

    ``layout_clause`` is a PARTITIONED BY or CLUSTERED BY clause. An existing external table with
    the same name is replaced. Any other table type raises an error, since dropping a managed table
    would delete its files.
    """
    if _describe_external_table(spark, name):
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({to_ddl(schema)}) USING {storage_format}"
        f" OPTIONS (compression 'snappy') {layout_clause} LOCATION :path",
        {"name": name, "path": Folder(spark, path).uri()},
    )


def _describe_external_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return an external table's catalog metadata, or an empty dict if it doesn't exist."""
    if not spark.catalog.tableExists(name):
        return {}
    describe_df = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name})
    details = {row.col_name: row.data_type for row in describe_df.collect()}
    if details.get("Type") != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    return details


class StoredTable:
    """A single-writer table with a catalog name and a path, stored as Parquet by default.

    The files are the source of truth: a table missing from the session's catalog is registered
    again from its path. Only old versions written by this instance are ever deleted.

    A table with ``bucket_by`` can be joined on those columns without a shuffle. Its bucket count
    is fixed at the session's number of shuffle partitions when it is first saved.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.path = path
        self.partition_by = list(partition_by)
        self.bucket_by = list(bucket_by)
        self._published: str | None = None
        self._written: list[Folder] = []

    def exists(self) -> bool:
        return self._current() is not None

    def location(self) -> str:
        """Return the directory of the table's current version."""
        return f"{self.path}/{self._finished()}"

    def has_partitions(self) -> bool:
        """Return whether the table has any partitions yet, based only on directory names."""
        return any("=" in name for name in Folder(self.spark, self.location()).names())

    def expired(self, keep: int = _MAX_RETAINED_VERSIONS) -> list[str]:
        """List directories older than the last ``keep`` committed versions, from any run.

        Paths are returned oldest first, and deletion is left to the storage's own retention job.
        An in-progress write is newer than any committed version, so it is never included.
        """
        require_range("keep", keep, 1)
        versions = self._versions()
        oldest_retained = min(
            islice(filter(self._is_finished, versions), keep), default=""
        )
        return sorted(
            f"{self.path}/{version}"
            for version in versions
            if version < oldest_retained
        )

    def is_older_than(self, other: "StoredTable") -> bool:
        """Return whether ``other`` was written more recently than this table."""
        markers = [
            Folder(self.spark, f"{table.location()}/_SUCCESS")
            for table in (self, other)
        ]
        return markers[0].modified_at() < markers[1].modified_at()

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        self._attach()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def scan(self) -> DataFrame:
        """Read the table by path, bypassing the catalog."""
        metadata = self._description(self._finished())
        return self.spark.read.load(
            self.location(), metadata["format"], to_ddl(metadata["columns"])
        )

    def storage_format(self) -> str:
        return self._description(self._finished())["format"]

    def notes(self) -> dict:
        return self._description(self._finished())["notes"]

    def annotate(self, notes: Mapping) -> "StoredTable":
        self._redescribe(notes=dict(notes))
        return self

    def save(
        self,
        rows: DataFrame,
        overwrite: bool = False,
        storage_format: str | None = None,
        notes: Mapping | None = None,
    ) -> "StoredTable":
        """Write ``rows`` as a new version. The path must be empty unless ``overwrite`` is set.

        ``storage_format`` is passed to Spark; an existing table keeps its format by default.
        """
        if not overwrite and self._occupied():
            raise FileExistsError(
                f"{self.path} already holds data; pass overwrite=True"
            )
        version = self._next_version()
        version_dir = Folder(self.spark, f"{self.path}/{version}")
        storage_format = storage_format or (
            self.storage_format() if self.exists() else "parquet"
        )
        metadata = {
            "format": storage_format,
            "columns": dict(rows.dtypes),
            "notes": notes or {},
        }
        self._description_file(version).write_text(json.dumps(metadata))
        self._write(rows, version_dir.uri(), self._buckets(version), storage_format)
        self._publish(version, dict(rows.dtypes))
        log.info("Stored %s in %s", self.name, version_dir.uri())
        self._written.append(version_dir)
        if len(self._written) > _MAX_RETAINED_VERSIONS:
            self._written.pop(0).remove()
        return self

    def create(self, schema: Columns, overwrite: bool = False) -> "StoredTable":
        """Create an empty table with the given schema."""
        typed_cols = [
            lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
        ]
        return self.save(self.spark.range(0).select(*typed_cols), overwrite)

    def append(self, rows: DataFrame) -> "StoredTable":
        """Append rows by column position, cast to the table's types. Not idempotent."""
        self._attach()
        # Writes to one directory share a staging area unless their attempt IDs differ, and would
        # commit any files left there by a killed write.
        attempt_id = uuid.uuid4().int % 10**9
        rows.sparkSession.sql(
            f"INSERT INTO IDENTIFIER(:name) WITH ('{_ATTEMPT_OPTION}' = '{attempt_id}')"
            " SELECT * FROM {rows}",
            {"name": self.name},
            rows=rows,
        )
        return self

    def add_column(self, column: str, data_type: str) -> "StoredTable":
        """Add a column without rewriting any data; it is null for existing rows."""
        self._attach()
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({to_ddl({column: data_type})})",
            {"name": self.name},
        )
        self._redescribe(columns=dict(self.spark.table(self.name).dtypes))
        return self

    def update(self, assignments: Mapping[str, Column]) -> "StoredTable":
        """Update existing columns in every row using the given column expressions."""
        return self.rewrite(lambda rows: rows.withColumns(dict(assignments)))

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> "StoredTable":
        """Overwrite the table with ``transform`` applied to its contents, preserving the schema."""
        current_df = self.read()
        updated_df = transform(current_df)
        if sorted(updated_df.columns) != sorted(current_df.columns):
            raise ValueError(
                f"{self.name} has columns {current_df.columns}, not {updated_df.columns}"
            )
        typed_cols = [
            col(field.name).cast(field.dataType) for field in current_df.schema
        ]
        return self.save(
            updated_df.select(*typed_cols), overwrite=True, notes=self.notes()
        )

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> "StoredTable":
        """Upsert rows by key; a change that fails the ``keep`` predicate deletes its key.

        Keys in ``changes_df`` must be unique and non-null. The operation is idempotent.
        """
        upserts_df = changes_df if keep is None else changes_df.filter(keep)
        return self.rewrite(
            lambda rows: rows.join(changes_df, list(keys), "left_anti").unionByName(
                upserts_df
            )
        )

    def open(self, schema: Columns) -> "StoredTable":
        """Open a table known to have ``schema``, creating it if it doesn't exist."""
        if not self.exists():
            return self.create(schema)
        self._attach(schema)
        return self

    def _versions(self) -> list[str]:
        """List all version directories, committed or not, newest first."""
        names = Folder(self.spark, self.path).names()
        return sorted(filter(_VERSION_PATTERN.fullmatch, names), reverse=True)

    def _is_finished(self, version: str) -> bool:
        return Folder(self.spark, f"{self.path}/{version}/_SUCCESS").exists()

    def _current(self) -> str | None:
        return next(filter(self._is_finished, self._versions()), None)

    def _finished(self) -> str:
        if version := self._current():
            return version
        raise FileNotFoundError(f"{self.path} holds no finished table")

    def _occupied(self) -> bool:
        """Return whether the path contains anything other than uncommitted versions."""
        names = Folder(self.spark, self.path).names()
        return bool(names) and (
            self.exists() or not all(map(_VERSION_PATTERN.fullmatch, names))
        )

    def _buckets(self, version: str | None) -> str | None:
        return (
            _VERSION_PATTERN.fullmatch(version)["buckets"]
            if version and self.bucket_by
            else None
        )

    def _next_version(self) -> str:
        numbers = [
            int(_VERSION_PATTERN.fullmatch(version)["number"])
            for version in self._versions()
        ]
        version = f"v{max(numbers, default=0) + 1:09d}"
        if not self.bucket_by:
            return version
        shuffle_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
        return f"{version}-b{self._buckets(self._current()) or shuffle_partitions}"

    def _description_file(self, version: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{version}/{_METADATA_FILE}")

    def _description(self, version: str) -> dict:
        """Read a version's metadata, falling back to Parquet with the files' merged schema."""
        if (metadata_file := self._description_file(version)).exists():
            return json.loads(metadata_file.read_text())
        df = self.spark.read.parquet(f"{self.path}/{version}", mergeSchema=True)
        return {"format": "parquet", "columns": dict(df.dtypes), "notes": {}}

    def _redescribe(self, **updates: dict) -> None:
        version = self._finished()
        self._description_file(version).write_text(
            json.dumps(self._description(version) | updates)
        )

    def _write(
        self, rows: DataFrame, uri: str, num_buckets: str | None, file_format: str
    ) -> None:
        """Write data to a new version directory, which so far contains only its metadata file."""
        writer = (
            rows.write.format(file_format)
            .mode("append")
            .options(path=uri, **_WRITE_OPTIONS)
        )
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if not num_buckets:
            writer.save()
            return
        # Spark only buckets writes to a table. Dropping the external staging table keeps its files.
        staging_table = f"{self.name}_{uuid.uuid4().hex}"
        register_table(
            self.spark,
            staging_table,
            dict(rows.dtypes),
            uri,
            self._layout(num_buckets),
            file_format,
        )
        writer.bucketBy(int(num_buckets), *self.bucket_by).saveAsTable(staging_table)
        self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": staging_table})

    def _attach(self, schema: Columns | None = None) -> None:
        """Sync the catalog with the latest committed version, for example after a restart."""
        version = self._finished()
        if version != self._published:
            self._publish(version, schema or self._description(version)["columns"])

    def _publish(self, version: str, schema: Columns) -> None:
        """Point the catalog at a committed version, atomically if only the location has changed."""
        uri = Folder(self.spark, f"{self.path}/{version}").uri()
        num_buckets = self._buckets(version)
        file_format = self._description(version)["format"]
        details = _describe_external_table(self.spark, self.name)
        only_location_changed = (
            details
            and not self.partition_by
            and (details.get("Num Buckets"), details.get("Provider"))
            == (num_buckets, file_format)
            and self.spark.table(self.name).dtypes == list(schema.items())
        )
        if only_location_changed:
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                {"name": self.name, "path": uri},
            )
        else:
            register_table(
                self.spark,
                self.name,
                schema,
                uri,
                self._layout(num_buckets),
                file_format,
            )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        self._published = version

    def _layout(self, num_buckets: str | None) -> str:
        clauses = []
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partition_by)})")
        if num_buckets:
            clauses.append(
                f"CLUSTERED BY ({', '.join(self.bucket_by)}) INTO {num_buckets} BUCKETS"
            )
        return " ".join(clauses)
