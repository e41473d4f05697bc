"""Readers for the input tables: files or directories named ``<table>.parquet`` under one path."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtrail.functions import Codes
from claimtrail.sources.folders import Folder
from claimtrail.sources.schemas import (
    TABLE_SCHEMAS,
    to_ddl,
    require_columns,
    find_schema_errors,
)
from claimtrail.sources.workspace import Workspace

MAX_INLINE_CODES = 10_000
BATCH_SETTING = "spark.claimtrail.stream.filesPerBatch"
# About a terabyte: enough to keep a large cluster busy and amortize the sink's per-batch overhead.
DEFAULT_FILES_PER_BATCH = 10_000


def inline_if_short(codes: DataFrame) -> Codes:
    """Collect a one-column DataFrame of codes as literals, up to ``MAX_INLINE_CODES`` rows.

    Literals become a hash-set lookup inside the scan, with no join. A larger DataFrame is returned
    unchanged and matched by a subquery, which Spark plans as a join.
    """
    rows = codes.take(MAX_INLINE_CODES + 1)
    return codes if len(rows) > MAX_INLINE_CODES else sorted({code for (code,) in rows})


@dataclass(frozen=True)
class ClaimsFolder:
    """Batch and streaming readers for the input tables, with their declared schemas.

    Every job accepts an instance in place of a path. Tables mapped to ``database.table`` in
    ``named`` are read from the catalog. If ``saved`` is the workspace of a saved study, batch jobs
    read the cohort's lines from its base table, and read the medical claims only if they also need
    other lines.
    """

    spark: SparkSession
    path: str
    named: Mapping[str, str | None] = field(default_factory=dict)
    saved: Workspace | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, claims: "Claims", **named: str | None
    ) -> "ClaimsFolder":
        """Build the readers for a job's input, adding the catalog table overrides in ``named``."""
        folder = claims if isinstance(claims, cls) else cls(spark, claims)
        overrides = {table: name for table, name in named.items() if name}
        return replace(folder, named={**folder.named, **overrides})

    def __post_init__(self):
        if unknown_tables := self.named.keys() - TABLE_SCHEMAS.keys():
            raise ValueError(
                f"There are no input tables named {sorted(unknown_tables)}"
            )

    def location(self, table: str) -> str:
        return f"{str(self.path).rstrip('/')}/{table}.parquet"

    def tables(self) -> list[str]:
        """List the available input tables. Raises FileNotFoundError if there are none."""
        available_tables = [
            table
            for table in TABLE_SCHEMAS
            if self.named.get(table)
            or Folder(self.spark, self.location(table)).exists()
        ]
        if not available_tables:
            raise FileNotFoundError(
                f"{self.path} holds none of the tables {', '.join(TABLE_SCHEMAS)}"
            )
        return available_tables

    def problems(self) -> list[str]:
        """List mismatches with the declared schemas, based on one file per table."""
        return [
            f"{table}: {error}"
            for table in self.tables()
            if not self.read(table).isEmpty()
            for error in find_schema_errors(
                self.read_as_delivered(table), TABLE_SCHEMAS[table]
            )
        ]

    def read_as_delivered(self, table: str) -> DataFrame:
        """Read the table with its source schema, taken from the files or the catalog."""
        if name := self.named.get(table):
            return self.spark.table(name)
        return self.spark.read.parquet(self.location(table))

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema. Columns missing from the files are null."""
        if name := self.named.get(table):
            df = self.spark.table(name)
            require_columns(df, TABLE_SCHEMAS[table])
            return df.select(*TABLE_SCHEMAS[table])
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            self.location(table)
        )

    def code_list(self, name: str) -> Codes:
        """Return the codes of the named list in ``code_sets``."""
        codes_df = self.read("code_sets").filter(col("set_name") == name).select("code")
        codes = inline_if_short(codes_df)
        if codes == []:
            raise ValueError(
                f"The code list {name} is empty in {self.location('code_sets')}"
            )
        return codes

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream, with at most ``BATCH_SETTING`` files per micro-batch."""
        files_per_batch = self.spark.conf.get(
            BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
        )
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if name := self.named.get(table):
            return reader.table(name).select(*self.read(table).columns)
        # A plain path must be a directory to be streamed; a glob may also match a single file.
        return reader.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            self.location(f"{{{table}}}")
        )


Claims = str | ClaimsFolder
