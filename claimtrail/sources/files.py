"""Helpers for working with Parquet by path rather than by table name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, replace, url_decode


def export_parquet(
    df: DataFrame, output_path: str, exclude_columns: Sequence[str]
) -> DataFrame:
    """Write ``df`` to a new Parquet directory without ``exclude_columns``, and read it back.

    The executors write the files, so the export can be of any size. Excluded columns that don't
    exist are ignored. Fails if ``output_path`` already exists.
    """
    df.drop(*exclude_columns).write.parquet(output_path, compression="snappy")
    return df.sparkSession.read.parquet(output_path)


def list_data_files(scan_df: DataFrame) -> DataFrame:
    """Return the name, size in bytes and row count of each non-empty file in a file scan.

    No data columns are read.
    """
    # Spark returns a URI-encoded name, so escape literal plus signs before URL decoding.
    file_name = url_decode(replace("file_name", lit("+"), lit("%2B")))
    return (
        scan_df.groupBy(
            "_metadata.file_path", "_metadata.file_name", "_metadata.file_size"
        )
        .agg(count("*").alias("num_of_rows"))
        .select(file_name.alias("file_name"), "file_size", "num_of_rows")
    )
