"""Helpers for comparing Spark results with DuckDB results and literal rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from claimtrail.sources.schemas import TABLE_SCHEMAS


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in the data directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as hashable tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in table.to_pylist()
    ]


def assert_rows_equal(actual_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match, including duplicate counts, ignoring row order."""
    assert Counter(collect_rows(actual_df)) == Counter(expected)


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        sorted(collect_rows(actual), key=_non_float_sort_key),
        sorted(collect_rows(expected), key=_non_float_sort_key),
    ):
        assert row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def get_physical_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    with duckdb.connect() as connection:
        relation = connection.from_arrow(table)
        return list(zip(relation.columns, map(str, relation.types)))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
