"""Helpers for comparing a Spark DataFrame with a DuckDB result or a list of expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("registrations", "registry_text", "registry_lines", "registry_feed")
SPARK_TYPE_NAMES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the tables in ``data_dir`` loaded by name."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {table} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` matches the query's columns, types and rows, ignoring row order."""
    expected = connection.sql(sql)
    types = [SPARK_TYPE_NAMES[str(data_type)] for data_type in expected.types]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(df, expected.fetchall())


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing for accumulated floating-point error."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values into a list, preserving row order."""
    return [row[column] for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rows align even if floats differ in the last digits."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-8, abs_tol=1e-7)
    return actual == wanted
