"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = (
            table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
        )
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def index_rows_by(df: DataFrame, key: str) -> dict:
    """Collect the rows into a dict keyed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual_counts = _to_row_counter(actual)
    expected_counts = _to_row_counter(expected)
    actual_only = sorted(
        (actual_counts - expected_counts).elements(), key=_approx_sort_key
    )
    expected_only = sorted(
        (expected_counts - actual_counts).elements(), key=_approx_sort_key
    )
    for actual_row, expected_row in zip(actual_only, expected_only):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_only) == len(
        expected_only
    ), f"extra {actual_only[len(expected_only):]}, missing {expected_only[len(actual_only):]}"


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str):
    """Assert that the schema and rows match DuckDB's result for ``sql`` over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        )
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            actual.dtypes == expected_dtypes
        ), f"found {actual.dtypes}, expected {expected_dtypes}"
        assert_rows_equal(actual, expected.fetchall())


def _to_row_counter(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def _approx_sort_key(row: tuple) -> tuple:
    exact_key = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_key = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return exact_key, rounded_key


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-11)
    return found == wanted
