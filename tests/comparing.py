"""Assertion helpers for comparing Spark results with DuckDB and plain Python results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def _to_hashable(value: Any) -> Any:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _to_duckdb_type(spark_type: str) -> str:
    if spark_type.startswith("array<"):
        return _to_duckdb_type(spark_type[6:-1]) + "[]"
    return _DUCKDB_TYPES.get(spark_type, spark_type)


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, counting duplicates and ignoring order."""
    actual_counts = Counter(map(_to_hashable, actual.collect()))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows: {unexpected[:3]!r:.800}\n{len(missing)} lacking: {missing[:3]!r:.800}"
        )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')")
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, column types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == list(expected.columns)
        assert [_to_duckdb_type(dtype) for _, dtype in actual.dtypes] == [
            str(dtype).lower() for dtype in expected.types
        ]
        assert_rows_equal(actual, expected.fetchall())
