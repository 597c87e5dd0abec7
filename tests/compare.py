"""Helpers for comparing Spark results against DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from seatrack.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def query(data_dir: str | Path, sql: str) -> list[dict]:
    relation = connect_duckdb(data_dir).sql(sql)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps as naive UTC datetimes."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    assert_same_rows(records(df), query(data_dir, sql))


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6f}" if isinstance(value, float) else ""
        for value in row.values()
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-7) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
