"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadtick.schemas import TABLES

_DUCKDB_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "BLOB": "binary"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load every table from ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create(name)
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect(data_dir).sql(sql).fetchall()


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance; NaN equals NaN."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row}, among {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    connection = connect(data_dir)
    expected = connection.sql(sql)
    expected_types = [
        _DUCKDB_TYPE_NAMES.get(str(t), str(t).lower()) for t in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df, expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error does not affect row order."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]
