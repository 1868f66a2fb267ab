"""Helpers for comparing Spark results with expected rows or with DuckDB queries over the same files."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "binary": "BLOB",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the query, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        actual_types = [
            _DUCKDB_TYPES.get(dtype, dtype.upper()).split("<")[0]
            for _, dtype in result.dtypes
        ]
        assert actual_types == [str(dtype).split("(")[0] for dtype in expected.types]
        expected_rows = expected.fetchall()
    assert_same_rows(result, expected_rows)
    return len(expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, as summation order varies."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert _values_match(
            got, wanted
        ), f"got {got}, expected {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    row_tuples = [
        _to_tuples(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(row_tuples, key=_sort_key)


def _to_tuples(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, (tuple, list)) else value


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
