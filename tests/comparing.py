"""Helpers for comparing Spark results with independently computed expected rows."""

import math
from collections import Counter
from collections.abc import Iterable
from itertools import zip_longest

import duckdb
from pyspark.sql import DataFrame

from skyledger.sources.tables import SCHEMAS

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def database(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that rounds doubles to ignore small floating-point differences."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        Counter(collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows))
        for rows in (actual, expected)
    )
    extra_rows = sorted((actual - expected).elements(), key=_sort_key)
    missing_rows = sorted((expected - actual).elements(), key=_sort_key)
    for actual_row, expected_row in zip_longest(extra_rows, missing_rows, fillvalue=()):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    expected = database(data_dir).sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types)), (
        result_df.dtypes,
        expected.columns,
    )
    assert_same_rows(result_df, expected.fetchall())
