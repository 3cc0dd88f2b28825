"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from radiocov.schemas import INPUT_LAYOUTS


def _row_sort_key(row: tuple) -> list:
    return [
        (0,) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]


def rows(result, *columns: str) -> list[tuple]:
    """Collect a DataFrame or iterable as sorted tuples. ``columns`` only applies to DataFrames."""
    if isinstance(result, DataFrame):
        result = (result.selectExpr(*columns) if columns else result).collect()
    return sorted(map(tuple, result), key=_row_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def database(data_dir: str, **overrides) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with a view per input table in ``data_dir``, or its Arrow table override."""
    connection = duckdb.connect()
    for name in INPUT_LAYOUTS.keys() - overrides.keys():
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def assert_matches_sql(result: DataFrame, connection, sql: str) -> None:
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows, "an empty result proves nothing"
    assert_same_rows(result, expected_rows)
