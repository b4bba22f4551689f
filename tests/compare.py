"""Helpers to compare Spark results with DuckDB results or expected rows computed in Python."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import starmap
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledeline.sources.inputs import SCHEMAS


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_key), [value for value in row if isinstance(value, float)]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, regardless of the session or system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[map(_normalize_value, column.to_pylist()) for column in columns]))


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            starmap(_values_equal, zip(row, expected_row, strict=True))
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition("[")[0]) for column in table.schema
    ]


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result's column names, types and rows match those of a DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert_rows_equal(actual, collect_rows(expected))
