"""Helpers for order-insensitive result comparison with floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)

    def sort_key(row: tuple) -> list[tuple]:
        return [(v is None, 0 if v is None or isinstance(v, list) else v) for v in row]

    return sorted(zip(*values), key=sort_key)


def is_close(actual: object, expected: object) -> bool:
    """Return whether two nested values are equal within floating-point tolerance."""
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return is_close(list(actual.items()), list(expected.items()))
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Fail on the first mismatched row, or if the row counts differ."""
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(
            actual_row, expected_row
        ), f"got {actual_row!r:.500}, expected {expected_row!r:.500}"
    assert len(actual) == len(expected)
