"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from adlantern.sources.schemas import EXPORTS


def run_sql(exports_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the exports in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in EXPORTS:
            path = Path(exports_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only the given columns."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first. Doubles are compared last so floating-point error can't reorder rows."""

    def key(row: tuple) -> tuple:
        exact_keys = [_sort_key(value) for value in row]
        return exact_keys, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=key)


def _sort_key(value) -> tuple:
    if value is None or isinstance(value, float):
        return (value is not None, 0)
    return (True, repr(value) if isinstance(value, (list, dict)) else value)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for doubles."""
    for got, wanted in zip(sort_rows(actual), sort_rows(expected)):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def assert_matches_sql(frame: DataFrame, exports_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns (in order) and rows as the DuckDB query result."""
    columns, expected = run_sql(exports_dir, query)
    assert frame.columns == columns, f"{frame.columns} != {columns}"
    assert_same_rows(rows_of(frame), expected)
