"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from starsift.schemas import INPUT_TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of ``df`` as plain tuples."""
    return list(zip(*df.toArrow().to_pydict().values(), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 2e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, collect_rows(data) if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, {len(expected_rows)} expected"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
