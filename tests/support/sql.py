"""Helpers that run SQL on DuckDB and compare the results with Spark's."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import duckdb
import pytest

from tests.support.exports import EXPORTED_TABLES


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in EXPORTED_TABLES:
        connection.read_parquet(
            f"{export_dir}/{table.source_name}.parquet"
        ).create_view(table.source_name)
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match as multisets. Floats are compared with a tolerance, all other values exactly."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    expected_approx = [
        [
            pytest.approx(v, rel=1e-8, abs=1e-9) if isinstance(v, float) else v
            for v in row
        ]
        for row in expected
    ]
    assert [list(row) for row in actual] == expected_approx


def assert_matches_sql(
    columns: list[str], rows: Iterable[Sequence], export_dir: str, sql: str
) -> None:
    with connect(export_dir) as connection:
        result = connection.execute(sql)
        assert columns == [description[0] for description in result.description]
        assert_same_rows(rows, result.fetchall())


def _sort_key(row: Sequence) -> list:
    return [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row
    ]
