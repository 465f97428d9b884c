"""Data quality checks for constraints that Parquet tables cannot enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starmart.errors import CheckFailed
from starmart.operators.combine import union_all


class Check(NamedTuple):
    """The result of a data quality check, with its expected and actual counts."""

    name: str
    expected: int
    actual: int

    @property
    def passed(self) -> bool:
        return self.actual == self.expected

    def __str__(self) -> str:
        return f"{self.name} (expected {self.expected}, found {self.actual})"


def enforce_checks(checks: Iterable[Check]) -> None:
    """Raise ``CheckFailed`` if any check failed, listing every failure in the message."""
    failures = [str(check) for check in checks if not check.passed]
    if failures:
        raise CheckFailed(f"Failed checks: {'; '.join(failures)}")


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table using a single query."""
    counts = (
        df.agg(lit(name).alias("name"), count("*").alias("rows"))
        for name, df in tables.items()
    )
    return dict(union_all(counts).collect())


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts in ``copies``. Nulls compare equal."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")


def check_unique(name: str, df: DataFrame, keys: Sequence[str]) -> Check:
    """Check that ``df`` has no duplicate keys."""
    return Check(name, 0, find_duplicate_keys(df, keys).count())


def check_empty(name: str, violations: DataFrame) -> Check:
    """Check that ``violations`` has no rows."""
    return Check(name, 0, violations.count())
