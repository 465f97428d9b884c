"""Route each row to exactly one of two outputs so that no row is silently dropped."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmart.functions.mapping import Condition, case_when, holds


class SplitResult(NamedTuple):
    kept: DataFrame
    rejected: DataFrame


def split_rows(df: DataFrame, condition: Condition) -> SplitResult:
    """Split rows into kept (the condition is true) and rejected (it is false or null)."""
    is_valid = holds(condition)
    return SplitResult(df.filter(is_valid), df.filter(~is_valid))


def with_reason_code(df: DataFrame, reject_rules: Mapping[str, Condition]) -> DataFrame:
    """Add ``reason_code``: the name of the first matching reject rule, or null for a valid row."""
    return df.withColumn("reason_code", case_when(reject_rules.items()))


def split_by_reason(df: DataFrame) -> SplitResult:
    """Keep the rows with a null ``reason_code`` and reject the rest."""
    valid_df, rejected_df = split_rows(df, "reason_code IS NULL")
    return SplitResult(valid_df.drop("reason_code"), rejected_df)
