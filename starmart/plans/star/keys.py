"""Surrogate keys for dimensions and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.model.table import Table
from starmart.operators.ranking import (
    number_range_partitioned_rows,
    number_rows,
    number_stored_rows,
)


def with_surrogate_keys(table: Table, df: DataFrame, start: int = 1) -> DataFrame:
    """Assign deterministic surrogate keys by numbering rows in order of source id, then the remaining columns."""
    return number_rows(df, table.key, _get_sort_columns(table, df), start)


def with_surrogate_keys_spilled(table: Table, df: DataFrame) -> DataFrame:
    """Like ``with_surrogate_keys``, for input already spilled to scratch storage. Avoids checkpointing a large fact."""
    return number_stored_rows(df, table.key, _get_sort_columns(table, df))


def with_surrogate_keys_by_range(table: Table, df: DataFrame) -> DataFrame:
    """Like ``with_surrogate_keys``, for input range-partitioned by source id. Avoids shuffling a large fact."""
    return number_range_partitioned_rows(df, table.key, _get_sort_columns(table, df))


def _get_sort_columns(table: Table, df: DataFrame) -> list[str]:
    return [name for name in table.stored_types if name in df.columns]
