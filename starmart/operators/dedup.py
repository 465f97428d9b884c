"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    row_number,
    spark_partition_id,
    when,
)


@dataclass(frozen=True)
class Descending:
    """Marks an integer or date column for descending sort order."""

    column: str


Ordering = Sequence[str | Descending]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Ordering = ()
) -> DataFrame:
    """Keep the first row per key by ``order_by``, breaking ties on the remaining columns from left to right.

    Columns sort ascending unless wrapped in ``Descending``, and nulls always sort last. The tie-breakers make
    the result independent of input order. This is an aggregation, so each task shuffles only one row per key,
    and Spark optimizes it to a plain ``DISTINCT`` when only the keys are used downstream.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    column_types = dict(df.dtypes)
    sort_fields = []
    for position, sort_key in enumerate(_total_order(value_cols, order_by)):
        name = _column_name(sort_key)
        sort_fields.append(f"`{name}` IS NULL AS _null_{position}")
        if isinstance(sort_key, Descending):
            int_expr = (
                f"unix_date(`{name}`)" if column_types[name] == "date" else f"`{name}`"
            )
            sort_fields.append(f"~{int_expr} AS _reversed_{position}")
        sort_fields.append(f"`{name}`")
    first_rows = df.groupBy(*keys).agg(
        expr(f"min(struct({', '.join(sort_fields)})) AS _first")
    )
    return first_rows.selectExpr(
        *(f"`{name}`" if name in keys else f"_first.`{name}`" for name in df.columns)
    )


def mark_first(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, flag_col: str
) -> DataFrame:
    """Return all rows, with ``flag_col`` true only for the row per key that ``keep_first`` would keep.

    Rows are ranked within their input partition first, and only the top rows are ranked globally, so a hot
    key is never concentrated in one task. Among exact duplicates, only one row is flagged.
    """
    sort_exprs = [
        _sort_expression(sort_key) for sort_key in _total_order(df.columns, order_by)
    ]
    is_first = (
        row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*sort_exprs)) == 1
    )
    global_bucket = -1
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(is_first, global_bucket).otherwise(col("_heat")))
        .withColumn(flag_col, is_first & (col("_heat") == global_bucket))
        .drop("_heat")
    )


def _column_name(sort_key: str | Descending) -> str:
    return sort_key.column if isinstance(sort_key, Descending) else sort_key


def _sort_expression(sort_key: str | Descending) -> Column:
    return (
        desc_nulls_last(sort_key.column)
        if isinstance(sort_key, Descending)
        else asc_nulls_last(sort_key)
    )


def _total_order(columns: Sequence[str], order_by: Ordering) -> list[str | Descending]:
    order_cols = {_column_name(sort_key) for sort_key in order_by}
    return [*order_by, *(name for name in columns if name not in order_cols)]
