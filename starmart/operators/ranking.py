"""Global sorting, row numbering and running totals without shuffling to a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from starmart.runtime.literals import create_literal_df
from starmart.runtime.scratch import checkpointed, spill_compact

SortOrder = Sequence[str | Column]

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 1000


def sort_with_salt(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort a DataFrame with many duplicate sort keys. Columns given by name sort ascending with nulls last.

    Spark sends equal sort keys to one task. Salting with a hash of the other columns distributes ties in a
    deterministic order, and the input partition id distributes identical rows. Both are stable across task retries.
    """
    sort_exprs = [
        asc_nulls_last(sort_key) if isinstance(sort_key, str) else sort_key
        for sort_key in order_by
    ]
    sort_col_names = {sort_key for sort_key in order_by if isinstance(sort_key, str)}
    other_cols = [name for name in rows.columns if name not in sort_col_names]
    tie_breakers = {
        **({"_content": xxhash64(*other_cols)} if other_cols else {}),
        "_origin": spark_partition_id(),
    }
    return (
        rows.withColumns(tie_breakers)
        .orderBy(*sort_exprs, *tie_breakers)
        .drop(*tie_breakers)
    )


def number_rows(
    rows: DataFrame, name: str, order_by: SortOrder, start: int = 1, step: int = 1
) -> DataFrame:
    """Prepend a gapless row number ordered by ``order_by``, such as a surrogate key.

    The input is sorted into range partitions and checkpointed. A row's number is its position in its range plus the
    row counts of all preceding ranges, so only one count per range is collected to the driver.
    """
    ranged_df = _materialize_sorted_ranges(rows, order_by)
    range_counts = dict(ranged_df.groupBy("_range").count().collect())
    return ranged_df.select(
        _global_row_number(range_counts, start, step).alias(name), *rows.columns
    )


def number_stored_rows(
    rows: DataFrame, name: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Number a stored table like ``number_rows``, without a checkpoint. The first sort key must be an integer id.

    Range bounds and counts are computed from the id column alone, and rows are numbered lazily during the caller's
    write. If the ids are too skewed, this falls back to ``number_rows``, which splits hot ids and gives the same result.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = num_partitions * _RANGES_PER_PARTITION
    ranged_df = with_id_ranges(rows, order_by[0], num_ranges)
    range_counts = dict(ranged_df.groupBy("_range").count().collect())
    if (
        max(range_counts.values(), default=0)
        > sum(range_counts.values()) / num_partitions
    ):
        return number_rows(rows, name, order_by, start)
    return _with_positions(ranged_df, order_by).select(
        _global_row_number(range_counts, start).alias(name), *rows.columns
    )


def with_id_ranges(
    rows: DataFrame, key: str, num_ranges: int, row_count: int | None = None
) -> DataFrame:
    """Add ``_range``, bucketing rows by ascending integer id into at most ``num_ranges`` ranges of similar size.

    Null ids sort last. If ``row_count`` is given, the bounds are estimated from a sample.
    """
    with_id_df = rows.withColumn("_id", coalesce(col(key).cast("double"), lit(2.0**64)))
    ids_df = (
        with_id_df.select("_id").sample(
            min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count), seed=0
        )
        if row_count
        else with_id_df
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        ids_df.approxQuantile("_id", probabilities, 0.1 / num_ranges)
        if probabilities
        else []
    )
    if not bounds:
        return rows.withColumn("_range", lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(bounds)), math.inf],
        inputCol="_id",
        outputCol="_range",
    )
    return bucketizer.transform(with_id_df).select(
        *rows.columns, col("_range").cast("int")
    )


def number_range_partitioned_rows(
    rows: DataFrame, name: str, order_by: Sequence[str]
) -> DataFrame:
    """Number rows like ``number_rows``, using an existing ``_range`` column derived from the leading id.

    Input already partitioned by ``_range`` is not shuffled. Rows are evaluated eagerly and spilled along with their
    position within their range.
    """
    positioned_df = spill_compact(_with_positions(rows, order_by))
    range_counts = dict(positioned_df.groupBy("_range").count().collect())
    return positioned_df.select(
        _global_row_number(range_counts, 1).alias(name), *rows.columns
    ).drop("_range")


def with_running_total(rows: DataFrame, measure: str, order_by: SortOrder) -> DataFrame:
    """Add ``place`` (1-based row number) and the inclusive ``running_total`` and ``grand_total`` of a non-null measure."""
    ranged_df = _materialize_sorted_ranges(rows, order_by)
    subtotals_df = ranged_df.groupBy("_range").agg(count("*"), F.sum(measure))
    sum_type = subtotals_df.dtypes[-1][1]

    offsets = []
    cumulative_count = 0
    cumulative_sum = 0
    for range_id, row_count, subtotal in sorted(subtotals_df.collect()):
        offsets.append((range_id, cumulative_count, cumulative_sum))
        cumulative_count = cumulative_count + row_count
        cumulative_sum = cumulative_sum + subtotal
    offsets_df = create_literal_df(
        rows.sparkSession,
        offsets,
        f"_range int, _rows_before bigint, _sum_before {sum_type}",
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranged_df.join(offsets_df, "_range").select(
        *rows.columns,
        expr("_rows_before + _position + 1").alias("place"),
        (col("_sum_before") + F.sum(measure).over(running_window)).alias(
            "running_total"
        ),
        lit(cumulative_sum).cast(sum_type).alias("grand_total"),
    )


def _global_row_number(
    range_counts: dict[int, int], start: int, step: int = 1
) -> Column:
    """Build the global row number from ``_range``, ``_position`` and the row count of each range."""
    offsets = accumulate(
        (
            range_counts.get(range_id, 0)
            for range_id in range(max(range_counts, default=0))
        ),
        initial=0,
    )
    row_index_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _position"
    )
    return expr(f"{start} + {step} * ({row_index_sql})")


def _with_positions(ranged_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    range_window = Window.partitionBy("_range").orderBy(*map(asc_nulls_last, order_by))
    return ranged_df.withColumn(
        "_position", row_number().over(range_window).cast("bigint") - 1
    )


def _materialize_sorted_ranges(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort and checkpoint rows with their range and position, as recomputation could sample different range bounds."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    positioned_df = sort_with_salt(rows, order_by).withColumns(
        {"_range": spark_partition_id(), "_position": position}
    )
    return checkpointed(positioned_df)
