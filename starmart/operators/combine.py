"""Helpers for unioning and aggregating multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drill_across(
    facts: Iterable[DataFrame], grain: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate fact tables to a shared grain, returning one row per key combination found in any of them.

    Using a union instead of a join avoids fan-out, treats null as a regular grouping value, and needs
    only one shuffle with partial aggregation.
    """
    return union_all(facts).groupBy(*grain).agg(*measures)


def sketch_merge_bucket() -> Column:
    """Return a bucket id for merging table-wide sketches in two stages, so that no single task merges them all."""
    return (spark_partition_id() % 256).alias("merge_group")
