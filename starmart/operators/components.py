"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration shortens all
paths at once, so even a chain of millions of edges converges in a few dozen iterations, and the edge count
never grows. Neighborhoods are only aggregated and joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from starmart.operators.joins import aggregate_by_key
from starmart.runtime.scratch import scratch_scope, spilled


def link_by_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges from each node to the minimum node sharing its non-null value, avoiding all-pairs edges."""
    shared_values = aggregate_by_key(
        df, value_col, F.min(node_col).alias("low"), F.max(node_col).alias("_greatest")
    ).filter("low != _greatest")
    return df.join(shared_values, value_col).select(col(node_col).alias("high"), "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the minimum node id.

    Component roots (the minimum nodes) and isolated nodes are omitted from the result.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with scratch_scope(edges.sparkSession) as scope:
        edges = spilled(edges.filter("high != low").distinct())
        while not _is_star_forest(edges):
            edges = spilled(_small_star(_large_star(edges)))
        return scope.keep(edges).selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum node in its neighborhood, including itself."""
    min_neighbors = aggregate_by_key(
        edges, "high", F.min("low").alias("least")
    ).withColumnRenamed("high", "low")
    return edges.join(min_neighbors, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = aggregate_by_key(edges, "high", F.min("low").alias("least"))
    return (
        edges.join(min_neighbors, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_child)")
    degrees = endpoints.groupBy("node").agg(
        count_if("is_child").alias("parents"), count("*").alias("degree")
    )
    return degrees.filter("parents > 0 AND degree > 1").isEmpty()
