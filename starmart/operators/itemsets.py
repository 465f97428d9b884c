"""Frequent itemset mining by pattern growth (Han, Pei and Yin, 2000), using DataFrames instead of an FP-tree.

MLlib's FPGrowth builds a tree per task and traverses it recursively, so a single basket with a few hundred frequent
items overflows the stack and crashes the executor. Here each *branch* is a row holding a frequent itemset (the
prefix), the subsequent items that could extend it, and the number of baskets it represents. Identical branches are
merged, as in an FP-tree, and each iteration extends all itemsets by one item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
)

from starmart.operators.combine import union_all
from starmart.operators.joins import aggregate_by_key
from starmart.runtime.scratch import ScratchScope, scratch_scope, spilled


def find_frequent_itemsets(
    basket_items: DataFrame, min_support_count: int
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_support_count`` baskets.

    ``basket_items`` must have one row per distinct (``basket``, ``item``) pair. The result has ``items``,
    sorted ascending, and ``baskets``, the exact support count.
    """
    with scratch_scope(basket_items.sparkSession) as scope:
        return _grow_itemsets(
            _build_baskets(basket_items, min_support_count), min_support_count, scope
        )


def _grow_itemsets(
    branches: DataFrame, min_support_count: int, scope: ScratchScope
) -> DataFrame:
    itemset_dfs = []
    while True:
        branches = spilled(_extend_prefixes(branches))
        extensions = scope.keep(
            branches.select("prefix", explode("rest").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_support_count)
        )
        itemset_dfs.append(
            extensions.selectExpr(
                "sort_array(array_append(prefix, item)) AS items", "baskets"
            )
        )
        # A larger itemset needs at least two frequent extensions of the same prefix; other items can be pruned.
        candidates = aggregate_by_key(
            extensions, "prefix", collect_list("item").alias("viable")
        ).filter("size(viable) > 1")
        if candidates.isEmpty():
            return union_all(itemset_dfs)
        branches = branches.join(candidates, "prefix").withColumn(
            "rest", array_intersect("rest", "viable")
        )


def _build_baskets(basket_items: DataFrame, min_support_count: int) -> DataFrame:
    """Convert each basket to a branch with an empty prefix.

    Only frequent items are collected, so their number bounds the basket size even for very large orders. Items
    are sorted by ascending frequency, so an item that is in every basket sorts last and never starts a branch.
    """
    frequent_items = aggregate_by_key(
        basket_items, "item", count("*").alias("popularity")
    ).filter(col("popularity") >= min_support_count)
    return (
        basket_items.join(frequent_items, "item")
        .groupBy("basket")
        .agg(expr("sort_array(collect_list(struct(popularity, item))).item AS rest"))
        .selectExpr("slice(rest, 1, 0) AS prefix", "rest", "1L AS baskets")
    )


def _extend_prefixes(branches: DataFrame) -> DataFrame:
    """Create a branch for each item in ``rest``, appending it to the prefix and keeping only the items after it."""
    return (
        branches.selectExpr(
            "prefix", "rest", "baskets", "posexplode(rest) AS (position, item)"
        )
        .filter("position + 1 < size(rest)")
        .groupBy(
            expr("array_append(prefix, item) AS prefix"),
            expr("slice(rest, position + 2, size(rest)) AS rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
