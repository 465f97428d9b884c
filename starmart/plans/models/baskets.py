"""Market basket analysis: find products that are frequently bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, try_divide

from starmart.model.rules import REVENUE_STATUSES
from starmart.operators.itemsets import find_frequent_itemsets
from starmart.operators.joins import semi_join
from starmart.plans.reports.order_amounts import filter_orders_by_status
from starmart.runtime.scratch import checkpointed
from starmart.sources.staging import open_staging


def frequent_product_sets(
    spark: SparkSession, location: str, min_baskets: int = 5, min_support: float = 0.001
) -> DataFrame:
    """Return the itemsets of two or more products that meet both ``min_baskets`` and the ``min_support`` fraction.

    A basket is the distinct products of a completed order, counting only lines with a positive quantity.
    """
    staging = open_staging(spark, location)
    valid_items_df = staging.order_items.filter(
        "quantity > 0 AND product_id IS NOT NULL"
    )
    basket_items_df = checkpointed(
        semi_join(
            valid_items_df,
            filter_orders_by_status(staging, REVENUE_STATUSES),
            "order_id",
        )
        .selectExpr("order_id AS basket", "product_id AS item")
        .distinct()
    )
    total_baskets = basket_items_df.select("basket").distinct().count()
    min_support_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets)
    )
    return find_frequent_itemsets(basket_items_df, min_support_count).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )
