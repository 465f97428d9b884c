"""Product reports: ABC classification, return rates and sales of inactive products."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, lit, try_divide

from starmart.functions.mapping import case_when, holds
from starmart.functions.money import line_net_amount, ratio, total
from starmart.model.rules import REVENUE_STATUSES
from starmart.operators.joins import semi_join, aggregate_by_key, allow_skew_split
from starmart.operators.ranking import with_running_total
from starmart.plans.reports.order_amounts import count_rows_per_order
from starmart.sources.staging import open_staging

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def product_revenue_classes(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative revenue share."""
    staging = open_staging(spark, location)
    revenue = (
        staging.order_items.filter("product_id IS NOT NULL")
        .join(count_rows_per_order(staging, statuses), "order_id")
        .groupBy("product_id")
        .agg(total(line_net_amount() * col("copies")).alias("net_revenue"))
        .filter("net_revenue > 0")
    )
    class_conditions = [
        (name, f"(running_total - net_revenue) * 100 < grand_total * {threshold}")
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    ]
    return with_running_total(
        revenue, "net_revenue", [desc("net_revenue"), "product_id"]
    ).select(
        "product_id",
        "net_revenue",
        "place",
        ratio("running_total", "grand_total").alias("cumulative_share"),
        case_when(class_conditions, default="C").alias("revenue_class"),
    )


def kpi_return_rate(spark: SparkSession, location: str) -> DataFrame:
    """Compute the share of distinct orders that were returned: overall, per product and per category."""
    staging = open_staging(spark, location)
    orders = aggregate_by_key(
        staging.orders,
        "order_id",
        bool_or(holds("order_status = 'Returned'")).alias("returned"),
    )
    product_categories = staging.products.select("product_id", "category_id").distinct()
    orders_by_scope = (
        allow_skew_split(staging.order_items.join(orders, "order_id"), "order_id")
        .join(product_categories, "product_id", "left")
        .selectExpr(
            "stack(2, 'product', product_id, 'category', category_id) AS (scope, member_id)",
            "order_id",
            "returned",
        )
        .distinct()
    )
    agg_exprs = [
        count("*").alias("orders_count"),
        count_if("returned").alias("returned_orders"),
    ]
    overall = orders.agg(
        lit("all").alias("scope"),
        lit(None).cast("bigint").alias("member_id"),
        *agg_exprs,
    )
    counts_by_scope = overall.unionByName(
        orders_by_scope.groupBy("scope", "member_id").agg(*agg_exprs)
    )
    return counts_by_scope.withColumn(
        "return_rate", try_divide("returned_orders", "orders_count")
    )


def inactive_product_sales(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Return sales volume, revenue and last order date for products that are marked inactive but have sales."""
    staging = open_staging(spark, location)
    orders = count_rows_per_order(
        staging, statuses, F.max("order_date").alias("order_date")
    )
    return (
        semi_join(
            staging.order_items,
            staging.products.filter("active_flag = 0"),
            "product_id",
        )
        .join(orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(col("quantity") * col("copies")).alias("units"),
            total(line_net_amount() * col("copies")).alias("net_revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )
