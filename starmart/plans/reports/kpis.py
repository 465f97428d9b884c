"""Baseline KPIs computed directly from staging. ``statuses`` selects which orders count as revenue."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    lit,
)

from starmart.functions.dates import month_start
from starmart.functions.money import extended_amount, line_net_amount, ratio, total
from starmart.model.rules import REVENUE_STATUSES, UNKNOWN_CATEGORY
from starmart.operators.assertions import find_duplicate_keys
from starmart.operators.joins import allow_skew_split
from starmart.plans.reports.order_amounts import (
    count_rows_per_order,
    compute_order_values,
    filter_orders_by_status,
)
from starmart.plans.star.line_joins import make_line_joiner
from starmart.sources.staging import Staging, open_staging


def kpi_sales_lines(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Return the lines of completed orders with their product, category, month and amounts."""
    staging = open_staging(spark, location)
    return (
        staging.order_items.join(filter_orders_by_status(staging, statuses), "order_id")
        .join(_get_product_catalogue(staging), "product_id", "left")
        .select(
            "order_id",
            "order_date",
            month_start("order_date").alias("order_month"),
            "channel",
            "order_status",
            "product_id",
            "product_name",
            "category_name",
            "quantity",
            "unit_price",
            "discount_amount",
            extended_amount().alias("gross_amount"),
            line_net_amount().alias("net_amount"),
        )
    )


def kpi_revenue_summary(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Return gross and net revenue, order count and average order value, matching ``kpi_sales_lines`` totals.

    Only duplicate catalogue products can change a total, so only those are joined, with their row counts as weights.
    """
    staging = open_staging(spark, location)
    duplicates = find_duplicate_keys(
        _get_product_catalogue(staging), ["product_id"]
    ).withColumnRenamed("copies", "listings")
    weight = coalesce("listings", lit(1))
    order_totals = (
        staging.order_items.join(
            allow_skew_split(duplicates, "product_id"), "product_id", "left"
        )
        .groupBy("order_id")
        .agg(
            F.sum(extended_amount() * weight).alias("gross"),
            F.sum(line_net_amount() * weight).alias("net"),
        )
    )
    order_counts = (
        filter_orders_by_status(staging, statuses)
        .groupBy("order_id")
        .agg(count("*").alias("copies"))
    )
    return (
        order_totals.join(order_counts, "order_id")
        .agg(
            total("gross * copies").alias("gross_revenue"),
            total("net * copies").alias("net_revenue"),
            count("*").alias("completed_orders"),
        )
        .withColumn("average_order_value", ratio("net_revenue", "completed_orders"))
    )


def kpi_sales_by_month(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Return completed order count and net revenue per month, in chronological order with null dates last."""
    months = _aggregate_revenue_by(
        open_staging(spark, location), statuses, order_month=month_start("order_date")
    )
    return months.orderBy(asc_nulls_last("order_month"))


def kpi_sales_by_channel(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Return completed order count and net revenue per raw channel value, highest revenue first."""
    channels = _aggregate_revenue_by(
        open_staging(spark, location), statuses, channel=col("channel")
    )
    return channels.orderBy(desc_nulls_last("net_revenue"), "channel")


def kpi_sales_by_city(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Return net revenue by the order's raw city value, highest revenue first."""
    cities = _aggregate_revenue_by(
        open_staging(spark, location), statuses, city=col("city")
    )
    return cities.drop("completed_orders").orderBy(
        desc_nulls_last("net_revenue"), "city"
    )


def kpi_sales_by_category(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Return completed order count and net revenue per category name, highest revenue first.

    An order can count towards multiple categories.
    """
    staging = open_staging(spark, location)
    product_counts = (
        _get_product_catalogue(staging)
        .groupBy("product_id", "category_name")
        .agg(count("*").alias("listings"))
    )
    join_lines = make_line_joiner(staging, staging.order_items, "order_item_id")
    lines = join_lines(
        staging.order_items, count_rows_per_order(staging, statuses), "order_id"
    )
    return (
        join_lines(lines, product_counts, "product_id", "left")
        .groupBy(
            coalesce("category_name", lit(UNKNOWN_CATEGORY)).alias("category_name")
        )
        .agg(
            count_distinct("order_id").alias("completed_orders"),
            total(line_net_amount() * expr("copies * coalesce(listings, 1)")).alias(
                "net_revenue"
            ),
        )
        .orderBy(desc_nulls_last("net_revenue"), "category_name")
    )


def kpi_discount_impact(spark: SparkSession, location: str) -> DataFrame:
    """Compute discounts as a share of gross revenue across all lines, regardless of order status."""
    totals = open_staging(spark, location).order_items.agg(
        total(extended_amount()).alias("gross_amount"),
        total("discount_amount").alias("total_discount"),
        total(line_net_amount()).alias("net_amount"),
    )
    return totals.withColumn("discount_rate", ratio("total_discount", "gross_amount"))


def _get_product_catalogue(staging: Staging) -> DataFrame:
    catalogue = staging.products.join(staging.categories, "category_id", "left")
    return catalogue.select("product_id", "product_name", "category_name")


def _aggregate_revenue_by(
    staging: Staging, statuses: Collection[str], **attributes: Column
) -> DataFrame:
    return (
        compute_order_values(staging, statuses, **attributes)
        .groupBy(*attributes)
        .agg(
            count("*").alias("completed_orders"),
            total("net_amount").alias("net_revenue"),
        )
    )
