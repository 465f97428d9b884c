"""Enrich order lines with order, product and category attributes while preserving their grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model.rules import UNKNOWN_CATEGORY
from starmart.operators.joins import lookup
from starmart.sources.staging import open_staging


def lookup_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Enrich staged order lines using lookups that preserve the row count, even with duplicate or unmatched keys."""
    staging = open_staging(spark, location)
    order_columns = {"order_date": "order_date", "order_status": "order_status"}
    product_columns = {"cost_unit_price": "cost_price", "category_id": "category_id"}
    lines = staging.order_items.select("order_item_id", "order_id", "product_id")
    enriched = lookup(
        lines, staging.orders, ["order_id"], order_columns, found="order_found"
    )
    enriched = lookup(
        enriched,
        staging.products,
        ["product_id"],
        product_columns,
        found="product_found",
    )
    enriched = lookup(
        enriched,
        staging.categories,
        ["category_id"],
        {"category_name": "category_name"},
        defaults={"category_name": UNKNOWN_CATEGORY},
    )
    return enriched.select(
        *lines.columns,
        "order_found",
        "product_found",
        *order_columns,
        "cost_unit_price",
        "category_name",
    )
