"""Basic data quality checks on staging: duplicate keys, nulls, referential integrity and suspect values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmart.functions.money import ratio
from starmart.model.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    STOCK_MOVEMENTS,
)
from starmart.operators.assertions import find_duplicate_keys
from starmart.operators.combine import union_all
from starmart.operators.joins import find_orphans, aggregate_by_key
from starmart.sources.staging import open_staging

_CRITICAL_COLUMNS = {
    CUSTOMERS: "email",
    ORDERS: "customer_id",
    ORDER_ITEMS: "product_id",
}

# Check name -> (child table, parent table). The foreign key has the same name as the parent's key.
_FOREIGN_KEY_CHECKS = {
    "orders without customer": (ORDERS, CUSTOMERS),
    "order_items without order": (ORDER_ITEMS, ORDERS),
    "order_items without product": (ORDER_ITEMS, PRODUCTS),
    "payments without order": (PAYMENTS, ORDERS),
    "stock movements without product": (STOCK_MOVEMENTS, PRODUCTS),
}

# Check name -> (table, column to report, condition that flags the value as suspect).
_VALUE_CHECKS = {
    "products with non-positive active unit_price": (
        PRODUCTS,
        "unit_price",
        "active_flag = 1 AND unit_price <= 0",
    ),
    "order_items with non-positive quantity": (
        ORDER_ITEMS,
        "quantity",
        "quantity <= 0",
    ),
    "order_items with negative discount": (
        ORDER_ITEMS,
        "discount_amount",
        "discount_amount < 0",
    ),
    "payments with negative amount": (PAYMENTS, "amount", "amount < 0"),
}


def check_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate customer, order, line and payment ids, with the total row count for each id."""
    staging = open_staging(spark, location)
    return union_all(
        find_duplicate_keys(staging.read(table), [table.key]).selectExpr(
            f"'{table.name}.{table.key} duplicate' AS check_name",
            f"{table.key} AS key_value",
            "copies AS issue_count",
        )
        for table in (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS)
    )


def check_missing_values(spark: SparkSession, location: str) -> DataFrame:
    """Return the null count of each critical column, including counts of 0."""
    staging = open_staging(spark, location)
    return union_all(
        _count_issues(
            f"{table.name}.{column} null",
            staging.read(table).filter(col(column).isNull()),
        )
        for table, column in _CRITICAL_COLUMNS.items()
    )


def check_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Return rows whose foreign key is null or has no matching parent, across five relationships."""
    staging = open_staging(spark, location)
    return union_all(
        find_orphans(staging.read(child), staging.read(parent), parent.key).selectExpr(
            f"'{check_name}' AS check_name",
            f"{child.key} AS record_id",
            f"{parent.key} AS foreign_key",
        )
        for check_name, (child, parent) in _FOREIGN_KEY_CHECKS.items()
    )


def check_suspect_values(spark: SparkSession, location: str) -> DataFrame:
    """Return suspect prices, quantities, discounts and payment amounts, with the related order and product ids."""
    staging = open_staging(spark, location)
    return union_all(
        staging.read(table)
        .filter(condition)
        .selectExpr(
            f"'{check_name}' AS check_name",
            f"{table.key} AS record_id",
            *(
                id_col if id_col in table.types else f"bigint(NULL) AS {id_col}"
                for id_col in ("order_id", "product_id")
            ),
            f"CAST({value_col} AS decimal(12,2)) AS suspect_value",
        )
        for check_name, (table, value_col, condition) in _VALUE_CHECKS.items()
    )


def check_price_outliers(
    spark: SparkSession, location: str, factor: int = 5
) -> DataFrame:
    """Return order lines priced at least ``factor`` times above or below their product's catalogue price range.

    These prices pass every other rule, so a misplaced decimal point feeds directly into revenue.
    """
    staging = open_staging(spark, location)
    price_bounds = (
        F.min("unit_price").alias("lowest"),
        F.max("unit_price").alias("highest"),
    )
    return (
        staging.order_items.filter("unit_price > 0")
        .join(
            aggregate_by_key(
                staging.products.filter("unit_price > 0"), "product_id", *price_bounds
            ),
            "product_id",
        )
        .filter(
            f"unit_price >= highest * {factor:d} OR unit_price * {factor:d} <= lowest"
        )
        .withColumn(
            "catalogue_price", expr("if(unit_price > highest, highest, lowest)")
        )
        .select(
            "order_item_id", "order_id", "product_id", "unit_price", "catalogue_price"
        )
        .withColumn("price_ratio", ratio("unit_price", "catalogue_price"))
    )


def staging_issue_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the issues the warehouse load must handle: duplicate customer ids, orphan orders and invalid lines."""
    staging = open_staging(spark, location)
    issues = {
        "duplicate_customers": find_duplicate_keys(staging.customers, ["customer_id"]),
        "orphan_orders": find_orphans(staging.orders, staging.customers, "customer_id"),
        "invalid_order_items": staging.order_items.filter(
            "quantity <= 0 OR unit_price < 0"
        ),
    }
    return union_all(
        _count_issues(check_name, failed_df) for check_name, failed_df in issues.items()
    )


def _count_issues(check_name: str, failed_df: DataFrame) -> DataFrame:
    return failed_df.selectExpr(
        f"'{check_name}' AS check_name", "count(*) AS issue_count"
    )
