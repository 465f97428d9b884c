"""Data profiling for the staging layer: row counts, date ranges and value distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    levenshtein,
    lit,
    struct,
    zeroifnull,
)

from starmart.functions.money import total
from starmart.functions.text import normalize_name
from starmart.model.rules import GEOGRAPHY
from starmart.model.tables import (
    BUSINESS_DATE_COLUMNS,
    DIM_DATE,
    OPERATIONAL_TABLES,
    ORDERS,
)
from starmart.operators.combine import drill_across, union_all
from starmart.plans.star.dimensions import build_date_members
from starmart.plans.star.views import open_star
from starmart.sources.staging import open_staging


def profile_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows in each of the seven operational staging tables."""
    staging = open_staging(spark, location)
    counts = (
        staging.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in OPERATIONAL_TABLES
    )
    return union_all(counts).orderBy("table_name")


def profile_order_period(spark: SparkSession, location: str) -> DataFrame:
    """Return the earliest and latest order dates, including outliers, and the distinct order count."""
    return open_staging(spark, location).orders.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count_distinct("order_id").alias("orders_count"),
    )


def profile_order_status(spark: SparkSession, location: str) -> DataFrame:
    """Count order rows per raw status, including returns and cancellations, most frequent first."""
    return _count_orders_by(spark, location, "order_status")


def profile_channels(spark: SparkSession, location: str) -> DataFrame:
    """Count order rows per raw channel value, most frequent first."""
    return _count_orders_by(spark, location, "channel")


def profile_payments(spark: SparkSession, location: str) -> DataFrame:
    """Return the payment count and total amount per method and status."""
    return (
        open_staging(spark, location)
        .payments.groupBy("payment_method", "payment_status")
        .agg(count("*").alias("payments_count"), total("amount").alias("total_amount"))
        .orderBy(asc_nulls_last("payment_method"), asc_nulls_last("payment_status"))
    )


def profile_city_variants(spark: SparkSession, location: str) -> DataFrame:
    """Count rows per city spelling that the customer dimension must standardize, most frequent first."""
    return (
        open_staging(spark, location)
        .customers.groupBy(normalize_name("city").alias("normalized_probe"))
        .agg(count("*").alias("rows_seen"))
        .select(lit("customer_city_variants").alias("check_name"), "*")
        .orderBy(desc("rows_seen"), "normalized_probe")
    )


def suggest_city_mappings(spark: SparkSession, location: str) -> DataFrame:
    """Return the city spellings that the customer dimension maps to Unknown, with fuzzy match suggestions.

    Suggests the city with the closest known spelling by Levenshtein distance, within one edit per three characters.
    """
    candidates = [
        struct(
            levenshtein("spelling", lit(variant), len(variant) // 3).alias("edits"),
            lit(city).alias("city"),
        )
        for variant, (city, _) in GEOGRAPHY.items()
    ]
    best_match = array_min(
        F.filter(array(*candidates), lambda candidate: candidate["edits"] >= 0)
    )
    return (
        open_staging(spark, location)
        .customers.groupBy(normalize_name("city").alias("spelling"))
        .agg(count("*").alias("rows_seen"))
        .filter(~col("spelling").isin(*GEOGRAPHY))
        .withColumn("nearest", best_match)
        .selectExpr(
            "spelling", "rows_seen", "nearest.city AS suggested_city", "nearest.edits"
        )
    )


def calendar_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count staged orders, payments and movements for each day in the date dimension. Zeros reveal missed loads."""
    star = open_star(spark, location)
    events = [
        star.staging.read(table).selectExpr(
            f"{date_column} AS date_actual", f"1 AS {table.name}"
        )
        for table, date_column in BUSINESS_DATE_COLUMNS.items()
    ]
    table_names = [table.name for table in BUSINESS_DATE_COLUMNS]
    daily_counts = drill_across(
        events, ["date_actual"], *(count(name).alias(name) for name in table_names)
    )
    days = build_date_members(spark, star.calendar).join(
        daily_counts, "date_actual", "left"
    )
    return days.select(
        *DIM_DATE.columns,
        *(zeroifnull(name).alias(f"{name}_count") for name in table_names),
    )


def preview_orders(spark: SparkSession, location: str, rows: int = 10) -> DataFrame:
    """Return the most recent orders, breaking ties on all other columns so the result is deterministic."""
    tie_breakers = [
        asc_nulls_last(name) for name in ORDERS.columns if name != "order_date"
    ]
    return (
        open_staging(spark, location)
        .orders.orderBy(desc_nulls_last("order_date"), *tie_breakers)
        .limit(rows)
    )


def _count_orders_by(spark: SparkSession, location: str, column: str) -> DataFrame:
    counts = (
        open_staging(spark, location)
        .orders.groupBy(column)
        .agg(count("*").alias("orders_count"))
    )
    return counts.orderBy(desc("orders_count"), column)
