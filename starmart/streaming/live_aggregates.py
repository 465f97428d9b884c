"""Stateful streaming aggregations of order counts and stock levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from starmart.model.rules import DEFAULT_CALENDAR, Calendar
from starmart.model.table import DerivedColumn, Table
from starmart.model.tables import LOADED_AT, ORDERS, PRODUCTS, STOCK_MOVEMENTS
from starmart.operators.joins import semi_join
from starmart.plans.star.facts import filter_valid_movements
from starmart.sources.exports import BATCH_TABLES, Exports
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sinks import keep_current

DAILY_ORDERS = Table(
    "warehouse",
    "live_daily_orders",
    {
        "order_date": "date",
        "channel": "string",
        "orders_count": "bigint",
        "completed_count": "bigint",
        "returned_count": "bigint",
        "cancelled_count": "bigint",
    },
    (LOADED_AT, DerivedColumn("order_year", "int", "year(order_date)")),
    "order_year",
)
STOCK_BALANCE = Table(
    "warehouse",
    "live_stock_balance",
    {
        "product_id": "bigint",
        "warehouse": "string",
        "qty_in": "bigint",
        "qty_out": "bigint",
        "on_hand": "bigint",
        "last_movement_date": "date",
    },
    (LOADED_AT, DerivedColumn("id_bucket", "int", "pmod(product_id DIV 250000, 4096)")),
    "id_bucket",
)


def start_daily_orders(
    orders: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count streaming order rows per day and channel. Late-arriving orders update the counts for their order date."""
    status_counts = (
        count_if(col("order_status") == status).alias(f"{status.lower()}_count")
        for status in ("Completed", "Returned", "Cancelled")
    )
    daily_counts = (
        orders.dropna(subset=["order_id", "order_date"])
        .groupBy("order_date", "channel")
        .agg(count("*").alias("orders_count"), *status_counts)
    )
    return keep_current(
        daily_counts,
        warehouse,
        DAILY_ORDERS,
        ["order_date", "channel"],
        trigger_interval,
    )


def stream_daily_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream all available order batches and return the daily counts per channel."""
    warehouse = Warehouse.at(spark, target)
    start_daily_orders(
        Exports(spark, source).stream(BATCH_TABLES[ORDERS]), warehouse
    ).awaitTermination()
    return warehouse.contents(DAILY_ORDERS)


def start_stock_balance(
    movements: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StreamingQuery:
    """Maintain stock on hand per known product and warehouse.

    Movements are aggregated before the product join, so a hot product key contributes only a few rows to it.
    """
    valid_movements = filter_valid_movements(
        movements.filter(
            col("movement_id").isNotNull() & calendar.covers("movement_date")
        )
    )
    balances = valid_movements.groupBy(
        col("product_id_src").alias("product_id"), "warehouse"
    ).agg(
        F.sum("qty_in").alias("qty_in"),
        F.sum("qty_out").alias("qty_out"),
        F.max("movement_date").alias("last_movement_date"),
    )

    def finalise_balances(updates: DataFrame) -> DataFrame:
        return semi_join(updates, products, "product_id").withColumn(
            "on_hand", col("qty_in") - col("qty_out")
        )

    return keep_current(
        balances,
        warehouse,
        STOCK_BALANCE,
        ["product_id", "warehouse"],
        trigger_interval,
        finalise_balances,
    )


def stream_stock_balance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream all available stock movements and return the balances."""
    warehouse = Warehouse.at(spark, target)
    exports = Exports(spark, source)
    start_stock_balance(
        exports.stream(STOCK_MOVEMENTS), exports.staged(PRODUCTS), warehouse
    ).awaitTermination()
    return warehouse.contents(STOCK_BALANCE)
