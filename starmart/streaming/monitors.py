"""Budget attainment and per-batch data quality metrics, updated as order lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import ratio, total
from starmart.model.rules import (
    DEFAULT_CALENDAR,
    REVENUE_STATUSES,
    SUSPECT_LINE,
    Calendar,
)
from starmart.model.table import Table
from starmart.model.tables import CUSTOMERS, LOADED_AT, ORDER_ITEMS, ORDERS, PRODUCTS
from starmart.operators.joins import flag_matches, semi_join_history
from starmart.plans.reports.budget import aggregate_budget
from starmart.plans.star.views import StagedStar
from starmart.runtime.scratch import spilled
from starmart.sources.exports import BATCH_TABLES, Exports
from starmart.sources.staging import Staging
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sinks import keep_totals

BUDGET_ATTAINMENT = Table(
    "warehouse",
    "live_budget_attainment",
    {
        "year": "int",
        "month_num": "int",
        "channel": "string",
        "actual_total": "decimal(38,2)",
        "budget_total": "decimal(38,2)",
        "attainment": "double",
    },
    (LOADED_AT,),
)
DELIVERY_QUALITY = Table(
    "control",
    "live_delivery_quality",
    {
        "batch_no": "int",
        "checked_rows": "bigint",
        "missing_key_rows": "bigint",
        "orphan_product_rows": "bigint",
        "invalid_value_rows": "bigint",
        "anomaly_rate": "double",
    },
    (LOADED_AT,),
)

_LINE_QUALITY_CHECKS = {
    "missing_key_rows": "order_item_id IS NULL",
    "orphan_product_rows": "NOT has_product",
    "invalid_value_rows": SUSPECT_LINE,
}


def start_budget_attainment(
    lines: DataFrame,
    staging: Staging,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StreamingQuery:
    """Track completed sales against budget per month and channel. All tables except ``lines`` come from ``staging``."""
    group_keys = ["year", "month_num", "channel"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        star = StagedStar(
            prune_staging_to_lines(
                staging, batch_df.filter("order_item_id IS NOT NULL")
            ),
            calendar,
        )
        sales = star.sales(
            "year", "month_num", "channel_name", "net_amount", statuses=REVENUE_STATUSES
        )
        return (
            sales.toDF(*group_keys, "net_amount")
            .groupBy(*group_keys)
            .agg(total("net_amount").alias("actual_total"))
        )

    def with_attainment(actuals: DataFrame) -> DataFrame:
        joined_df = actuals.join(
            aggregate_budget(staging, *group_keys), group_keys, "left"
        )
        return joined_df.withColumn("attainment", ratio("actual_total", "budget_total"))

    return keep_totals(
        lines,
        warehouse,
        BUDGET_ATTAINMENT,
        group_keys,
        aggregate_batch,
        with_attainment,
        trigger_interval,
    )


def prune_staging_to_lines(staging: Staging, lines: DataFrame) -> Staging:
    """Restrict staging to ``lines`` and their orders and customers, so unrelated rows are never shuffled."""
    orders = spilled(semi_join_history(staging.orders, lines, ORDERS.key))
    pruned_staging = staging.with_rows(ORDER_ITEMS, lines).with_rows(ORDERS, orders)
    return pruned_staging.with_rows(
        CUSTOMERS, semi_join_history(staging.customers, orders, CUSTOMERS.key)
    )


def stream_budget_attainment(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream all available order lines and return budget attainment per month and channel."""
    warehouse = Warehouse.at(spark, target)
    exports = Exports(spark, source)
    start_budget_attainment(
        exports.stream(ORDER_ITEMS), Staging(exports.staged), warehouse
    ).awaitTermination()
    return warehouse.contents(BUDGET_ATTAINMENT)


def start_quality_monitor(
    lines: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track, per ``batch_no``, the number of lines failing each quality check and the fraction failing any."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        checks = {
            **_LINE_QUALITY_CHECKS,
            "faulty_rows": " OR ".join(_LINE_QUALITY_CHECKS.values()),
        }
        failure_counts = (
            count_if(expr(condition)).alias(name) for name, condition in checks.items()
        )
        flagged_df = flag_matches(batch_df, products, "product_id", "has_product")
        return flagged_df.groupBy("batch_no").agg(
            count("*").alias("checked_rows"), *failure_counts
        )

    def with_anomaly_rate(counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "anomaly_rate", col("faulty_rows") / col("checked_rows")
        )

    return keep_totals(
        lines,
        warehouse,
        DELIVERY_QUALITY,
        ["batch_no"],
        aggregate_batch,
        with_anomaly_rate,
        trigger_interval,
    )


def stream_quality_monitor(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream all available order line batches and return the anomaly rate per ``batch_no``."""
    warehouse = Warehouse.at(spark, target)
    exports = Exports(spark, source)
    start_quality_monitor(
        exports.stream(BATCH_TABLES[ORDER_ITEMS]), exports.staged(PRODUCTS), warehouse
    ).awaitTermination()
    return warehouse.contents(DELIVERY_QUALITY)
