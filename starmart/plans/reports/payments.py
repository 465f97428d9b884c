"""Payment reconciliation and accounts receivable aging reports."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, desc, expr, lit, when

from starmart.functions.money import cast_to_total_type, sum_or_zero
from starmart.model.rules import COVERING_PAYMENT_STATUSES, FULFILLED_STATUSES
from starmart.operators.dedup import keep_first
from starmart.operators.ranking import sort_with_salt
from starmart.plans.reports.order_amounts import (
    aggregate_order_amounts,
    filter_orders_by_status,
)
from starmart.sources.staging import open_staging

AGING_BUCKETS = {
    "due_0_30": "age <= 30",
    "due_31_60": "age BETWEEN 31 AND 60",
    "due_61_90": "age BETWEEN 61 AND 90",
    "due_over_90": "age > 90",
}


def reconcile_payments(
    spark: SparkSession,
    location: str,
    payment_statuses: Collection[str] = COVERING_PAYMENT_STATUSES,
) -> DataFrame:
    """Compare each order's net line total with the amount paid, largest absolute difference first.

    The difference is null when an order lacks lines or payments; the missing amount is treated as 0 only for sorting.
    """
    staging = open_staging(spark, location)
    order_totals = aggregate_order_amounts(
        staging, paid=when(col("payment_status").isin(*payment_statuses), col("amount"))
    )
    comparison = staging.orders.join(order_totals, "order_id", "left").select(
        "order_id",
        "order_status",
        cast_to_total_type("line_net").alias("line_net_amount"),
        cast_to_total_type("paid").alias("paid_amount"),
        cast_to_total_type("paid - line_net").alias("difference"),
    )
    # Salt the sort to avoid skew: most orders are paid in full, so they would all land in one partition.
    abs_difference = expr(
        "double(abs(zeroifnull(paid_amount) - zeroifnull(line_net_amount)))"
    )
    return sort_with_salt(
        comparison.withColumn("gap", abs_difference), [desc("gap")]
    ).drop("gap")


def receivables_ageing(
    spark: SparkSession, location: str, as_of: date = date(2026, 8, 31)
) -> DataFrame:
    """Return each customer's unpaid balance on completed and shipped orders at ``as_of``, bucketed by order age."""
    staging = open_staging(spark, location)
    billed_orders = filter_orders_by_status(staging, FULFILLED_STATUSES).filter(
        col("order_date") <= as_of
    )
    paid_amount = when(
        (col("payment_status") == "Paid") & (col("payment_date") <= as_of),
        col("amount"),
    )
    open_orders = (
        keep_first(
            billed_orders.select("order_id", "order_date", "customer_id"), ["order_id"]
        )
        .join(aggregate_order_amounts(staging, paid=paid_amount), "order_id")
        .select(
            "customer_id",
            datediff(lit(as_of), "order_date").alias("age"),
            expr("zeroifnull(line_net) - zeroifnull(paid) AS balance"),
        )
        .filter("balance > 0")
    )
    return open_orders.groupBy("customer_id").agg(
        count("*").alias("open_orders"),
        *(
            sum_or_zero(f"CASE WHEN {condition} THEN balance END").alias(name)
            for name, condition in AGING_BUCKETS.items()
        ),
    )
