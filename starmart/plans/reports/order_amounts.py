"""Staged amounts at order grain, used as the basis for most staging reports.

Lines and payments are pre-aggregated before joining to orders, giving one row per order regardless of its size.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starmart.functions.money import line_net_amount
from starmart.operators.combine import union_all
from starmart.operators.joins import aggregate_by_key, allow_skew_split
from starmart.sources.staging import Staging


def filter_orders_by_status(staging: Staging, statuses: Collection[str]) -> DataFrame:
    return staging.orders.filter(col("order_status").isin(*statuses))


def count_rows_per_order(
    staging: Staging, statuses: Collection[str], *measures: Column
) -> DataFrame:
    """Count the rows per order ID that have one of the given statuses.

    Duplicate orders fan out their lines in a join. Multiplying by ``copies`` gives the same totals without
    materializing the extra rows.
    """
    return aggregate_by_key(
        filter_orders_by_status(staging, statuses),
        "order_id",
        count("*").alias("copies"),
        *measures,
    )


def compute_order_values(
    staging: Staging, statuses: Collection[str], **attributes: Column
) -> DataFrame:
    """Compute ``net_amount`` by order ID and the given order attributes, excluding orders with no lines."""
    grouped_orders = filter_orders_by_status(staging, statuses).groupBy(
        "order_id", *(column.alias(name) for name, column in attributes.items())
    )
    order_counts = allow_skew_split(
        grouped_orders.agg(count("*").alias("copies")), "order_id"
    )
    totals = aggregate_by_key(
        staging.order_items, "order_id", F.sum(line_net_amount()).alias("line_net")
    )
    return order_counts.join(totals, "order_id").select(
        "order_id", *attributes, expr("line_net * copies AS net_amount")
    )


def aggregate_order_amounts(staging: Staging, **payment_amounts: Column) -> DataFrame:
    """Sum ``line_net`` and the given payment amounts per order ID. A sum is null if it has no input values.

    Lines and payments are unioned and aggregated in a single shuffle, which avoids join fan-out.
    """
    amounts = union_all(
        [
            staging.order_items.select("order_id", line_net_amount().alias("line_net")),
            staging.payments.select(
                "order_id",
                *(amount.alias(name) for name, amount in payment_amounts.items()),
            ),
        ]
    )
    return aggregate_by_key(
        amounts,
        "order_id",
        *(F.sum(name).alias(name) for name in ("line_net", *payment_amounts)),
    )
