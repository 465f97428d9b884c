"""Match streaming orders to the payments made within a time limit.

Either side may arrive first and there is no watermark, so both histories must be retained. They are stored as
tables, and each micro-batch joins only the new rows on one side with the other side's history, filtered to
the relevant order IDs and date range. A stream-stream join would hold the same rows in executor state, with all rows of
one order in one task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, datediff, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from starmart.model.rules import COVERING_PAYMENT_STATUSES
from starmart.model.table import Table
from starmart.model.tables import LOADED_AT, ORDERS, PAYMENTS, PRICE_TYPE
from starmart.operators.combine import union_all
from starmart.operators.joins import semi_join_history, allow_skew_split
from starmart.runtime.threads import run_concurrently
from starmart.sources.exports import BATCH_TABLES, Exports
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sinks import log_table, logged_before, logged_in, start_job

_ORDER_COLUMN_TYPES = {"order_id": "bigint", "order_date": "date"}

SEEN_ORDERS = log_table("staging", "seen_orders", _ORDER_COLUMN_TYPES)
SEEN_PAYMENTS = log_table(
    "staging",
    "seen_payments",
    {
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_date": "date",
        "amount": PRICE_TYPE,
    },
)
PAYMENT_MATCHES = log_table(
    "warehouse",
    "payment_matches",
    {
        **_ORDER_COLUMN_TYPES,
        "payment_id": "bigint",
        "amount": PRICE_TYPE,
        "days_to_pay": "int",
    },
)
UNMATCHED_ORDERS = Table(
    "warehouse", "unmatched_orders", _ORDER_COLUMN_TYPES, (LOADED_AT,)
)


def start_payment_match(
    orders: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    within_days: int = 30,
) -> StreamingQuery:
    """Start a query that matches orders to paid or pending payments and writes each pair once both have arrived."""
    warehouse.create(SEEN_ORDERS, SEEN_PAYMENTS, PAYMENT_MATCHES)
    eligible_payments = payments.filter(
        col("payment_status").isin(*COVERING_PAYMENT_STATUSES)
    )
    events = union_all(
        [
            orders.select(*SEEN_ORDERS.columns).dropna(),
            eligible_payments.select(*SEEN_PAYMENTS.columns).dropna(
                subset=["payment_id", "order_id", "payment_date"]
            ),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows_by_table = {
            SEEN_ORDERS: batch_df.filter("payment_id IS NULL").sortWithinPartitions(
                "order_date"
            ),
            SEEN_PAYMENTS: batch_df.filter(
                "payment_id IS NOT NULL"
            ).sortWithinPartitions("payment_date"),
        }
        writes = (
            partial(warehouse.write_partition, table, batch_id, rows)
            for table, rows in rows_by_table.items()
        )
        run_concurrently(warehouse.spark, writes)
        new_orders, new_payments = (
            logged_in(warehouse, table, batch_id) for table in rows_by_table
        )
        pairs = new_orders.join(new_payments, "order_id")
        if batch_id:
            old_orders, old_payments = (
                logged_before(warehouse, table, batch_id) for table in rows_by_table
            )
            candidate_payments = prune_history(
                old_payments, "payment_date", new_orders, "order_date", 0, within_days
            )
            candidate_orders = prune_history(
                old_orders, "order_date", new_payments, "payment_date", -within_days, 0
            )
            pairs = union_all(
                [
                    pairs,
                    new_orders.join(candidate_payments, "order_id"),
                    candidate_orders.join(new_payments, "order_id"),
                ]
            )
        pairs = pairs.withColumn("days_to_pay", datediff("payment_date", "order_date"))
        warehouse.write_partition(
            PAYMENT_MATCHES,
            batch_id,
            pairs.filter(col("days_to_pay").between(0, within_days)),
        )

    return start_job(
        PAYMENT_MATCHES.name, events, warehouse, process_batch, trigger_interval
    )


def prune_history(
    history: DataFrame,
    history_date_col: str,
    batch_df: DataFrame,
    batch_date_col: str,
    start_offset: int,
    end_offset: int,
) -> DataFrame:
    """Filter ``history`` to the batch's order IDs and the relevant date range.

    The range runs from the batch's earliest date plus ``start_offset`` days to its latest plus ``end_offset`` days.
    Files are sorted by date, so Spark skips out-of-range data using file statistics. The remaining rows are filtered
    before any shuffle.
    """
    earliest, latest = batch_df.agg(
        unix_date(F.min(batch_date_col)), unix_date(F.max(batch_date_col))
    ).first()
    if earliest is None:
        return history.limit(0)
    date_bounds = (
        date_from_unix_date(lit(days))
        for days in (earliest + start_offset, latest + end_offset)
    )
    return semi_join_history(
        history.filter(col(history_date_col).between(*date_bounds)),
        batch_df,
        "order_id",
    )


def reconcile_orders(warehouse: Warehouse) -> DataFrame:
    """Overwrite the unmatched orders table and return its rows together with all matches.

    The result is not final: if the stream resumes and the payment arrives, the next reconciliation removes the order
    from the unmatched table.
    """
    matches = warehouse.contents(PAYMENT_MATCHES)
    matched_orders = allow_skew_split(
        matches.select(*_ORDER_COLUMN_TYPES).distinct(), "order_id"
    )
    warehouse.replace(
        UNMATCHED_ORDERS,
        warehouse.contents(SEEN_ORDERS).join(
            matched_orders, list(_ORDER_COLUMN_TYPES), "left_anti"
        ),
    )
    return union_all([matches, warehouse.contents(UNMATCHED_ORDERS)])


def stream_order_payment_match(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the exported orders and payments, and return the matches and unmatched orders."""
    warehouse = Warehouse.at(spark, target)
    exports = Exports(spark, source)
    orders, payments = (
        exports.stream(BATCH_TABLES[table]) for table in (ORDERS, PAYMENTS)
    )
    start_payment_match(orders, payments, warehouse).awaitTermination()
    return reconcile_orders(warehouse)
