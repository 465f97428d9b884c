"""Test that join inputs scale with the size of the micro-batch, not the size of the history."""

from __future__ import annotations

import pytest

from starmart.sources.staging import Staging
from starmart.streaming.monitors import prune_staging_to_lines
from starmart.streaming.payment_match import prune_history
from tests.support.spark import collect_rows, count_shuffled_rows


def make_order_history(spark, num_rows: int):
    day_expr = "DATE '2025-01-01' + int(id % 60) AS day"
    return spark.range(num_rows).selectExpr(
        "id AS order_id", "id + 1 AS customer_id", day_expr
    )


@pytest.mark.usefixtures("as_if_large")
def test_unrelated_payments_are_not_shuffled(spark):
    batch_df = spark.range(28, 33).selectExpr(
        "id AS order_id", "DATE '2025-01-01' AS day"
    )
    shuffled_row_counts = []
    for num_rows in (5_000, 500_000):
        pruned_df = prune_history(
            make_order_history(spark, num_rows), "day", batch_df, "day", 0, 30
        )
        assert sorted(row.order_id for row in pruned_df.collect()) == [28, 29, 30]
        shuffled_row_counts.append(count_shuffled_rows(pruned_df))
    assert 0 < shuffled_row_counts[0] == shuffled_row_counts[1]


def test_staging_is_pruned_to_orders_and_customers_of_incoming_lines(spark):
    pruned_staging = prune_staging_to_lines(
        Staging(lambda table: make_order_history(spark, 100_000)),
        spark.range(7, 8).toDF("order_id"),
    )
    assert collect_rows(pruned_staging.orders, "order_id") == [(7,)] and collect_rows(
        pruned_staging.customers, "customer_id"
    ) == [(8,)]
