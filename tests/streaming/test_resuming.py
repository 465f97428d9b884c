"""Test that streaming results match the batch SQL regardless of arrival order, micro-batch boundaries or restarts."""

from __future__ import annotations

import random
import threading
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import DataStreamWriter
from starmart.model.tables import ORDER_ITEMS, ORDERS, PAYMENTS, STOCK_MOVEMENTS
from starmart.runtime.session import configured
from starmart.sources.exports import BATCH_TABLES, FEED_LINES
from starmart.streaming.live_aggregates import stream_daily_orders
from starmart.streaming.payment_match import stream_order_payment_match
from tests.support.exports import write_parquet
from tests.support.spark import collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")

STREAMED_TABLES = {
    "stream_budget_attainment": [ORDER_ITEMS],
    "stream_csv_ingest": [FEED_LINES],
    "stream_daily_orders": [BATCH_TABLES[ORDERS]],
    "stream_new_order_lines": [BATCH_TABLES[ORDER_ITEMS]],
    "stream_order_payment_match": [BATCH_TABLES[ORDERS], BATCH_TABLES[PAYMENTS]],
    "stream_quality_monitor": [BATCH_TABLES[ORDER_ITEMS]],
    "stream_stock_balance": [STOCK_MOVEMENTS],
}


def write_source_part(source_dir: Path, table, part: int, rows) -> None:
    write_parquet(
        source_dir / f"{table.source_name}.parquet" / f"part-{part}.parquet",
        table,
        rows,
    )


@pytest.fixture(scope="module")
def stop_before_commit():
    """Yield a thread-local flag that makes streams fail after writing a micro-batch, forcing Spark to replay it."""
    failure_flag = threading.local()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, process_batch):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("stopped before the commit")

        return original_foreach_batch(
            writer,
            (
                process_batch_then_fail
                if getattr(failure_flag, "on", False)
                else process_batch
            ),
        )

    with patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch):
        yield failure_flag


def test_payments_match_within_30_days_regardless_of_arrival_order(spark, tmp_path):
    def run_batch(part, order_ids, payments):
        write_source_part(
            tmp_path,
            BATCH_TABLES[ORDERS],
            part,
            [
                (order_id, 1, "2025-01-01", None, None, None, 1)
                for order_id in order_ids
            ],
        )
        write_source_part(
            tmp_path,
            BATCH_TABLES[PAYMENTS],
            part,
            [
                (7, order_id, payment_date, "Card", "Paid", 5, 1)
                for order_id, payment_date in payments
            ],
        )
        matches_df = stream_order_payment_match(
            spark, str(tmp_path), str(tmp_path / "warehouse")
        )
        return collect_sorted(matches_df, "order_id", "days_to_pay")

    assert run_batch(0, [1, 2], [(3, "2025-01-01"), (2, "2024-12-31")]) == [
        (1, None),
        (2, None),
    ]
    assert run_batch(1, [3], [(1, "2025-01-31"), (2, "2025-02-01")]) == [
        (1, 30),
        (2, None),
        (3, 0),
    ]


def test_state_partition_count_is_independent_of_shuffle_partitions(
    spark, tidy_exports, tmp_path, as_if_large
):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with configured(spark, {"spark.starmart.statePartitions": "3"}):
        stream_daily_orders(spark, tidy_exports, str(tmp_path))
    assert {
        partition_dir.name
        for partition_dir in tmp_path.glob("checkpoints/*/state/0/[0-9]*")
    } == {"0", "1", "2"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
