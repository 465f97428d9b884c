from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from starmart.errors import CheckFailed
from starmart.model import tables
from starmart.model.tables import (
    BATCH_PARTITIONED_TABLES,
    FACT_SALES,
    LOAD_LOG,
    ORDER_ITEMS,
    ORDERS,
)
from starmart.plans.control.watermarks import read_watermarks
from starmart.plans.ingest.delivery import (
    Delivery,
    read_delivery_rejects,
    stage_deliveries,
)
from starmart.plans.loads.late_rows import recover_late_rows
from starmart.plans.quality.ledger import reconcile_load_counts, refresh_quarantine
from starmart.sources import warehouse as storage
from tests.support.exports import write_parquet
from tests.support.spark import collect_rows, collect_sorted, snapshot

pytestmark = pytest.mark.usefixtures("side_by_side")

INCREMENTAL_TABLES = (*BATCH_PARTITIONED_TABLES, FACT_SALES)


@pytest.fixture(scope="module")
def outages():
    """Yield a mutable set of (warehouse location, path suffix) pairs for which writes fail."""
    failing_paths = set()
    original_write = storage._write

    def write_or_fail(df, path, *args, **options):
        if any(
            path.startswith(f"{location}/") and path.endswith(suffix)
            for location, suffix in failing_paths.copy()
        ):
            raise OSError("storage is down")
        return original_write(df, path, *args, **options)

    with patch.object(storage, "_write", write_or_fail):
        yield failing_paths


def capture_state(warehouse):
    load_counts_df = (
        warehouse.read(LOAD_LOG).groupBy("table_name", "batch_no").sum("rows_loaded")
    )
    rejected_rows = collect_sorted(read_delivery_rejects(warehouse, ORDERS, 1))
    return (
        snapshot(warehouse, INCREMENTAL_TABLES),
        read_watermarks(warehouse).dates,
        rejected_rows,
        collect_sorted(load_counts_df),
    )


def test_quarantine_refresh_fails_on_row_count_mismatch(warehouse):
    warehouse.append(tables.PAYMENTS, warehouse.read(tables.PAYMENTS))
    with pytest.raises(
        CheckFailed, match=r"payments_loaded_plus_quarantined \(expected 4, found 8\)$"
    ):
        refresh_quarantine(warehouse)


def test_write_error_is_logged_and_reraised(spark, warehouse):
    with pytest.raises(AnalysisException, match="order_id"):
        stage_deliveries(warehouse, [Delivery(1, {ORDERS: spark.range(1)})], {})
    log_df = warehouse.read(LOAD_LOG)
    assert collect_rows(
        log_df.filter("status = 'ERROR'"), "table_name", "load_type", "rows_loaded"
    ) == [("orders", "INCREMENTAL", None)]
    assert log_df.filter("status = 'SUCCESS' AND load_type = 'FULL'").count() == 8
