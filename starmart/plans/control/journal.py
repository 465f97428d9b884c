"""The load log: one row for every write to staging, whether it succeeded or failed."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starmart.model.table import Table
from starmart.model.tables import FULL_LOAD_BATCH, LOAD_LOG
from starmart.sources.warehouse import Warehouse


class LoadLogWriter:
    """Context manager that buffers log entries from concurrent writes and appends them on exit.

    Concurrent appends to one Parquet directory are unsafe, so the writes cannot each append their own entry.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._entries: list[tuple] = []

    def __enter__(self) -> LoadLogWriter:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._entries:
            self._warehouse.append_values(LOAD_LOG, self._entries)

    def record(self, table_name: str, batch_no: int, write: Callable[[], int]) -> int:
        """Run and log ``write``, returning its row count. Exceptions are logged as ERROR and propagated."""
        load_type = "FULL" if batch_no == FULL_LOAD_BATCH else "INCREMENTAL"
        row_count = None
        status = "ERROR"
        start_time = datetime.now(timezone.utc)
        try:
            row_count, status = write(), "SUCCESS"
            return row_count
        finally:
            end_time = max(start_time, datetime.now(timezone.utc))
            self._entries.append(
                (
                    secrets.randbits(63),
                    table_name,
                    load_type,
                    batch_no,
                    row_count,
                    start_time,
                    end_time,
                    status,
                )
            )


def read_current_log_entries(warehouse: Warehouse) -> DataFrame:
    """Return the successful log entries for current staging data: each table's last full load and all later loads."""
    warehouse.create(LOAD_LOG)
    last_full_load_start = F.max(expr("if(load_type = 'FULL', load_start, NULL)")).over(
        Window.partitionBy("table_name")
    )
    log_df = (
        warehouse.contents(LOAD_LOG)
        .filter("status = 'SUCCESS'")
        .withColumn("last_full", last_full_load_start)
    )
    return log_df.filter("last_full IS NULL OR load_start >= last_full").drop(
        "last_full"
    )


def count_unlogged_rows(
    warehouse: Warehouse, table: Table, batch_no: int | None = None
) -> int:
    """Count the unlogged rows in a table or partition, including those from a load interrupted before logging."""
    batch_filter = lit(True) if batch_no is None else col("batch_no") == batch_no
    log_df = read_current_log_entries(warehouse).filter(
        batch_filter & (col("table_name") == table.name)
    )
    return warehouse.read(table).filter(batch_filter).count() - (
        log_df.agg(F.sum("rows_loaded")).first()[0] or 0
    )
