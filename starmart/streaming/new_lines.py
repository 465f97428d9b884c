"""Streaming deduplication that emits each new version of an order line exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.model.tables import ORDER_ITEMS
from starmart.operators.joins import filter_new_rows
from starmart.runtime.scratch import checkpointed
from starmart.sources.exports import BATCH_TABLES, Exports
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sinks import log_table, logged_before, start_job

NEW_LINES = log_table("staging", "new_order_lines", ORDER_ITEMS.types)


def start_new_order_lines(
    lines: DataFrame,
    loaded_lines: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append lines whose id is not in ``loaded_lines`` and whose content has not already been emitted.

    Duplicates can arrive arbitrarily late, so deduplication state can never expire. Lines are therefore deduplicated
    against the output table rather than a state store, which would grow without bound on the executors.
    """
    warehouse.create(NEW_LINES)

    def write_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        distinct_lines = (
            batch_df.filter("order_item_id IS NOT NULL")
            .select(*ORDER_ITEMS.columns)
            .distinct()
        )
        candidates = checkpointed(
            filter_new_rows(distinct_lines, loaded_lines, [ORDER_ITEMS.key])
        )
        emitted_lines = logged_before(warehouse, NEW_LINES, batch_id)
        warehouse.write_partition(
            NEW_LINES,
            batch_id,
            filter_new_rows(candidates, emitted_lines, ORDER_ITEMS.columns),
        )

    return start_job(
        NEW_LINES.name, lines, warehouse, write_new_lines, trigger_interval
    )


def stream_new_order_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream all available order line batches and return the deduplicated new lines."""
    warehouse = Warehouse.at(spark, target)
    exports = Exports(spark, source)
    lines = exports.stream(BATCH_TABLES[ORDER_ITEMS])
    start_new_order_lines(
        lines, exports.staged(ORDER_ITEMS), warehouse
    ).awaitTermination()
    return warehouse.contents(NEW_LINES)
