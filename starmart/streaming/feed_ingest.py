"""Streaming ingestion and validation of customer and product CSV lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.combine import drill_across, union_all
from starmart.plans.ingest.feed_load import FEED_TABLES, REJECTED_LINES
from starmart.runtime.threads import run_concurrently
from starmart.sources.exports import FEED_LINES, Exports
from starmart.sources.feed import screen_lines
from starmart.sources.screening import get_rejected_rows, get_valid_rows
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sinks import log_table, start_job

STREAMED_FEED_TABLES = {
    entity: log_table(
        "staging", f"streamed_{entity}", {**table.types, "file_id": "bigint"}
    )
    for entity, table in FEED_TABLES.items()
}
QUARANTINED_LINES = log_table(
    "control", "quarantined_lines", {**REJECTED_LINES.types, "file_id": "bigint"}
)


def start_feed_ingest(
    lines: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Cast valid lines and append them to their entity's staging table. Append invalid lines to a quarantine table."""
    warehouse.create(*STREAMED_FEED_TABLES.values(), QUARANTINED_LINES)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        screened_dfs = {
            table: screen_lines(batch_df, entity)
            for entity, table in STREAMED_FEED_TABLES.items()
        }
        outputs = {
            table: get_valid_rows(df, table) for table, df in screened_dfs.items()
        }
        outputs[QUARANTINED_LINES] = union_all(
            get_rejected_rows(df) for df in screened_dfs.values()
        )
        write_tasks = (
            partial(warehouse.write_partition, table, batch_id, df)
            for table, df in outputs.items()
        )
        run_concurrently(warehouse.spark, write_tasks)

    return start_job("feed_ingest", lines, warehouse, ingest_batch, trigger_interval)


def summarise_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Count the lines read, staged and rejected per entity and file, based on the output tables."""
    outputs = [
        warehouse.read(QUARANTINED_LINES).selectExpr(
            "entity", "file_id", "false AS staged"
        ),
        *(
            warehouse.read(table).selectExpr(
                f"'{entity}' AS entity", "file_id", "true AS staged"
            )
            for entity, table in STREAMED_FEED_TABLES.items()
        ),
    ]
    return drill_across(
        outputs,
        ["entity", "file_id"],
        count("*").alias("lines_read"),
        count_if("staged").alias("staged_rows"),
        count_if(~col("staged")).alias("rejected_rows"),
    )


def stream_csv_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream all available raw CSV lines and return the counts for each file."""
    warehouse = Warehouse.at(spark, target)
    start_feed_ingest(
        Exports(spark, source).stream(FEED_LINES), warehouse
    ).awaitTermination()
    return summarise_ingested_files(warehouse)
