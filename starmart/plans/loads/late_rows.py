"""Recover late-arriving orders and payments that were rejected by the watermark filter.

Rows recovered from delivery n are written to staging partition -n. Its contents depend only on the reject files and
the regular partitions, so recovery is idempotent, even after an interrupted run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.functions.money import total
from starmart.model.table import Table
from starmart.model.tables import FACT_SALES, FULL_LOAD_BATCH, ORDERS, PAYMENTS
from starmart.operators.combine import union_all
from starmart.operators.joins import (
    aggregate_by_key,
    semi_join_history,
    filter_new_rows,
)
from starmart.plans.control.journal import LoadLogWriter, count_unlogged_rows
from starmart.plans.ingest.delivery import read_delivery_rejects
from starmart.plans.loads.backfill import backfill_sales
from starmart.plans.loads.incremental import appending, extend_sales
from starmart.runtime.scratch import scratch_scope, spilled
from starmart.runtime.threads import run_concurrently
from starmart.sources.exports import Exports
from starmart.sources.screening import cast_to_schema
from starmart.sources.staging import is_warehouse
from starmart.sources.warehouse import Warehouse


def recover_late_rows(spark: SparkSession, location: str) -> DataFrame:
    """Stage late-arriving orders and payments whose ids are not yet staged, and add the resulting sales facts.

    If an id arrived late in several deliveries, the earliest delivery's rows are kept. Dimensions and watermarks are
    unchanged. Returns one row per id recovered by any run, with the order's net sales or the payment's amount.
    If ``location`` is an export directory rather than a warehouse, a temporary warehouse is loaded from it first.
    """
    if is_warehouse(spark, location):
        warehouse = Warehouse.at(spark, location)
    else:
        warehouse = Warehouse.at(spark, None)
        backfill_sales(warehouse, Exports(spark, location).like_csv())
    with scratch_scope(spark), appending(warehouse, []):
        with LoadLogWriter(warehouse) as journal:
            run_concurrently(
                spark,
                (
                    partial(_recover_table, warehouse, journal, table)
                    for table in (ORDERS, PAYMENTS)
                ),
            )
        if recovered_batches := [
            batch_no
            for batch_no in warehouse.partitions(ORDERS)
            if batch_no < FULL_LOAD_BATCH
        ]:
            extend_sales(warehouse, recovered_batches)
    return _build_recovery_report(warehouse)


def _recover_table(warehouse: Warehouse, journal: LoadLogWriter, table: Table) -> None:
    batch_numbers = [
        batch_no
        for batch_no in warehouse.partitions(table)
        if batch_no > FULL_LOAD_BATCH
    ]
    if not batch_numbers:
        return
    rejected_df = union_all(
        read_delivery_rejects(warehouse, table, n).withColumn("batch_no", lit(-n))
        for n in batch_numbers
    )
    late_df = cast_to_schema(rejected_df.filter("reason_code = 'LATE'"), table).select(
        *table.columns, "batch_no"
    )
    new_rows_df = spilled(
        filter_new_rows(
            late_df,
            warehouse.read(table).filter(col("batch_no") >= FULL_LOAD_BATCH),
            [table.key],
        )
    )
    earliest_batch_df = aggregate_by_key(
        new_rows_df, table.key, F.max("batch_no").alias("batch_no")
    )
    recovered_df = spilled(new_rows_df.join(earliest_batch_df, [table.key, "batch_no"]))

    def write_recovered_rows(partition: int) -> int:
        if not warehouse.partition_is_complete(table, partition):
            warehouse.write_partition(
                table, partition, recovered_df.filter(col("batch_no") == partition)
            )
        return count_unlogged_rows(warehouse, table, partition)

    for (partition,) in recovered_df.select("batch_no").distinct().collect():
        journal.record(table.name, partition, partial(write_recovered_rows, partition))


def _build_recovery_report(warehouse: Warehouse) -> DataFrame:
    def aggregate_recovered_rows(table: Table, *measures: Column) -> DataFrame:
        recovered_df = warehouse.read(table).filter(col("batch_no") < FULL_LOAD_BATCH)
        grouped = recovered_df.groupBy(
            col(table.key).alias("record_id"), F.abs("batch_no").alias("batch_no")
        )
        return grouped.agg(count("*").alias("rows_added"), *measures).withColumn(
            "table_name", lit(table.name)
        )

    orders_df = aggregate_recovered_rows(ORDERS)
    sales_df = semi_join_history(
        warehouse.read(FACT_SALES).selectExpr("order_id AS record_id", "net_amount"),
        orders_df,
        "record_id",
    )
    sales_df = aggregate_by_key(
        sales_df,
        "record_id",
        count("*").alias("sales_added"),
        total("net_amount").alias("amount"),
    )
    orders_df = orders_df.join(sales_df, "record_id", "left").fillna({"sales_added": 0})
    report_df = union_all(
        [orders_df, aggregate_recovered_rows(PAYMENTS, total("amount").alias("amount"))]
    )
    return report_df.select(
        "table_name", "record_id", "batch_no", "rows_added", "sales_added", "amount"
    )
