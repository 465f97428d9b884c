"""Change detection for resent source rows. Watermark-based loads ignore these corrections; merge loads apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lag, lit, struct

from starmart.model.table import Table
from starmart.model.tables import BATCH_PARTITIONED_TABLES
from starmart.operators.combine import union_all
from starmart.operators.dedup import keep_first
from starmart.operators.joins import semi_join_history
from starmart.sources.exports import BATCH_TABLES, Exports


def profile_resent_rows(spark: SparkSession, source: str) -> DataFrame:
    """Count resent IDs per table, batch and set of changed columns (empty if nothing changed)."""
    exports = Exports(spark, source)
    changes = union_all(
        detect_changed_columns(
            exports.read(table), exports.read(BATCH_TABLES[table]), table
        ).withColumn("table_name", lit(table.name))
        for table in BATCH_PARTITIONED_TABLES
    )
    return changes.groupBy("table_name", "batch_no", "changed_columns").agg(
        count("*").alias("resent_ids")
    )


def detect_changed_columns(
    initial_export: DataFrame, batches: DataFrame, table: Table
) -> DataFrame:
    """Return one row per resent ID and batch, listing the columns that differ from the previous version.

    Each batch is deduplicated by ID first, so a window partition holds at most one row per batch.
    """
    incoming = batches.filter(col(table.key).isNotNull())
    originals = table.conform(semi_join_history(initial_export, incoming, table.key))
    versions = keep_first(originals.unionByName(incoming), [table.key, "batch_no"])
    previous = lag(struct(*table.attributes)).over(
        Window.partitionBy(table.key).orderBy("batch_no")
    )
    diff_sql = ", ".join(
        f"if({name} <=> previous.{name}, NULL, '{name}')" for name in table.attributes
    )
    return (
        versions.withColumn("previous", previous)
        .filter("previous IS NOT NULL")
        .selectExpr(
            f"{table.key} AS record_id",
            "batch_no",
            f"array_compact(array({diff_sql})) AS changed_columns",
        )
    )
