"""Load a warehouse from Parquet exports and register it in the SQL catalog."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from starmart.model.tables import DIMENSIONS, FACTS, STAGING_TABLES
from starmart.plans.control.catalog import register_layers, trial_prefix
from starmart.plans.loads.full import load_warehouse
from starmart.runtime.literals import create_literal_df
from starmart.sources.exports import Exports
from starmart.sources.warehouse import Warehouse


def publish_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Run a full load, register its layers as SQL schemas, and return table row counts queried through the catalog.

    The schemas are named ``<prefix>staging`` and so on. Without a prefix, temporary schemas are created and
    dropped afterwards, leaving existing schemas unchanged.
    """
    warehouse = Warehouse.at(spark, target)
    load_warehouse(warehouse, Exports(spark, source).first_export(*STAGING_TABLES))
    with (
        trial_prefix(spark) if prefix is None else nullcontext(prefix)
    ) as schema_prefix:
        register_layers(warehouse, schema_prefix)
        row_counts = _count_catalog_rows(spark, schema_prefix).collect()
    return create_literal_df(
        spark, row_counts, "layer string, table_name string, row_count bigint"
    )


def _count_catalog_rows(spark: SparkSession, prefix: str) -> DataFrame:
    published_tables = [
        (table.layer, table.name) for table in (*STAGING_TABLES, *DIMENSIONS, *FACTS)
    ]
    count_queries = (
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM `{prefix}{layer}`.{name}"
        for layer, name in [*published_tables, ("control", "load_watermark")]
    )
    return spark.sql(" UNION ALL ".join(count_queries))
