"""Register the stored layers as SQL schemas for ad-hoc queries such as ``SELECT * FROM warehouse.fact_sales``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from starmart.model.tables import ALL_TABLES, WATERMARK_HISTORY
from starmart.plans.control.watermarks import CURRENT_WATERMARKS_SQL
from starmart.runtime import files
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.warehouse import Warehouse

_LAYERS = sorted({table.layer for table in ALL_TABLES})


def register_layers(warehouse: Warehouse, prefix: str = "") -> None:
    """Register ``staging``, ``warehouse`` and ``control`` in the session catalog, with an optional prefix.

    The tables are external, so recreating them does not affect their data files. Call this again after a load to
    pick up new partitions. ``control.load_watermark`` is a view of the current watermarks.
    """
    spark = warehouse.spark
    warehouse.create(*ALL_TABLES)
    for layer in _LAYERS:
        location_clause = _location_clause(spark, f"{warehouse.location}/{layer}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}` {location_clause}")
    for table in ALL_TABLES:
        table_name = f"`{prefix}{table.layer}`.{table.name}"
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        location_clause = _location_clause(spark, warehouse.path(table))
        _drop_external_table(warehouse, table_name)
        spark.sql(
            f"CREATE TABLE {table_name} ({table.stored_ddl}) USING parquet {partition_clause} {location_clause}"
        )
        if table.partition_by:
            spark.catalog.recoverPartitions(table_name)
    watermarks_sql = CURRENT_WATERMARKS_SQL.format(
        history=f"`{prefix}control`.{WATERMARK_HISTORY.name}"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW `{prefix}control`.load_watermark AS {watermarks_sql}"
    )


@contextmanager
def trial_prefix(spark: SparkSession) -> Iterator[str]:
    """Create temporary schemas, yield their unique prefix for ``register_layers``, and drop them on exit.

    Dropping a schema deletes its directory, so these use empty scratch directories instead of the warehouse's.
    """
    prefix = f"trial_{uuid.uuid4().hex}_"
    with ExitStack() as cleanup_stack:
        for layer in _LAYERS:
            spark.sql(
                f"CREATE DATABASE {prefix}{layer} {_location_clause(spark, new_scratch_path(spark, 'schema'))}"
            )
            cleanup_stack.callback(spark.sql, f"DROP DATABASE {prefix}{layer} CASCADE")
        yield prefix


def _drop_external_table(warehouse: Warehouse, table_name: str) -> None:
    """Drop the table if it is external. A managed table is left to conflict, as dropping it would delete its data."""
    catalog = warehouse.spark.catalog
    if (
        catalog.tableExists(table_name)
        and catalog.getTable(table_name).tableType == "EXTERNAL"
    ):
        warehouse.spark.sql(f"DROP TABLE {table_name}")


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped_path = (
        files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"
