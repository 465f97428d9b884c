"""Row reconciliation for a loaded warehouse: every source row is either loaded or quarantined with a reason.

The quarantine is derived entirely from the warehouse: its staging tables, reject files, dimensions and load log.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from starmart.errors import LoadError
from starmart.model import tables
from starmart.model.table import Table
from starmart.model.tables import FULL_LOAD_BATCH, QUARANTINE, STAGING_TABLES
from starmart.operators.assertions import Check, enforce_checks
from starmart.operators.combine import drill_across, union_all
from starmart.operators.joins import find_orphans, semi_join_history
from starmart.plans.control.journal import read_current_log_entries
from starmart.plans.ingest.delivery import read_delivery_rejects
from starmart.plans.ingest.staging_load import read_rejects
from starmart.plans.quality import quarantine
from starmart.plans.star.views import StagedStar, StoredStar
from starmart.runtime import files
from starmart.runtime.scratch import scratch_scope
from starmart.runtime.threads import run_concurrently
from starmart.sources.exports import Exports
from starmart.sources.screening import MISSING_KEY
from starmart.sources.staging import Staging, is_warehouse
from starmart.sources.warehouse import Warehouse


def is_quarantine_enabled(warehouse: Warehouse) -> bool:
    """Return whether the quarantine was ever populated for all tables, in which case every load must refresh it."""
    return f"table_name={tables.BUDGET.name}" in files.list_child_names(
        warehouse.spark, warehouse.path(QUARANTINE)
    )


def refresh_quarantine(
    warehouse: Warehouse, changed_tables: Collection[Table] = STAGING_TABLES
) -> None:
    """Overwrite the quarantine with staging rejects and staged rows that cannot be loaded into the star schema.

    Only the partitions for ``changed_tables`` are rewritten. Their staged rows are revalidated, so a line leaves the
    quarantine once its order arrives. Fails unless their loaded plus quarantined row counts equal the logged load
    counts plus staging rejects.
    """

    def refresh_table(
        table: Table, validated_dfs: dict[Table, DataFrame]
    ) -> tuple[Table, int]:
        observation = Observation()
        staging_rejects = _read_unrecovered_rejects(warehouse, table).observe(
            observation, count("*").alias("rows")
        )
        entries = [
            quarantine.build_quarantine_entries(staging_rejects, table, lit("staging"))
        ]
        if table in validated_dfs:
            warehouse_rejects = validated_dfs[table].filter("reason_code IS NOT NULL")
            entries.append(
                quarantine.build_quarantine_entries(
                    warehouse_rejects, table, lit("warehouse")
                )
            )
        warehouse.write_partition(QUARANTINE, table.name, union_all(entries))
        return table, observation.get["rows"]

    with scratch_scope(warehouse.spark):
        reject_candidates = _validate_staged_rows(warehouse, only_suspects=True)
        reject_counts = dict(
            run_concurrently(
                warehouse.spark,
                (
                    partial(refresh_table, table, reject_candidates)
                    for table in changed_tables
                ),
            )
        )
    _reconcile_row_counts(warehouse, reject_counts)


def count_row_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Count rows per table and batch by outcome: LOADED, or the quarantine reason and layer."""
    source_names = {table.name: table.source_name for table in STAGING_TABLES}
    return _count_staged_outcomes(
        Warehouse.at(spark, location), STAGING_TABLES
    ).replace(source_names, subset="table_name")


def reconcile_load_counts(spark: SparkSession, location: str) -> DataFrame:
    """Check that loaded plus rejected rows equal the exported rows, for two fact tables and the customer dimension.

    Loaded counts come from the star schema and reject counts from the quarantine rules, so the two are independent. A
    surplus indicates join fan-out from duplicate ids. In a loaded warehouse, all staging rejects count as
    technical rejects.
    """
    if is_warehouse(spark, location):
        warehouse = Warehouse.at(spark, location)
        star = StoredStar(warehouse)
        technical_reason = lit(MISSING_KEY).alias("reason_code")
        validated_dfs = {
            table: df.select("reason_code").union(
                _read_unrecovered_rejects(warehouse, table).select(technical_reason)
            )
            for table, df in _validate_staged_rows(warehouse).items()
        }
    else:
        exports = Exports(spark, location)
        star = StagedStar(Staging(exports.staged))
        validated_dfs = {
            tables.CUSTOMERS: quarantine.validate_customers(
                exports.read(tables.CUSTOMERS)
            ),
            tables.ORDER_ITEMS: quarantine.validate_order_lines(
                exports.read(tables.ORDER_ITEMS), star.staging
            ),
            tables.STOCK_MOVEMENTS: quarantine.validate_movements(
                exports.read(tables.STOCK_MOVEMENTS), star.staging
            ),
        }
    source_target_pairs = {
        "fact_sales": (
            validated_dfs[tables.ORDER_ITEMS],
            star.sales("order_item_id_src"),
        ),
        "fact_stock": (
            validated_dfs[tables.STOCK_MOVEMENTS],
            star.stock("movement_id_src"),
        ),
        "dim_customer": (validated_dfs[tables.CUSTOMERS], star.customers()),
    }
    count_dfs = [
        counts.withColumn("target_table", lit(name))
        for name, (source_df, target_df) in source_target_pairs.items()
        for counts in (
            _count_rejects(source_df),
            target_df.selectExpr("count(*) AS loaded_rows"),
        )
    ]
    count_cols = ("source_rows", "technical_rejects", "business_rejects", "loaded_rows")
    return (
        drill_across(
            count_dfs,
            ["target_table"],
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .withColumn(
            "surplus_rows",
            expr("loaded_rows + technical_rejects + business_rejects - source_rows"),
        )
        .withColumn("balanced", col("surplus_rows") == 0)
    )


def _count_rejects(validated_df: DataFrame) -> DataFrame:
    return validated_df.selectExpr(
        "count(*) AS source_rows",
        f"count_if(reason_code = '{MISSING_KEY}') AS technical_rejects",
        f"count_if(reason_code != '{MISSING_KEY}') AS business_rejects",
    )


def _read_staged_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read staged rows with their original batch number, even if they were recovered later."""
    batch_no = F.abs("batch_no") if table.partition_by else lit(FULL_LOAD_BATCH)
    return warehouse.read(table).withColumn("batch_no", batch_no)


def _read_unrecovered_rejects(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table's reject files, excluding late-arriving rows that have since been recovered."""
    reject_dfs = [
        read_rejects(warehouse, table).withColumn("batch_no", lit(FULL_LOAD_BATCH))
    ]
    partitions = warehouse.partitions(table)
    for batch_no in (
        partition for partition in partitions if partition > FULL_LOAD_BATCH
    ):
        batch_rejects = read_delivery_rejects(warehouse, table, batch_no).withColumn(
            "batch_no", lit(batch_no)
        )
        if -batch_no in partitions:
            late_id = when(
                col("reason_code") == "LATE", col(table.key).try_cast("bigint")
            )
            recovered_ids = (
                warehouse.read(table)
                .filter(f"batch_no = {-batch_no}")
                .selectExpr(f"{table.key} AS late_id")
            )
            batch_rejects = find_orphans(
                batch_rejects.withColumn("late_id", late_id), recovered_ids, "late_id"
            )
        reject_dfs.append(batch_rejects.select(reject_dfs[0].columns))
    return union_all(reject_dfs)


def _validate_staged_rows(
    warehouse: Warehouse, only_suspects: bool = False
) -> dict[Table, DataFrame]:
    """Validate the staging tables that have business rules against the stored dimensions.

    With ``only_suspects``, orders and lines that are known to be valid are excluded.
    """
    if not all(map(warehouse.exists, (*STAGING_TABLES, *tables.DIMENSIONS))):
        raise LoadError(
            f"{warehouse.location} holds no complete warehouse; run a full load first."
        )
    staging = Staging(partial(_read_staged_rows, warehouse))
    star = StoredStar(warehouse)
    lookups = staging.with_rows(
        tables.CUSTOMERS,
        star.customers().withColumnRenamed("customer_id_src", "customer_id"),
    )
    lookups = lookups.with_rows(
        tables.PRODUCTS,
        star.products().withColumnRenamed("product_id_src", "product_id"),
    )
    calendar = star.calendar
    channels = warehouse.read(tables.DIM_CHANNEL).selectExpr("channel_name AS channel")
    orders = staging.orders
    lines = staging.order_items
    if only_suspects:
        orders, lines = quarantine.find_reject_candidates(lookups, calendar, channels)
        lookups = lookups.with_rows(
            tables.ORDERS, semi_join_history(staging.orders, lines, tables.ORDERS.key)
        )
    return {
        tables.CUSTOMERS: quarantine.validate_customers(staging.customers),
        tables.ORDERS: quarantine.validate_orders(orders, lookups, calendar, channels),
        tables.ORDER_ITEMS: quarantine.validate_order_lines(
            lines, lookups, calendar, channels
        ),
        tables.STOCK_MOVEMENTS: quarantine.validate_movements(
            staging.stock_movements, lookups, calendar
        ),
    }


def _count_staged_outcomes(
    warehouse: Warehouse, staging_tables: Collection[Table]
) -> DataFrame:
    """Count rows by outcome, where LOADED is the staged rows minus those quarantined in the warehouse layer."""
    entries = warehouse.read(QUARANTINE).filter(
        col("table_name").isin([table.name for table in staging_tables])
    )
    loaded_exprs = ("batch_no", "'LOADED' AS outcome", "string(NULL) AS layer")
    count_deltas = [
        entries.selectExpr(
            "table_name", "batch_no", "reason_code AS outcome", "layer", "1 AS change"
        ),
        entries.filter("layer = 'warehouse'").selectExpr(
            "table_name", *loaded_exprs, "-1 AS change"
        ),
        *(
            _read_staged_rows(warehouse, table).selectExpr(
                f"'{table.name}' AS table_name", *loaded_exprs, "1 AS change"
            )
            for table in staging_tables
        ),
    ]
    by_outcome = union_all(count_deltas).groupBy(
        "table_name", "batch_no", "outcome", "layer"
    )
    return by_outcome.agg(F.sum("change").alias("row_count")).filter("row_count != 0")


def _reconcile_row_counts(
    warehouse: Warehouse, reject_counts: dict[Table, int]
) -> None:
    counts = union_all(
        [
            _count_staged_outcomes(warehouse, reject_counts),
            read_current_log_entries(warehouse),
        ]
    )
    totals = (
        counts.groupBy("table_name").sum("rows_loaded", "row_count").fillna(0).collect()
    )
    logged_counts, outcome_counts = (
        {row.table_name: row[index] for row in totals} for index in (1, 2)
    )
    enforce_checks(
        Check(
            f"{table.name}_loaded_plus_quarantined",
            logged_counts.get(table.name, 0) + reject_count,
            outcome_counts.get(table.name, 0),
        )
        for table, reject_count in reject_counts.items()
    )
