"""Overwrite staging tables from a full export."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.model.table import Table, as_ddl
from starmart.model.tables import FULL_LOAD_BATCH, STAGING_TABLES
from starmart.operators.assertions import Check, enforce_checks
from starmart.operators.combine import union_all
from starmart.plans.control.journal import LoadLogWriter
from starmart.runtime.scratch import scratch_scope, spilled
from starmart.runtime.threads import run_concurrently
from starmart.sources.csv_files import (
    STANDARD_CSV,
    CsvFormat,
    read_csv,
    read_exports,
    read_inferred_export,
    write_csv,
)
from starmart.sources.screening import screen_typed, get_rejected_rows, get_valid_rows
from starmart.sources.warehouse import Warehouse

FULL_LOAD_REJECTS = "full"


class RowCounts(NamedTuple):
    source_rows: int
    loaded_rows: int
    rejected_rows: int


def load_staging(
    spark: SparkSession, source: str, target: str, csv: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Overwrite the eight staging tables from a directory of CSV exports.

    Returns one row per table with its row counts and two control totals over the stored rows (null count
    and total string length) for reconciliation with the source system.
    """
    warehouse = Warehouse.at(spark, target)
    with scratch_scope(spark):
        row_counts = replace_staging(
            warehouse, read_exports(spark, source, STAGING_TABLES, csv=csv)
        )
    return union_all(
        _compute_control_totals(warehouse, table, row_counts[table])
        for table in STAGING_TABLES
    )


def load_inferred_csv(
    spark: SparkSession,
    path: str,
    target: str,
    table: Table,
    csv: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Overwrite one staging table from an export with loosely formatted values, such as ``1.5E3``, and return it.

    Each value is cast to its column's declared type. An invalid or lossy cast fails the load before the table is
    modified, instead of rejecting the row.
    """
    warehouse = Warehouse.at(spark, target)
    with scratch_scope(spark):
        replace_staging(
            warehouse,
            {
                table: screen_typed(
                    spilled(read_inferred_export(spark, path, table, csv)), table
                )
            },
        )
    return warehouse.contents(table)


def replace_staging(
    warehouse: Warehouse, screened: Mapping[Table, DataFrame]
) -> dict[Table, RowCounts]:
    """Overwrite staging tables concurrently, along with their reject files, and log each write."""
    with LoadLogWriter(warehouse) as journal:
        tasks = (
            partial(_replace_table, warehouse, journal, table, df)
            for table, df in screened.items()
        )
        return dict(zip(screened, run_concurrently(warehouse.spark, tasks)))


def read_rejects(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the rejected rows of the last full export as strings, with their reject reason."""
    schema = as_ddl(
        (name, "string")
        for name in [*table.columns, "line_text", "column_name", "reason_code"]
    )
    return read_csv(
        warehouse.spark, warehouse.rejects_path(FULL_LOAD_REJECTS, table.name), schema
    )


def _replace_table(
    warehouse: Warehouse, journal: LoadLogWriter, table: Table, screened: DataFrame
) -> RowCounts:
    """Write the valid rows, and rescan the export only if that pass found rejects.

    Rescanning is cheaper than caching the parsed rows. Each pass counts its rows independently, so the totals fail
    to reconcile if the export changes while it is being read.
    """
    source_metrics = Observation()
    reject_metrics = Observation()
    observed_df = screened.observe(
        source_metrics,
        F.count("*").alias("rows"),
        F.count("reason_code").alias("rejects"),
    )
    valid_df = get_valid_rows(observed_df, table)
    loaded_count = journal.record(
        table.name,
        FULL_LOAD_BATCH,
        partial(warehouse.replace, table, valid_df, clustered=True),
    )
    rejected_df = (
        get_rejected_rows(screened)
        if source_metrics.get["rejects"]
        else screened.limit(0)
    )
    path = warehouse.rejects_path(FULL_LOAD_REJECTS, table.name)
    write_csv(rejected_df.observe(reject_metrics, F.count("*").alias("rows")), path)
    row_counts = RowCounts(
        source_metrics.get["rows"], loaded_count, reject_metrics.get["rows"]
    )
    enforce_checks(
        [
            Check(
                f"{table.name}_loaded_plus_rejected",
                row_counts.source_rows,
                loaded_count + row_counts.rejected_rows,
            )
        ]
    )
    return row_counts


def _compute_control_totals(
    warehouse: Warehouse, table: Table, row_counts: RowCounts
) -> DataFrame:
    null_count_exprs = [f"count_if(`{name}` IS NULL)" for name in table.columns]
    length_exprs = [
        f"zeroifnull(sum(length(`{name}`)))"
        for name, dtype in table.types.items()
        if dtype == "string"
    ]
    return warehouse.read(table).selectExpr(
        f"'{table.source_name}' AS table_name",
        *(f"{count}L AS {name}" for name, count in row_counts._asdict().items()),
        f"{' + '.join(null_count_exprs)} AS null_cells",
        f"{' + '.join(length_exprs) or '0L'} AS text_chars",
    )
