"""Full load: build the complete warehouse from the eight source exports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.model.rules import DEFAULT_CALENDAR, Calendar
from starmart.model.table import Table
from starmart.model.tables import (
    ALL_TABLES,
    FACTS,
    ORDERS,
    STAGING_TABLES,
    VERSION_TABLES,
)
from starmart.plans.control.watermarks import seed_watermarks
from starmart.plans.ingest.staging_load import replace_staging
from starmart.plans.loads.verification import Counts, tables_named, verify_load
from starmart.plans.quality.ledger import is_quarantine_enabled, refresh_quarantine
from starmart.plans.quality.warehouse_keys import require_unique_keys
from starmart.plans.star.build import replace_star
from starmart.plans.star.views import StagedStar
from starmart.runtime.literals import create_literal_df
from starmart.runtime.scratch import scratch_scope
from starmart.runtime.threads import run_concurrently
from starmart.sources.csv_files import STANDARD_CSV, CsvFormat, read_exports
from starmart.sources.staging import Staging
from starmart.sources.warehouse import Warehouse

_SUMMARY_SCHEMA = "status string, fact_sales_rows bigint, fact_stock_rows bigint, fact_budget_rows bigint, latest_order_date date"


def full_load(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    calendar: Calendar = DEFAULT_CALENDAR,
    expected_rows: Counts | None = None,
    strict_keys: bool = False,
    quarantine: bool = False,
    csv: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Build the warehouse at ``target`` from the CSV exports in ``source``, and return a one-row summary.

    Every table is overwritten, so a failed load can be rerun safely. The load fails if a sale is missing a
    dimension key or a table's row count differs from its ``expected_rows`` entry. With ``strict_keys``, duplicate
    source ids also fail it before dimensions and facts are overwritten. With ``quarantine``, this and every later load
    writes all rows excluded from the star schema to ``control.quarantine``.
    """
    quality_options = {
        "expected_rows": expected_rows,
        "strict_keys": strict_keys,
        "quarantine": quarantine,
    }
    with scratch_scope(spark):
        exports = read_exports(spark, source, STAGING_TABLES, csv=csv)
        return load_warehouse(
            Warehouse.at(spark, target), exports, calendar=calendar, **quality_options
        )


def load_warehouse(
    warehouse: Warehouse,
    screened: Mapping[Table, DataFrame],
    *,
    calendar: Calendar = DEFAULT_CALENDAR,
    expected_rows: Counts | None = None,
    strict_keys: bool = False,
    quarantine: bool = False,
) -> DataFrame:
    """Run a full load on screened rows from any source, such as ``Exports.first_export``. See ``full_load``."""
    tables_named(expected_rows or ())
    warehouse.create(*ALL_TABLES)
    _reset_staging_tables(warehouse, screened)
    staging = Staging(warehouse.contents)

    def build_star_schema() -> None:
        if strict_keys:
            require_unique_keys(StagedStar(staging, calendar))
        replace_star(warehouse, staging, FACTS, calendar)

    _, watermarks = run_concurrently(
        warehouse.spark,
        [build_star_schema, partial(seed_watermarks, warehouse, screened)],
    )
    if quarantine or is_quarantine_enabled(warehouse):
        refresh_quarantine(warehouse)
    row_counts = verify_load(warehouse, FACTS, expected_rows)
    summary = (
        "FULL LOAD COMPLETE",
        *(row_counts[fact.name] for fact in FACTS),
        watermarks.get(ORDERS.name),
    )
    return create_literal_df(warehouse.spark, [summary], _SUMMARY_SCHEMA)


def reload_staging(warehouse: Warehouse, screened: Mapping[Table, DataFrame]) -> None:
    """Fully reload the given staging tables and seed their watermarks, without rebuilding the star schema."""
    _reset_staging_tables(warehouse, screened)
    seed_watermarks(warehouse, screened)


def _reset_staging_tables(
    warehouse: Warehouse, screened: Mapping[Table, DataFrame]
) -> None:
    """Overwrite staging tables and truncate their version tables, discarding appended or merged deliveries."""
    replace_staging(warehouse, screened)
    for table, version_table in VERSION_TABLES.items():
        if table in screened and warehouse.partitions(version_table):
            warehouse.truncate(version_table)
