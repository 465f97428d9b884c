"""High watermarks: the latest staged business date per table. An incremental batch may only add rows with later dates.

An upsert appends a new revision, and readers use each table's highest revision. Files are never rewritten, so
a table has a single current watermark at all times, and a full load can move it back.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.model.table import Table
from starmart.model.tables import BUSINESS_DATE_COLUMNS, WATERMARK_HISTORY
from starmart.operators.combine import union_all
from starmart.sources.warehouse import Warehouse

WatermarkDates = Mapping[str, date | None]

CURRENT_WATERMARKS_SQL = """
    SELECT table_name,
           max_by(last_load_dt, revision) AS last_load_dt,
           max_by(updated_at, revision) AS updated_at,
           max(revision) AS revision
    FROM {history}
    GROUP BY table_name
"""


@dataclass(frozen=True)
class Watermarks:
    """Snapshot of the watermark dates by table name, with the control table revision they were read at."""

    dates: WatermarkDates
    revision: int


def get_current_watermarks(warehouse: Warehouse) -> DataFrame:
    """Return the latest watermark row for each table, creating the control table if it is missing."""
    warehouse.create(WATERMARK_HISTORY)
    return warehouse.spark.sql(
        CURRENT_WATERMARKS_SQL, history=warehouse.read(WATERMARK_HISTORY)
    )


def read_watermarks(warehouse: Warehouse) -> Watermarks:
    rows = get_current_watermarks(warehouse).collect()
    return Watermarks(
        {row.table_name: row.last_load_dt for row in rows},
        max((row.revision for row in rows), default=0),
    )


def upsert_watermarks(
    warehouse: Warehouse, dates: WatermarkDates, after: Watermarks
) -> None:
    """Upsert the watermarks of the given tables in a single write, leaving other watermarks unchanged."""
    if dates:
        warehouse.append_values(
            WATERMARK_HISTORY,
            [
                (name, watermark, after.revision + 1)
                for name, watermark in dates.items()
            ],
        )


def get_max_staged_dates(
    warehouse: Warehouse, tables: Iterable[Table], batch_no: int | None = None
) -> dict[str, date | None]:
    """Return the maximum staged date of each table with a business date column, optionally within one batch."""
    max_date_dfs = []
    for table in tables:
        if table in BUSINESS_DATE_COLUMNS:
            df = warehouse.read(table)
            df = df if batch_no is None else df.filter(col("batch_no") == batch_no)
            max_date_dfs.append(
                df.agg(
                    lit(table.name).alias("name"),
                    F.max(BUSINESS_DATE_COLUMNS[table]).alias("latest"),
                )
            )
    return dict(union_all(max_date_dfs).collect()) if max_date_dfs else {}


def seed_watermarks(
    warehouse: Warehouse, tables: Iterable[Table]
) -> dict[str, date | None]:
    """Reset and return the watermarks of staging tables that were just overwritten."""
    dates = get_max_staged_dates(warehouse, tables)
    upsert_watermarks(warehouse, dates, after=read_watermarks(warehouse))
    return dates
