"""Append incremental deliveries to staging, filtered by date watermark and key.

Each delivery gets its own partition in each table, and staged rows are never changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    to_json,
)

from starmart.errors import LoadError
from starmart.functions.mapping import case_when
from starmart.model.rules import DEFAULT_WATERMARK
from starmart.model.table import Table, as_ddl
from starmart.model.tables import (
    BUSINESS_DATE_COLUMNS,
    BATCH_PARTITIONED_TABLES,
    FULL_LOAD_BATCH,
)
from starmart.operators.assertions import Check, enforce_checks
from starmart.operators.joins import flag_existing, find_orphans
from starmart.plans.control.journal import LoadLogWriter, count_unlogged_rows
from starmart.plans.control.watermarks import WatermarkDates, get_max_staged_dates
from starmart.runtime.scratch import checkpointed
from starmart.runtime.threads import run_concurrently
from starmart.sources.csv_files import (
    STANDARD_CSV,
    CsvFormat,
    read_csv,
    read_exports,
    write_csv,
)
from starmart.sources.screening import get_rejected_rows, get_valid_rows
from starmart.sources.warehouse import Warehouse

_REJECT_DETAIL_TYPES = {
    "line_text": "string",
    "reason_code": "string",
    "column_name": "string",
    "watermark": "date",
}


@dataclass(frozen=True)
class Delivery:
    """The screened rows of one incremental delivery, by table. Batch numbers start at 1."""

    batch_no: int
    rows: Mapping[Table, DataFrame]

    def __post_init__(self) -> None:
        if self.batch_no <= FULL_LOAD_BATCH:
            raise LoadError(
                f"Deliveries are numbered from 1, so {self.batch_no} cannot be one."
            )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        folder: str,
        batch_no: int,
        suffix: str = "",
        csv: CsvFormat = STANDARD_CSV,
    ) -> Delivery:
        """Read ``orders``, ``order_items`` and ``payments`` from files named ``<table><suffix>.csv``."""
        return cls(
            batch_no, read_exports(spark, folder, BATCH_PARTITIONED_TABLES, suffix, csv)
        )


@dataclass(frozen=True)
class StagedDelivery:
    """The result of staging a delivery: added row counts by table name, and the watermarks before and after."""

    batch_no: int
    added: Mapping[str, int]
    marks_before: WatermarkDates
    marks_after: WatermarkDates


def stage_deliveries(
    warehouse: Warehouse, deliveries: Iterable[Delivery], watermarks: WatermarkDates
) -> list[StagedDelivery]:
    """Append deliveries in order, filtering each against the watermarks produced by the previous one.

    The stored watermarks are not updated: the caller advances them once everything else has succeeded.
    """
    staged_deliveries = []
    for delivery in deliveries:
        staged_deliveries.append(_stage_delivery(warehouse, delivery, watermarks))
        watermarks = staged_deliveries[-1].marks_after
    return staged_deliveries


def get_table_watermark(table: Table, watermarks: WatermarkDates) -> date | None:
    """Return the date that a table's new rows must exceed, or None for order lines, which have no date column."""
    return (
        (watermarks.get(table.name) or DEFAULT_WATERMARK)
        if table in BUSINESS_DATE_COLUMNS
        else None
    )


def route_rows(
    screened: DataFrame, staged_df: DataFrame, table: Table, watermark: date | None
) -> DataFrame:
    """Set ``reason_code`` on the incoming rows that must not be appended.

    Technical reject reasons take precedence, then MISSING_DATE, LATE (on or before the watermark) and KNOWN_KEY (the
    key is already staged, regardless of content). Duplicates within the delivery are evaluated independently.
    """
    keyed_df = screened.withColumn(
        "_key", col(table.key).try_cast(table.types[table.key])
    )
    flagged_df = flag_existing(
        keyed_df, staged_df.select(col(table.key).alias("_key")), ["_key"], "_known"
    )
    reject_rules = [("KNOWN_KEY", col("_known"))]
    if watermark is not None:
        business_date = col(BUSINESS_DATE_COLUMNS[table]).try_cast("date")
        reject_rules = [
            ("MISSING_DATE", business_date.isNull()),
            ("LATE", business_date <= watermark),
            *reject_rules,
        ]
    return flagged_df.withColumn(
        "reason_code", coalesce("reason_code", case_when(reject_rules))
    ).drop("_key", "_known")


def write_delivery_rejects(
    warehouse: Warehouse,
    table: Table,
    batch_no: int,
    routed_df: DataFrame,
    watermark: date | None = None,
    mode: str = "overwrite",
) -> int:
    """Write the rows that have a ``reason_code`` to the delivery's reject file and return the row count."""
    rejected_df = get_rejected_rows(routed_df).withColumn(
        "watermark", lit(watermark).cast("date")
    )
    observation = Observation()
    rejected_df = rejected_df.select(*table.columns, *_REJECT_DETAIL_TYPES).observe(
        observation, count("*").alias("rows")
    )
    write_csv(rejected_df, _rejects_path(warehouse, table, batch_no), mode=mode)
    return observation.get["rows"]


def read_delivery_rejects(
    warehouse: Warehouse, table: Table, batch_no: int
) -> DataFrame:
    """Read a delivery's rejected rows as strings, with their reject reason and the watermark applied."""
    column_types = {**dict.fromkeys(table.columns, "string"), **_REJECT_DETAIL_TYPES}
    return read_csv(
        warehouse.spark,
        _rejects_path(warehouse, table, batch_no),
        as_ddl(column_types.items()),
    )


def _stage_delivery(
    warehouse: Warehouse, delivery: Delivery, watermarks: WatermarkDates
) -> StagedDelivery:
    new_watermarks = dict(watermarks)

    def append_rows(table: Table) -> int:
        added_count, max_date = _append_table(
            warehouse, table, delivery, get_table_watermark(table, watermarks)
        )
        if table in BUSINESS_DATE_COLUMNS:
            new_watermarks[table.name] = max(
                filter(None, (watermarks.get(table.name), max_date)), default=None
            )
        return added_count

    with LoadLogWriter(warehouse) as journal:
        record_write = partial(journal.record, batch_no=delivery.batch_no)
        tasks = (
            partial(record_write, table.name, write=partial(append_rows, table))
            for table in delivery.rows
        )
        added_counts = dict(
            zip(
                (table.name for table in delivery.rows),
                run_concurrently(warehouse.spark, tasks),
            )
        )
    return StagedDelivery(delivery.batch_no, added_counts, watermarks, new_watermarks)


def _append_table(
    warehouse: Warehouse, table: Table, delivery: Delivery, watermark: date | None
) -> tuple[int, date | None]:
    """Append one table's new rows. Return the partition's unlogged row count and its latest business date.

    A partially written partition is ignored and rewritten; otherwise the unwritten duplicates of its rows would be
    rejected as known keys. Rejects are written first, so a complete partition implies a complete reject file.
    """
    batch_no = delivery.batch_no
    screened = delivery.rows[table]
    if batch_no not in warehouse.partitions(table):
        return _write_delivery_partition(
            warehouse, table, batch_no, screened, watermark
        )
    write_fn = (
        _replay_delivery
        if _is_partition_complete(warehouse, table, batch_no, watermark)
        else _write_delivery_partition
    )
    write_fn(warehouse, table, batch_no, screened, watermark)
    return count_unlogged_rows(warehouse, table, batch_no), get_max_staged_dates(
        warehouse, [table], batch_no
    ).get(table.name)


def _write_delivery_partition(
    warehouse: Warehouse,
    table: Table,
    batch_no: int,
    screened: DataFrame,
    watermark: date | None,
) -> tuple[int, date | None]:
    other_batches_df = warehouse.read(table).filter(col("batch_no") != batch_no)
    observation = Observation()
    routed_df = checkpointed(route_rows(screened, other_batches_df, table, watermark))
    rejected_count = write_delivery_rejects(
        warehouse, table, batch_no, routed_df, watermark
    )
    date_expr = f"TRY_CAST({BUSINESS_DATE_COLUMNS.get(table, 'NULL')} AS date)"
    max_date = expr(f"max(if(reason_code IS NULL, {date_expr}, NULL)) AS latest")
    valid_df = get_valid_rows(
        routed_df.observe(observation, count("*").alias("rows"), max_date), table
    )
    added_count = warehouse.write_partition(table, batch_no, valid_df)
    enforce_checks(
        [
            Check(
                f"{table.name}_loaded_plus_rejected",
                observation.get["rows"],
                added_count + rejected_count,
            )
        ]
    )
    return added_count, observation.get["latest"]


def _replay_delivery(
    warehouse: Warehouse,
    table: Table,
    batch_no: int,
    screened: DataFrame,
    watermark: date | None,
) -> None:
    """Replay an existing batch idempotently, writing only rows not already staged or rejected in that batch."""
    routed_df = checkpointed(
        route_rows(screened, warehouse.read(table), table, watermark)
    )
    staged_df = (
        warehouse.read(table)
        .filter(col("batch_no") == batch_no)
        .withColumn("line_text", lit(""))
    )
    fingerprint = _row_fingerprint(table).alias("_content")
    processed_df = staged_df.select(fingerprint).union(
        read_delivery_rejects(warehouse, table, batch_no).select(fingerprint)
    )
    new_rejects_df = checkpointed(
        find_orphans(
            get_rejected_rows(routed_df).select("*", fingerprint),
            processed_df,
            "_content",
        )
    )
    if not new_rejects_df.isEmpty():
        write_delivery_rejects(
            warehouse, table, batch_no, new_rejects_df, watermark, mode="append"
        )
    warehouse.write_partition(
        table, batch_no, get_valid_rows(routed_df, table), mode="append"
    )


def _row_fingerprint(table: Table) -> Column:
    """Serialise a row to a JSON string that is identical for typed and raw string values."""
    normalised_values = (
        nullif(
            coalesce(
                col(name).try_cast(dtype).cast("string"), col(name).cast("string")
            ),
            lit(""),
        )
        for name, dtype in {**table.types, "line_text": "string"}.items()
    )
    return to_json(array(*normalised_values))


def _is_partition_complete(
    warehouse: Warehouse, table: Table, batch_no: int, watermark: date | None
) -> bool:
    """Return whether a previous attempt fully wrote a delivery's partition.

    The success marker is checked first, but markers can be lost in a copy. The partition is also complete if the
    watermark has reached its latest date, in which case reprocessing its rows would reject them as late.
    """
    if warehouse.partition_is_complete(table, batch_no):
        return True
    if watermark is None or batch_no not in warehouse.partitions(table):
        return False
    max_date = get_max_staged_dates(warehouse, [table], batch_no)[table.name]
    return max_date is not None and max_date <= watermark


def _rejects_path(warehouse: Warehouse, table: Table, batch_no: int) -> str:
    return warehouse.rejects_path(f"delivery-{batch_no}", table.name)
