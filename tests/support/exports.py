"""Helpers that write small test tables in the jobs' input formats."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.model.table import Table
from starmart.model.tables import PRICE_TYPE, STAGING_TABLES
from starmart.sources.exports import BATCH_TABLES, FEED_LINES

TableRows = Mapping[Table, Sequence[tuple]]

EXPORTED_TABLES = (*STAGING_TABLES, *BATCH_TABLES.values(), FEED_LINES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    PRICE_TYPE: pa.decimal128(10, 2),
}
_PARSERS = {"date": date.fromisoformat, PRICE_TYPE: Decimal}


def parse_rows(table: Table, rows: Sequence[tuple]) -> list[tuple]:
    """Parse dates and prices, which tests give as strings or integers, into ``date`` and ``Decimal`` values."""
    parsers = [_PARSERS.get(dtype) for dtype in table.types.values()]
    return [
        tuple(
            parse(str(value)) if parse and value is not None else value
            for parse, value in zip(parsers, row, strict=True)
        )
        for row in rows
    ]


def write_parquet(path: Path, table: Table, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.columns, row)) for row in parse_rows(table, rows)], schema
        ),
        path,
    )


def write_exports(export_dir: Path, table_rows: TableRows) -> str:
    """Write the Parquet exports and return their directory. Tables missing from ``table_rows`` are written empty."""
    for table in EXPORTED_TABLES:
        write_parquet(
            export_dir / f"{table.source_name}.parquet",
            table,
            table_rows.get(table, []),
        )
    return str(export_dir)


def write_csv_exports(
    export_dir: Path,
    table_rows: TableRows,
    tables: Sequence[Table] = STAGING_TABLES,
    suffix: str = "",
) -> str:
    """Write CSV exports with Python's ``csv.writer`` (CRLF line endings) and return their directory."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for table in tables:
        with open(
            export_dir / f"{table.name}{suffix}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([table.columns, *table_rows.get(table, [])])
    return str(export_dir)


def write_csv_delivery(
    export_dir: Path, table_rows: TableRows, batch_no: int, suffix: str = ""
) -> str:
    """Write the rows for ``batch_no`` as three CSV exports, one per batch table."""
    batch_rows = {
        table: [row[:-1] for row in table_rows[batch_table] if row[-1] == batch_no]
        for table, batch_table in BATCH_TABLES.items()
    }
    return write_csv_exports(export_dir, batch_rows, list(BATCH_TABLES), suffix)
