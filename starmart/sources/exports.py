"""Read a directory of typed Parquet exports, with one ``<name>.parquet`` file or directory per table.

It contains the initial export of the eight source tables and, optionally, incremental batches:
``<table>_batch`` tables with a ``batch_no`` column, and ``feed_lines`` with unparsed CSV lines.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import empty_to_null
from starmart.model.table import Table
from starmart.model.tables import BATCH_PARTITIONED_TABLES
from starmart.operators.combine import union_all
from starmart.sources.screening import screen_typed, cast_to_schema

FEED_LINES = Table(
    "export",
    "feed_lines",
    {
        "line_id": "bigint",
        "entity": "string",
        "batch_no": "int",
        "file_id": "bigint",
        "line_no": "int",
        "line_text": "string",
    },
)
BATCH_TABLES = {
    table: Table("export", f"{table.name}_batch", {**table.types, "batch_no": "int"})
    for table in BATCH_PARTITIONED_TABLES
}


@dataclass(frozen=True)
class Exports:
    spark: SparkSession
    folder: str
    empty_is_null: bool = False

    def like_csv(self) -> Exports:
        """Return a copy that reads empty strings as null, matching the CSV reader."""
        return replace(self, empty_is_null=True)

    def read(self, table: Table) -> DataFrame:
        """Read all exported rows, using the declared schema to avoid a schema inference job."""
        df = self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.source_name}.parquet"
        )
        if not self.empty_is_null:
            return df
        return df.withColumns(
            {
                name: empty_to_null(name)
                for name, dtype in table.types.items()
                if dtype == "string"
            }
        )

    def stream(self, table: Table) -> DataFrame:
        """Read the export as a stream that picks up new files in the table's directory."""
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return self.spark.readStream.schema(table.ddl).parquet(
            f"{self.folder}/{{{table.source_name}.parquet}}"
        )

    def staged(self, table: Table) -> DataFrame:
        """Return the rows that a full load would stage, without writing them."""
        return cast_to_schema(
            self.read(table).filter(f"{table.key} IS NOT NULL"), table
        )

    def first_export(self, *tables: Table) -> dict[Table, DataFrame]:
        """Read and validate each table's initial export for a full load."""
        return {table: screen_typed(self.read(table), table) for table in tables}

    def delivery(self, batch_no: int, *tables: Table) -> dict[Table, DataFrame]:
        """Read and validate one incremental batch for each table."""
        return {
            table: screen_typed(
                self.read(BATCH_TABLES[table])
                .filter(f"batch_no = {batch_no:d}")
                .drop("batch_no"),
                table,
            )
            for table in tables
        }

    def batch_numbers(self, *tables: Table) -> list[int]:
        """Return the distinct batch numbers across the given tables, in ascending order."""
        batches = union_all(
            self.read(BATCH_TABLES.get(table, table)).select("batch_no")
            for table in tables
        )
        return sorted(batch_no for (batch_no,) in batches.distinct().collect())
