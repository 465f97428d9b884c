"""Warehouse storage: one Parquet directory per table, grouped by layer.

Assumes a single writer at a time. Each write is one Spark job commit, and the jobs are idempotent, so rerunning
them after an interruption produces the same tables.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from starmart.model.table import Table
from starmart.operators.joins import semi_join_history, upsert_rows
from starmart.runtime import files
from starmart.runtime.literals import create_literal_df
from starmart.runtime.parquet import delta_encoding_options
from starmart.runtime.scratch import checkpointed, new_scratch_path
from starmart.runtime.session import concurrent_output_writers


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    location: str

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Warehouse:
        """Return the warehouse at ``location``, or a new one in the shared scratch directory if it is None."""
        return cls(
            spark, str(location) if location else new_scratch_path(spark, "warehouse")
        )

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def rejects_path(self, load_name: str, name: str) -> str:
        """Return the CSV output path for a load's rejected rows."""
        return f"{self.location}/rejects/{load_name}/{name}"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def create(self, *tables: Table) -> None:
        """Create any missing tables. They are read as empty DataFrames with their declared schemas."""
        for table in tables:
            files.make_folder(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read all columns of a table, including metadata columns."""
        return self.spark.read.schema(table.stored_ddl).parquet(self.path(table))

    def contents(self, table: Table) -> DataFrame:
        """Read only the business columns of a table."""
        return self.read(table).select(*table.columns)

    def next_key(self, table: Table) -> int:
        """Return the next surrogate key after the table's current maximum."""
        (max_key,) = self.read(table).agg(F.max(table.key)).first()
        return (max_key or 0) + 1

    def partitions(self, table: Table) -> list[int]:
        """List the existing values of a table's integer partition column, in ascending order."""
        prefix = f"{table.partition_by}="
        names = files.list_child_names(self.spark, self.path(table))
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def replace(self, table: Table, rows: DataFrame, clustered: bool = False) -> int:
        """Overwrite the entire table and return the number of rows written.

        Rows of a partitioned table are repartitioned first to produce well-sized files. Pass ``clustered`` to
        skip that shuffle when each task already holds few table partitions, or many rows of each.
        """
        if table.partition_by and not clustered:
            rows = table.gather(rows)
        return _write(
            table.conform(rows), self.path(table), "overwrite", table.partition_by
        )

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows to a table and return the number written."""
        return _write(
            table.conform(rows), self.path(table), "append", table.partition_by
        )

    def append_values(self, table: Table, values: Sequence[Sequence]) -> None:
        """Append a few control rows as a single file so that the write is atomic."""
        self.append(table, create_literal_df(self.spark, values, table.ddl).coalesce(1))

    def truncate(self, table: Table) -> None:
        self.replace(table, self._no_rows(table), clustered=True)

    def write_partition(
        self,
        table: Table,
        partition: int | str,
        rows: DataFrame,
        mode: str = "overwrite",
    ) -> int:
        """Overwrite or append to a single partition and return the number of rows written."""
        rows = table.conform(rows.withColumn(table.partition_by, lit(partition))).drop(
            table.partition_by
        )
        return _write(rows, self._partition_path(table, partition), mode)

    def partition_is_complete(self, table: Table, partition: int | str) -> bool:
        """Check for the ``_SUCCESS`` marker left by a completed ``write_partition``."""
        return files.exists(
            self.spark, f"{self._partition_path(table, partition)}/_SUCCESS"
        )

    def rewrite_partitions(
        self,
        table: Table,
        partitions: Collection[int],
        rows: DataFrame,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows`` and ``retained_df``, leaving other partitions unchanged.

        Both may read from those partitions, which are replaced only after every task has finished. Use ``retained_df``
        for rows read directly from the existing files: the same tasks write them back without a shuffle.
        """
        if not partitions:
            return
        existing_partitions = set(self.partitions(table))
        observation = Observation()
        rows = table.conform(table.gather(rows))
        if retained_df is not None:
            rows = rows.union(table.conform(retained_df))
        rows = rows.observe(
            observation, collect_set(table.partition_by).alias("values")
        )
        _write(
            rows, self.path(table), "overwrite", table.partition_by, overwrite="dynamic"
        )
        for stale_partition in existing_partitions.intersection(partitions).difference(
            observation.get["values"]
        ):
            self.write_partition(table, stale_partition, self._no_rows(table))

    def upsert(
        self, table: Table, rows: DataFrame, keys: Sequence[str], may_move: bool = False
    ) -> None:
        """Insert rows with new keys and fully replace rows with existing keys, using null-safe key comparison.

        ``rows`` must be unique on ``keys``. Only affected partitions are rewritten. Pass ``may_move`` if the keys
        do not determine the partition, so that previous versions are looked up by their integer id.
        """
        self.create(table)
        updates = checkpointed(table.conform(rows))
        existing_df = self.read(table)
        affected_df = (
            updates.unionByName(semi_join_history(existing_df, updates, keys[0]))
            if may_move
            else updates
        )
        affected_partitions = [
            value
            for (value,) in affected_df.select(table.partition_by).distinct().collect()
        ]
        if set(affected_partitions) & set(self.partitions(table)):
            updates = upsert_rows(
                existing_df.filter(col(table.partition_by).isin(affected_partitions)),
                updates,
                keys,
            )
        self.rewrite_partitions(table, affected_partitions, updates)

    def _partition_path(self, table: Table, partition: int | str) -> str:
        return f"{self.path(table)}/{table.partition_by}={partition}"

    def _no_rows(self, table: Table) -> DataFrame:
        return create_literal_df(self.spark, [], table.stored_ddl)


def _write(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: str | None = None,
    overwrite: str = "static",
) -> int:
    """Write Parquet and return the row count, observed during the write to avoid a second pass."""
    observation = Observation()
    writer = rows.observe(observation, count("*").alias("rows")).write.option(
        "partitionOverwriteMode", overwrite
    )
    with concurrent_output_writers(rows.sparkSession):
        writer.options(**delta_encoding_options(rows)).parquet(
            path, mode=mode, partitionBy=partition_by
        )
    return observation.get["rows"]
