"""Spark test helpers."""

from __future__ import annotations

import re
import shutil
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from starmart.model.table import Table
from starmart.sources.warehouse import Warehouse

# Scaled down so that a few thousand rows behave like a table that is too large to broadcast or to coalesce.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by value with nulls last."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is None, value) for value in row],
    )


def snapshot(warehouse: Warehouse, tables: Iterable[Table]) -> dict[Table, Counter]:
    return {table: Counter(collect_rows(warehouse.contents(table))) for table in tables}


def list_data_files(
    warehouse: Warehouse, table: Table, partition: str = "**"
) -> set[Path]:
    return set(Path(warehouse.path(table)).glob(f"{partition}/*.parquet"))


def copy_warehouse(warehouse: Warehouse, target_dir: Path) -> Warehouse:
    return Warehouse.at(
        warehouse.spark, shutil.copytree(warehouse.location, target_dir)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. This is the final adaptive plan if ``df`` has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(df: DataFrame) -> float:
    """Return the total rows written by the shuffle stages of an already collected DataFrame."""
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^)]+)\)",
                get_physical_plan(df),
            ),
        )
    )


def collect_job_metrics(spark: SparkSession, job: Callable[[], object]) -> Counter:
    """Run a job and sum the shuffle write bytes, shuffle write records and output records of its stages."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for info in job_infos for stage_id in info.stageIds}:
        try:
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError:
            # Long-running sessions evict skipped stages from the status store. They ran no tasks, so ignore them.
            continue
        metrics.update(
            shuffled_bytes=stage.shuffleWriteBytes(),
            shuffled_rows=stage.shuffleWriteRecords(),
            written_rows=stage.outputRecords(),
        )
    return metrics


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row._task for row in df.withColumn("_task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
