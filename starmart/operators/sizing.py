"""Task sizing and skew detection. These estimates affect only partitioning, never results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starmart.operators.combine import union_all

HOT_ROWS = 100_000

_SAMPLED_OF_HOT = 100
_MAX_HOT_KEYS = 256
_MIN_ROWS_PER_TASK = 10_000


def compute_task_count(spark: SparkSession, rows: int, task_rows: int) -> int:
    """Return a task count that caps rows per task at ``task_rows`` and uses all cores unless the input is very small."""
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _MIN_ROWS_PER_TASK)
    )
    return max(1, min_parallelism, math.ceil(rows / task_rows))


def find_hot_keys(rows: DataFrame, key: str) -> dict[int | None, int]:
    """Map the most frequent keys with roughly ``HOT_ROWS`` rows or more to the number of buckets of that size they need."""
    sample_df = rows.select(key).sample(min(1.0, _SAMPLED_OF_HOT / HOT_ROWS), seed=0)
    hot_keys_df = sample_df.groupBy(key).count().filter(col("count") >= _SAMPLED_OF_HOT)
    top_keys_df = hot_keys_df.orderBy(desc("count"), key).limit(_MAX_HOT_KEYS)
    return {
        value: math.ceil(count / _SAMPLED_OF_HOT)
        for value, count in top_keys_df.collect()
    }


def has_hot_id(*ids: DataFrame) -> bool:
    """Check for a hot key across single-column DataFrames of integer ids that are expected to be nearly unique."""
    return bool(find_hot_keys(union_all(id_df.toDF("id") for id_df in ids), "id"))
