"""Write shards as files that a training job can read sequentially."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, zeroifnull


def write_shards(
    sharded: DataFrame, output_dir: str, size: Column, rows_per_file: int = 100_000
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet, with one ``shard=<n>`` partition per non-empty shard.

    Each file holds a sorted, contiguous range of slots, so multiple tasks can write one shard. ``output_dir`` must not
    exist. Returns a manifest built by reading the output back: each file's ``shard``, ``file``, ``first_slot``,
    ``n_rows`` and total ``size``, counting null sizes as 0. Empty input produces an empty manifest.
    """
    ordered = sharded.orderBy("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)
    entries = written.select(
        "shard", input_file_name().alias("file"), "slot", zeroifnull(size).alias("size")
    )
    return entries.groupBy("shard", "file").agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("n_rows"),
        F.sum("size").alias("size"),
    )
