"""Sharding by consistent hashing with bounded loads, using only DataFrame functions.

Each shard owns many virtual nodes on a ring. Keys are processed in a fixed order, and each is assigned to the first
shard clockwise from its hash that has spare capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with
Bounded Loads", 2018). Loads are therefore balanced for any key distribution, and changing the number of shards
reassigns only a small fraction of the keys.

Keys are assigned in numbered batches (waves) rather than individually, so the result is determined by each shard's
saturation wave: the wave in which it reaches capacity. Each iteration routes all keys using the current saturation
waves and sums the loads, which can only move those waves earlier. Every iteration finalises at least one more shard,
and only the wave numbers are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    substring_index,
    xxhash64,
)

from starmart.llm.rows import pack_columns, unpack_columns
from starmart.runtime.literals import create_literal_df
from starmart.runtime.scratch import scratch_scope, spilled

MAX_RING_NODES = 1 << 18
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_ROWS_PER_BLOCK, _LEAST_BLOCKS = 20_000, 64


class HashRing:
    """Virtual nodes in clockwise order. Arc ``i`` ends at node ``i``. The ring size is independent of the data."""

    def __init__(self, spark: SparkSession, num_shards: int, virtual_nodes: int):
        if num_shards < 1 or not 0 < num_shards * virtual_nodes <= MAX_RING_NODES:
            raise ValueError(f"A ring has from 1 to {MAX_RING_NODES} virtual nodes.")
        node_ids = spark.range(num_shards * virtual_nodes, numPartitions=1)
        self.spark = spark
        nodes = node_ids.selectExpr(
            "xxhash64('ring', id) AS point", f"id DIV {virtual_nodes} AS shard"
        )
        self.nodes = sorted(nodes.collect())

    def with_arc(self, keys: DataFrame) -> DataFrame:
        """Add the ``arc`` containing each ``point``. Equal-width buckets turn the range lookup into an equi-join."""
        ends = [*(node.point for node in self.nodes), _HIGHEST]
        starts = [_LOWEST, *(end + 1 for end in ends[:-1])]
        bounds = [
            (arc % len(self.nodes), *bound)
            for arc, bound in enumerate(zip(starts, ends, strict=True))
        ]
        shift = 64 - len(self.nodes).bit_length()
        buckets = explode(
            sequence(shiftright("first", shift), shiftright("last", shift))
        )
        arcs = create_literal_df(
            self.spark, bounds, "arc int, first long, last long"
        ).withColumn("sector", buckets)
        candidates = keys.withColumn("sector", shiftright("point", shift)).join(
            broadcast(arcs), "sector"
        )
        return candidates.filter("point BETWEEN first AND last").select(
            *keys.columns, "arc"
        )

    def with_shard(
        self, keys: DataFrame, saturation_waves: dict[int, int]
    ) -> DataFrame:
        """Assign each key the first ``shard`` clockwise from its ``arc`` that is not saturated before its ``wave``."""
        unsaturated_arc = next(
            arc
            for arc, node in enumerate(self.nodes)
            if node.shard not in saturation_waves
        )
        routes, arc_routes = [], []
        for step in range(len(self.nodes)):
            arc = (unsaturated_arc - step) % len(self.nodes)
            shard = self.nodes[arc].shard
            last_wave = saturation_waves.get(shard, _HIGHEST)
            fallbacks = [
                (max(first, last_wave + 1), last, target)
                for first, last, target in arc_routes
                if last > last_wave
            ]
            arc_routes = [(_LOWEST, last_wave, shard), *fallbacks]
            routes += [(arc, *route) for route in arc_routes]
        lookup = create_literal_df(
            self.spark, routes, "arc int, first long, last long, shard int"
        )
        return (
            keys.join(broadcast(lookup), "arc")
            .filter("wave BETWEEN first AND last")
            .select(*keys.columns, "shard")
        )


def stored_size(text: str | Column) -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus one byte for the separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: str = "text",
    key: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.001,
    keep_order: bool = False,
) -> DataFrame:
    """Add or replace the zero-based columns ``shard`` and ``slot``, a consecutive row index within the shard.

    A shard's capacity is 1 + ``slack`` times the mean total ``size`` per shard. It can exceed that by at most its last
    wave: one large key, or small keys whose expected total size is below the slack. Rows in the same ``group`` are
    co-located unless they exceed half the mean shard load, in which case the group is split by ``key`` and then by row.
    Null is treated as a regular value, and sizes that are null or below 1 count as 1. Slots are ordered by hash, or by
    input file order if ``keep_order`` is set.
    """
    spark = df.sparkSession
    ring = HashRing(spark, num_shards, virtual_nodes)
    keys = pack_columns(
        df,
        size=greatest(size.cast("long"), lit(1)),
        point=xxhash64(group),
        draw=xxhash64(key, group),
        split=_input_split_sort_key() if keep_order else lit(0),
        serial=monotonically_increasing_id(),
    )
    keys = spilled(keys)
    row_count, total_size = keys.agg(count("*"), F.sum("size")).first()
    mean_load = (total_size or 1) / num_shards
    for salt_col in ("draw", "serial"):
        keys = _split_groups(keys, mean_load / 2, salt_col)
    keys = ring.with_arc(
        _with_wave(keys, slack * mean_load, waves=round(8 * num_shards / slack))
    )
    sharded = ring.with_shard(
        keys, _find_saturation_waves(keys, ring, (1 + slack) * mean_load)
    )
    num_blocks = max(row_count // num_shards // _ROWS_PER_BLOCK, _LEAST_BLOCKS)
    block = (
        col("split") if keep_order else pmod(xxhash64("draw", "point"), lit(num_blocks))
    )
    return unpack_columns(
        _with_slot(sharded, block, "serial" if keep_order else "draw"), "shard", "slot"
    )


def _input_split_sort_key() -> Column:
    """Build a sort key that reproduces the stored order of the input splits.

    Part numbers are only padded to five digits, so longer file names sort last within a directory.
    """
    path = input_file_name()
    directory = substring_index(path, "/part-", 1)
    return struct(
        directory, length(path), path, input_file_block_start(), spark_partition_id()
    )


def _find_heavy_points(keys: DataFrame, threshold: float) -> DataFrame:
    """Find ring points whose size exceeds ``threshold``. Fewer than total / threshold exist, so they can be broadcast."""
    points = keys.groupBy("point").agg(
        F.sum("size").alias("weight"), count("*").alias("members")
    )
    return broadcast(spilled(points.filter(col("weight") > threshold)))


def _split_groups(keys: DataFrame, max_group_size: float, salt_col: str) -> DataFrame:
    joined = keys.join(_find_heavy_points(keys, max_group_size), "point", "left")
    return joined.withColumn(
        "point", expr(f"if(members > 1, xxhash64(point, {salt_col}), point)")
    ).select(keys.columns)


def _with_wave(keys: DataFrame, large_key_threshold: float, waves: int) -> DataFrame:
    """Add each key's ``wave``. Large keys go first by descending size, so small keys fill the shards in hash order."""
    joined = keys.join(_find_heavy_points(keys, large_key_threshold), "point", "left")
    priority = coalesce(floor(col("weight") / large_key_threshold * 100), lit(0))
    return joined.select(
        *keys.columns,
        (pmod(xxhash64("point"), lit(waves)) - priority * waves).alias("wave"),
    )


def _find_saturation_waves(
    keys: DataFrame, ring: HashRing, capacity: float
) -> dict[int, int]:
    """Find the wave that saturates each shard. Total capacity exceeds the load, so at least one never saturates."""
    with scratch_scope(ring.spark):
        arc_loads = spilled(
            keys.groupBy("arc", "wave").agg(F.sum("size").alias("size"))
        )
        cumulative_load = F.sum("size").over(
            Window.partitionBy("shard").orderBy("wave")
        )
        saturation_waves = {}
        while True:
            wave_loads = (
                ring.with_shard(arc_loads, saturation_waves)
                .groupBy("shard", "wave")
                .agg(F.sum("size").alias("size"))
            )
            saturated = wave_loads.withColumn("load", cumulative_load).filter(
                col("load") >= capacity
            )
            updated_waves = dict(
                saturated.groupBy("shard").agg(F.min("wave")).collect()
            )
            if updated_waves == saturation_waves:
                return saturation_waves
            saturation_waves = updated_waves


def _with_slot(sharded: DataFrame, block: Column, order_col: str) -> DataFrame:
    """Add ``slot`` from per-block row numbers and block offsets, so no task has to process an entire shard."""
    with_block = sharded.withColumn("block", block)
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("count")
    offsets = (
        with_block.groupBy("shard", "block")
        .count()
        .select("shard", "block", block_offset.alias("earlier"))
    )
    numbered = with_block.withColumn(
        "number",
        row_number().over(Window.partitionBy("shard", "block").orderBy(order_col)),
    )
    return numbered.join(offsets, ["shard", "block"]).withColumn(
        "slot", expr("earlier + number - 1")
    )
