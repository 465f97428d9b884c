"""Cluster graph nodes into connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starmart.operators.components import connected_components
from starmart.operators.joins import aggregate_by_key, allow_skew_split

_EDGES_PER_TASK = 1_000_000


def find_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` on a materialised edge list with two long columns.

    Each task first contracts its partition to star graphs with the same connectivity. Duplicate clusters are dense, so
    this removes most edges and saves most of the distributed iterations. Edges are repartitioned evenly, with at least
    one partition per core, and the distributed iterations merge the stars across partitions.
    """
    num_partitions = max(
        edges.count() // _EDGES_PER_TASK + 1,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_edges = edges.toDF("one", "other").repartition(num_partitions)
    return connected_components(
        partitioned_edges.mapInArrow(_contract_to_stars, "node long, root long")
    )


def with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each row's ``component`` from the ``find_components`` labels, defaulting to the row's own ``node``."""
    labelled_df = allow_skew_split(df.join(labels, "node", "left"), "node")
    return labelled_df.withColumn("component", coalesce("component", "node"))


def with_component_id(df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum non-null ``key`` per ``component``. Rows with no component use their key."""
    min_keys = aggregate_by_key(df, "component", F.min("key").alias("component_id"))
    joined_df = allow_skew_split(df.join(min_keys, "component", "left"), "component")
    return joined_df.withColumn("component_id", coalesce("component_id", "key"))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
