"""Approximate nearest-neighbour graph construction using NN-descent.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures"
(2011). Each pass compares every node's neighbours and reverse neighbours pairwise, and each node retains its top
candidates. Each pass also compares nodes within new random-hyperplane LSH cells, which initialize the graph and find
pairs that are unreachable through existing neighbours.

A link is a neighbour whose cosine similarity is at or above the threshold. Links rank above all other neighbours, and
the neighbour list capacity grows when links fill a list. Links are ordered among themselves by hash, so that a full
list includes edges leaving a dense cluster as well as edges within it.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    pmod,
    when,
)

from starmart.llm.batches import run_offsets
from starmart.llm.rows import sample_by_hash
from starmart.llm.vectors import l2_normalize_rows
from starmart.llm.words import HASH_MULTIPLIER
from starmart.operators.joins import aggregate_by_key
from starmart.runtime.literals import create_literal_df
from starmart.runtime.scratch import scratch_scope, spilled

_EDGE_SCHEMA = "node long, neighbour long, cosine double, rank double"
# Links have ranks between 2 and 3; other neighbours use their cosine similarity as the rank.
_BELOW_ALL, _BELOW_LINKS = -2.0, 1.5
_ROWS_PER_CALL = 10_000
_COSINES_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class DescentConfig:
    """Capacity, convergence and recall audit settings for NN-descent.

    Neighbour lists start with ``neighbours`` entries and double, up to ``max_neighbours``, whenever links fill them.

    Each pass adds ``tables`` LSH tables with cells of about ``cell_size`` nodes. The descent converges when a pair at
    the threshold has a cumulative collision probability of at least ``min_recall``, a pass gains less than
    ``min_gain``, and the audited nodes reach ``min_recall`` against a brute-force search. Gain and recall exclude
    saturated nodes (those with ``max_neighbours`` links), so that a large cluster of near-duplicates cannot mask
    missing links elsewhere.

    The audit samples ``audit_size`` saturated nodes and as many unsaturated ones. If links are sparse, it samples up
    to ``max_audit_size`` unsaturated nodes, so that about ``audit_linked`` of them have a link.
    """

    neighbours: int = 8
    max_neighbours: int = 32
    tables: int = 6
    cell_size: int = 256
    min_gain: float = 0.02
    audit_size: int = 1000
    min_recall: float = 0.98
    max_passes: int = 40
    audit_linked: int = 500
    max_audit_size: int = 10_000


class NeighbourGraph(NamedTuple):
    """The links found by NN-descent, with ground-truth counts for the audited nodes.

    ``links`` has columns ``node``, ``neighbour`` and ``cosine``. A node's links are truncated at ``max_neighbours``.

    ``true_links`` has one row per audited ``node`` with links, giving its exact link count (``true_links``) and the
    number of source rows that the linked nodes represent (``true_rows``).
    """

    links: DataFrame
    true_links: DataFrame


def build_neighbour_graph(
    nodes_df: DataFrame, threshold: float, config: DescentConfig = DescentConfig()
) -> NeighbourGraph:
    """Build an approximate graph linking vectors whose cosine similarity is at least ``threshold``.

    ``nodes_df`` must be a materialized table of distinct, normalizable vectors, with columns ``node`` (a hash),
    ``vector`` and ``copies``.
    """
    num_nodes = nodes_df.count()
    num_bits = math.ceil(math.log2(max(num_nodes / config.cell_size, 1)))
    miss_probability = (
        1 - (1 - math.acos(threshold) / math.pi) ** num_bits
    ) ** config.tables
    graph_df = create_literal_df(nodes_df.sparkSession, [], _EDGE_SCHEMA)
    capacity, true_links_df = config.neighbours, None
    for pass_idx in range(config.max_passes):
        previous_df = graph_df
        with scratch_scope(nodes_df.sparkSession) as scope:
            cells_df = spilled(
                _assign_lsh_cells(
                    nodes_df, num_bits, config.tables, seed=pass_idx
                ).union(_build_neighbourhood_cells(graph_df))
            )
            groups_df = _split_oversized_cells(cells_df, 4 * config.cell_size)
            members_df = groups_df.join(
                _with_rank_threshold(nodes_df, graph_df, config, capacity), "node"
            )
            candidates_df = _compare_within_groups(
                members_df, cells_df.count(), threshold, config.neighbours, capacity
            )
            graph_df = scope.keep(
                _keep_top_neighbours(
                    graph_df.union(candidates_df), config.neighbours, capacity
                )
            )

        links_df = graph_df.filter(col("rank") > _BELOW_LINKS).drop("rank")
        degrees_df = _compute_degrees(graph_df, previous_df)
        max_degree, is_improving = _measure_progress(degrees_df, config)
        if max_degree == capacity < config.max_neighbours:
            capacity = min(2 * capacity, config.max_neighbours)
        elif (
            pass_idx
            and not is_improving
            and 1 - miss_probability ** (pass_idx + 1) >= config.min_recall
        ):
            degrees_df = spilled(degrees_df)
            if true_links_df is None:
                true_links_df = spilled(
                    _count_true_links(
                        nodes_df,
                        _sample_audit_nodes(nodes_df, degrees_df, config),
                        threshold,
                    )
                )
            if _estimate_recall(degrees_df, true_links_df, config) >= config.min_recall:
                return NeighbourGraph(links_df, true_links_df)
    if true_links_df is None:
        true_links_df = spilled(
            _count_true_links(
                nodes_df, _sample_audit_nodes(nodes_df, degrees_df, config), threshold
            )
        )
    recall = _estimate_recall(degrees_df, true_links_df, config)
    warnings.warn(
        f"The neighbour graph has not settled in {pass_idx + 1} passes; recall is {recall:.3f}.",
        stacklevel=2,
    )
    return NeighbourGraph(links_df, true_links_df)


def _assign_lsh_cells(
    nodes_df: DataFrame, num_bits: int, num_tables: int, seed: int
) -> DataFrame:
    """Assign each node a ``cell`` per LSH table, using the signs of ``num_bits`` random projections."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch, vectors in (
            group for batch in batches for group in group_by_vector_length(batch)
        ):
            rng = np.random.default_rng([seed, vectors.shape[1]])
            sign_bits = (
                vectors @ rng.standard_normal((vectors.shape[1], num_tables * num_bits))
                > 0
            )
            signatures = sign_bits.reshape(len(vectors), num_tables, num_bits) @ (
                1 << np.arange(num_bits)
            )
            cells = signatures + rng.integers(1 << 62, size=num_tables)
            yield pa.record_batch(
                {
                    "cell": cells.ravel(),
                    "node": np.repeat(sub_batch["node"].to_numpy(), num_tables),
                }
            )

    return nodes_df.select("node", "vector").mapInArrow(project, "cell long, node long")


def _build_neighbourhood_cells(graph_df: DataFrame) -> DataFrame:
    """Build one ``cell`` per node, containing the node, its neighbours and its reverse neighbours."""
    return graph_df.selectExpr(
        "stack(3, node, neighbour, neighbour, node, node, node) AS (cell, node)"
    ).distinct()


def _split_oversized_cells(cells_df: DataFrame, limit: int) -> DataFrame:
    """Split oversized cells into groups by node hash, salted with the cell ID so that each cell splits differently."""
    oversized_df = aggregate_by_key(
        cells_df, "cell", ceil(count("*") / limit).alias("parts")
    ).filter("parts > 1")
    group_id = expr("xxhash64(cell, pmod(xxhash64(node, cell), parts))")
    return cells_df.join(oversized_df, "cell", "left").select(
        group_id.alias("group"), "node"
    )


def _with_rank_threshold(
    nodes_df: DataFrame, graph_df: DataFrame, config: DescentConfig, capacity: int
) -> DataFrame:
    """Add ``floor``, the rank a candidate must exceed to enter the node's neighbour list."""
    degree, min_rank = count("*"), F.min("rank")
    cutoff = when(degree >= capacity, min_rank).when(
        degree >= config.neighbours, least(min_rank, lit(_BELOW_LINKS))
    )
    cutoffs_df = nodes_df.join(
        aggregate_by_key(graph_df, "node", cutoff.alias("floor")), "node", "left"
    )
    return cutoffs_df.select(
        "node", "vector", coalesce("floor", lit(_BELOW_ALL)).alias("floor")
    )


def _compare_within_groups(
    members_df: DataFrame,
    num_rows: int,
    threshold: float,
    num_neighbours: int,
    capacity: int,
) -> DataFrame:
    """Run the NN-descent local join to generate candidate edges within each group.

    A node's candidates are limited to the neighbour list size and must rank above its ``floor``.
    """

    def compare_groups(table: pa.Table) -> pa.Table:
        edges = []
        for sub_batch, vectors in group_by_vector_length(
            table.sort_by("group").combine_chunks().to_batches()[0]
        ):
            node_ids = sub_batch["node"].to_numpy()
            cutoffs = sub_batch["floor"].to_numpy()
            for start, end in pairwise(
                run_offsets(sub_batch["group"].to_numpy()).tolist()
            ):
                edges.append(
                    find_candidate_edges(
                        node_ids[start:end], vectors[start:end], cutoffs[start:end]
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*edges, strict=True))),
            ["node", "neighbour", "cosine", "rank"],
        )

    def find_candidate_edges(
        node_ids: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        similarities = vectors @ vectors.T
        np.fill_diagonal(similarities, _BELOW_ALL)
        ranks = similarities.copy()
        src, dst = np.nonzero(similarities >= threshold)
        ranks[src, dst] = (
            2
            + (node_ids[src] ^ node_ids[dst]).view(np.uint64)
            * HASH_MULTIPLIER
            / 2.0**64
        )
        is_candidate = ranks > cutoffs[:, None]
        if len(node_ids) > capacity:
            sorted_ranks = np.sort(ranks, axis=1)
            link_cutoff = np.maximum(sorted_ranks[:, -capacity], _BELOW_LINKS)
            is_candidate &= (
                ranks
                >= np.minimum(sorted_ranks[:, -num_neighbours], link_cutoff)[:, None]
            )
        src, dst = np.nonzero(is_candidate)
        return node_ids[src], node_ids[dst], similarities[src, dst], ranks[src, dst]

    batched_df = members_df.withColumn(
        "call", pmod("group", lit(num_rows // _ROWS_PER_CALL + 1))
    )
    return batched_df.groupBy("call").applyInArrow(compare_groups, _EDGE_SCHEMA)


def _keep_top_neighbours(
    edges_df: DataFrame, num_neighbours: int, capacity: int
) -> DataFrame:
    by_pair = edges_df.repartition("node").groupBy("node", "neighbour")
    deduplicated_df = by_pair.agg(
        F.max("cosine").alias("cosine"), F.max("rank").alias("rank")
    )
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("rank"), "neighbour")
    )
    limit = when(col("rank") > _BELOW_LINKS, capacity).otherwise(num_neighbours)
    return (
        deduplicated_df.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )


def _sample_audit_nodes(
    nodes_df: DataFrame, degrees_df: DataFrame, config: DescentConfig
) -> DataFrame:
    """Sample saturated and unsaturated nodes separately by lowest hash, taking more unsaturated if links are sparse."""
    is_saturated = col("links") >= config.max_neighbours
    num_saturated, num_linked = degrees_df.agg(
        count_if(is_saturated), count_if(~is_saturated)
    ).first()
    target_size = math.ceil(
        config.audit_linked * (nodes_df.count() - num_saturated) / max(num_linked, 1)
    )
    sample_size = max(config.audit_size, min(target_size, config.max_audit_size))
    all_degrees_df = spilled(
        nodes_df.select("node").join(degrees_df, "node", "left").fillna(0)
    )
    unsaturated_df = sample_by_hash(
        all_degrees_df.filter(~is_saturated), "node", sample_size
    )
    sample_df = sample_by_hash(
        all_degrees_df.filter(is_saturated), "node", config.audit_size
    ).union(unsaturated_df)
    return nodes_df.join(broadcast(sample_df), "node", "left_semi")


def _count_true_links(
    nodes_df: DataFrame, sample_df: DataFrame, threshold: float
) -> DataFrame:
    """Compute ``true_links`` and ``true_rows`` for the sampled nodes by brute-force comparison with all nodes."""
    audit_batches = (
        sample_df.select("node", "vector").toArrow().combine_chunks().to_batches()
    )
    queries = {
        vectors.shape[1]: (sub_batch["node"].to_numpy(), vectors)
        for batch in audit_batches
        for sub_batch, vectors in group_by_vector_length(batch)
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch, vectors in (
            group for batch in batches for group in group_by_vector_length(batch)
        ):
            if vectors.shape[1] in queries:
                query_ids, query_vectors = queries[vectors.shape[1]]
                node_ids = sub_batch["node"].to_numpy()
                copies = sub_batch["copies"].to_numpy()
                hits, linked_rows = np.zeros((2, len(query_ids)), dtype=np.int64)
                for block in np.array_split(
                    np.arange(len(vectors)),
                    len(vectors) * len(query_ids) // _COSINES_PER_BLOCK + 1,
                ):
                    src, dst = np.nonzero(query_vectors @ vectors[block].T >= threshold)
                    is_not_self = query_ids[src] != node_ids[block[dst]]
                    np.add.at(hits, src[is_not_self], 1)
                    np.add.at(
                        linked_rows, src[is_not_self], copies[block[dst[is_not_self]]]
                    )
                yield pa.record_batch(
                    {"node": query_ids, "hits": hits, "linked_rows": linked_rows}
                ).filter(hits > 0)

    counts_df = nodes_df.select("node", "vector", "copies").mapInArrow(
        count_links, "node long, hits long, linked_rows long"
    )
    return counts_df.groupBy("node").agg(
        F.sum("hits").alias("true_links"), F.sum("linked_rows").alias("true_rows")
    )


def _compute_degrees(graph_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Count each linked node's links after (``links``) and before (``links_before``) the latest pass."""
    combined_df = graph_df.withColumn("now", lit(True)).union(
        previous_df.withColumn("now", lit(False))
    )
    by_node = combined_df.filter(col("rank") > _BELOW_LINKS).groupBy("node")
    return by_node.agg(
        expr("count_if(now) AS links"), expr("count_if(NOT now) AS links_before")
    )


def _measure_progress(degrees_df: DataFrame, config: DescentConfig) -> tuple[int, bool]:
    """Return the maximum link count and whether unsaturated nodes improved by more than ``min_gain``.

    Improvement is growth in either the number of linked nodes or their link counts, capped at the initial list size.
    """

    def sum_sql(column: str, cap: int) -> str:
        return f"zeroifnull(sum(least({column}, {cap})) FILTER (WHERE links < {config.max_neighbours}))"

    growth = 1 + config.min_gain
    conditions = (
        f"{sum_sql('links', cap)} > {sum_sql('links_before', cap)} * {growth}"
        for cap in (1, config.neighbours)
    )
    return tuple(degrees_df.selectExpr("max(links)", " OR ".join(conditions)).first())


def _estimate_recall(
    degrees_df: DataFrame, true_links_df: DataFrame, config: DescentConfig
) -> float:
    """Return the lower of micro- and macro-averaged recall over the unsaturated audited nodes."""
    audited_df = (
        true_links_df.join(degrees_df, "node", "left")
        .fillna(0)
        .filter(col("links") < config.max_neighbours)
    )
    found = "least(links, true_links)"
    expected = f"least({config.max_neighbours}, true_links)"
    return audited_df.selectExpr(
        f"least(sum({found}) / sum({expected}), avg({found} / {expected}), 1D)"
    ).first()[0]


def group_by_vector_length(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield a sub-batch and its L2-normalized vectors for each vector length, preserving row order."""
    lengths = batch["vector"].value_lengths()
    for length in lengths.unique():
        sub_batch = batch.filter(pc.equal(lengths, length))
        yield sub_batch, l2_normalize_rows(sub_batch["vector"])
