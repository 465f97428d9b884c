"""Near-duplicate detection on embeddings.

Identical vectors are deduplicated into one node, NN-descent links the nodes, and connected components form the
clusters. A component is dense if any of its neighbour lists is saturated, meaning that it may have more links than were
listed. Links from its members, both within the component and to all other nodes, are counted exactly in tiles without
materializing any pairs. Components found to be linked are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from starmart.llm.clusters import find_components, with_component, with_component_id
from starmart.llm.neighbour_descent import (
    DescentConfig,
    group_by_vector_length,
    build_neighbour_graph,
)
from starmart.llm.vectors import cosine_similarity, is_finite_nonzero, l2_normalize_rows
from starmart.operators.joins import aggregate_by_key, allow_skew_split
from starmart.runtime.scratch import scratch_scope, spilled

_TILE_SIZE = 1000
# Margin in radians to allow for arccosine rounding error near 1.
_ANGLE_MARGIN = 1e-5


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: DescentConfig = DescentConfig(),
) -> DataFrame:
    """Return each input row's key, ``n_links``, ``component_id`` and ``kept``, plus the run's ``audited_recall``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. There are no false
    positives, but pairs can be missed, as measured by the recall audit. ``component_id`` is the smallest non-null key
    in the row's component, and ``kept`` is true if it equals the row's own key. Vectors that are null, empty or zero,
    or contain a null or non-finite element, are never linked, nor are vectors of different lengths. Duplicate rows
    count as separate vectors linked to each other. Other columns are ignored. Vectors are identified by a 64-bit hash.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    node_id = when(is_finite_nonzero(vector_col), xxhash64(vector_col))
    members = df.select(
        col(key_col).alias("key"),
        node_id.alias("node"),
        col(vector_col).alias("vector"),
    )
    with scratch_scope(df.sparkSession) as scope:
        nodes = spilled(
            members.where("node IS NOT NULL")
            .groupBy("node", "vector")
            .agg(count("*").alias("copies"))
        )
        links, true_links = build_neighbour_graph(nodes, threshold, settings)
        undirected = links.selectExpr(
            "least(node, neighbour) AS low", "greatest(node, neighbour) AS high"
        )
        pairs = spilled(undirected.distinct())
        nodes = spilled(with_component(nodes, find_components(pairs)))

        counts = _count_listed_links(nodes, pairs)
        saturated = (
            links.groupBy("node")
            .count()
            .where(col("count") >= settings.max_neighbours)
            .select("node")
        )
        tiled = spilled(_tile_dense_components(nodes, saturated, threshold))
        if not tiled.isEmpty():
            intra_counts = aggregate_by_key(
                counts.union(_count_intra_component_links(tiled, threshold)),
                "node",
                F.max("links").alias("links"),
            )
            cross_counts = spilled(
                _count_cross_component_links(nodes, tiled, threshold)
            )
            counts = aggregate_by_key(
                intra_counts.union(cross_counts.select("node", "links")),
                "node",
                F.sum("links").alias("links"),
            )
            nodes = (
                nodes
                if cross_counts.isEmpty()
                else _merge_linked_components(nodes, cross_counts)
            )
        node_stats = spilled(nodes.drop("vector").join(counts, "node", "left"))
        recall = _audited_recall(node_stats, true_links, settings.max_neighbours)
        clusters = with_component_id(
            spilled(members.drop("vector").join(node_stats, "node", "left"))
        )
        n_links = expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
        is_kept = expr("key <=> component_id AS kept")
        recall_col = lit(recall).alias("audited_recall")
        return scope.keep(
            clusters.select(
                col("key").alias(key_col), n_links, "component_id", is_kept, recall_col
            )
        )


def _count_listed_links(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    directed = pairs.selectExpr("stack(2, low, high, high, low) AS (node, other)")
    weighted = directed.join(nodes.selectExpr("node AS other", "copies"), "other")
    return weighted.groupBy("node").agg(F.sum("copies").alias("links"))


def _tile_dense_components(
    nodes: DataFrame, saturated: DataFrame, threshold: float
) -> DataFrame:
    """Assign a core or rim (non-core) ``tile`` to each node in a component that contains a saturated node.

    The core consists of the nodes within half the threshold angle of one saturated node. By the triangle inequality,
    all core nodes are linked to each other, so a near-duplicate group of any size needs no internal comparisons.
    """
    centres = aggregate_by_key(
        nodes.join(saturated, "node"),
        "component",
        min_by("vector", "node").alias("centre"),
    )
    in_core = cosine_similarity("vector", "centre").between(
        math.cos(math.acos(threshold) / 2) + 1e-9, 1 + 1e-9
    )
    with_core_flag = nodes.join(centres, "component").withColumn(
        "core", coalesce(in_core, lit(False))
    )
    dense_nodes = spilled(with_core_flag.drop("centre"))
    tile_layout = aggregate_by_key(
        dense_nodes,
        "component",
        expr("sum(if(core, copies, 0)) AS core_copies"),
        expr(f"ceil(count_if(core) / {_TILE_SIZE}) AS core_tiles"),
        expr(f"ceil(count_if(NOT core) / {_TILE_SIZE}) AS rim_tiles"),
    )
    tile_id = expr(
        "if(core, rim_tiles, 0) + pmod(node, if(core, core_tiles, rim_tiles))"
    )
    return dense_nodes.join(tile_layout, "component").withColumn("tile", tile_id)


def _count_intra_component_links(tiled: DataFrame, threshold: float) -> DataFrame:
    """Return each tiled node's exact number of ``links`` within its own component."""
    partner_tile = expr(
        "explode(sequence(0L, rim_tiles + if(core, 0, core_tiles) - 1))"
    )
    paired = tiled.where("rim_tiles > 0").withColumn("partner", partner_tile)

    def count_links(table: pa.Table) -> pa.Table:
        vectors = l2_normalize_rows(table["vector"].combine_chunks())
        tiles = table["tile"].to_numpy()
        copies = table["copies"].to_numpy()
        adjacency = (vectors @ vectors.T >= threshold) & (
            table["partner"].to_numpy()[:, None] == tiles
        )
        np.fill_diagonal(adjacency, False)
        return pa.table({"node": table["node"], "links": adjacency @ copies})

    tile_pairs = paired.withColumns(
        {"first": least("tile", "partner"), "second": greatest("tile", "partner")}
    )
    tile_counts = tile_pairs.groupBy("component", "first", "second").applyInArrow(
        count_links, "node long, links long"
    )
    core_counts = tiled.where("core").selectExpr(
        "node", "core_copies - copies AS links"
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _count_cross_component_links(
    nodes: DataFrame, tiled: DataFrame, threshold: float
) -> DataFrame:
    """Count links leaving each dense component at both endpoints. Sum ``links`` by node to get the totals.

    Rows for the endpoint outside the tile also include the two components, as ``one`` and ``other``.
    """

    def count_links(members: pa.Table, candidates: pa.Table) -> pa.Table:
        member_vectors, candidate_vectors = (
            l2_normalize_rows(table["vector"].combine_chunks())
            for table in (members, candidates)
        )
        adjacency = candidate_vectors @ member_vectors.T >= threshold
        member_counts = pa.table(
            {
                "node": members["node"],
                "links": candidates["copies"].to_numpy() @ adjacency,
            }
        )
        candidate_counts = {
            "node": candidates["node"],
            "links": adjacency @ members["copies"].to_numpy(),
        }
        endpoints = {"one": candidates["home"], "other": candidates["component"]}
        return pa.concat_tables(
            [member_counts, pa.table(candidate_counts | endpoints)],
            promote_options="default",
        )

    tile_keys = ["component", "tile"]
    candidates = spilled(_find_candidate_tiles(nodes, tiled, threshold))
    salt_counts = spilled(
        candidates.groupBy(*tile_keys).agg(ceil(count("*") / _TILE_SIZE).alias("parts"))
    )
    salted = spilled(
        candidates.join(salt_counts, tile_keys).withColumn(
            "part", pmod(xxhash64("node"), "parts")
        )
    )
    members = tiled.select(*tile_keys, "node", "vector", "copies").join(
        salted.select(*tile_keys, "part").distinct(), tile_keys
    )
    cogrouped = _cogroup(members, salted, *tile_keys, "part")
    return cogrouped.applyInArrow(
        count_links, "node long, links long, one long, other long"
    ).where("links > 0")


def _find_candidate_tiles(
    nodes: DataFrame, tiled: DataFrame, threshold: float
) -> DataFrame:
    """Pair each node with every ``component`` and ``tile`` it could link to outside its own (``home``) component.

    By the triangle inequality, the node must be within the tile's radius plus the threshold angle of the tile's centre.
    Between two dense components, only nodes from the one with the smaller ID are candidates, to avoid double counting.
    """

    def compute_bounding_ball(members: pa.Table) -> pa.Table:
        vectors = l2_normalize_rows(members["vector"].combine_chunks())
        centre_idx = int(np.argmax(vectors @ vectors.sum(axis=0)))
        radius = math.acos(np.clip((vectors @ vectors[centre_idx]).min(), -1, 1))
        max_angle = radius + math.acos(threshold) + _ANGLE_MARGIN
        ball = members.select(["component", "tile", "vector"]).take([centre_idx])
        return ball.append_column(
            "least_cosine",
            pa.array([math.cos(max_angle) if max_angle < math.pi else -math.inf]),
        )

    def match_nodes_to_tiles(node_block: pa.Table, tile_page: pa.Table) -> pa.Table:
        matches = [(np.zeros(0, dtype=np.int64),) * 2]
        centres_by_dim = {
            vectors.shape[1]: (batch, vectors)
            for batch, vectors in _group_by_length_with_index(tile_page)
        }
        for batch, vectors in _group_by_length_with_index(node_block):
            if vectors.shape[1] in centres_by_dim:
                tiles, centre_vectors = centres_by_dim[vectors.shape[1]]
                node_idx, tile_idx = np.nonzero(
                    vectors @ centre_vectors.T >= tiles["least_cosine"].to_numpy()
                )
                node_component = batch["home"].to_numpy()[node_idx]
                tile_component = tiles["component"].to_numpy()[tile_idx]
                mask = ~batch["dense"].to_numpy(zero_copy_only=False)[node_idx] | (
                    node_component < tile_component
                )
                matches.append(
                    (
                        batch["place"].to_numpy()[node_idx[mask]],
                        tiles["place"].to_numpy()[tile_idx[mask]],
                    )
                )
        node_idx, tile_idx = map(np.concatenate, zip(*matches, strict=True))
        node_columns = {
            name: node_block[name].take(node_idx) for name in ("node", "home")
        }
        return pa.table(
            node_columns
            | {name: tile_page[name].take(tile_idx) for name in ("component", "tile")}
        )

    ball_schema = (
        tiled.select("component", "tile", "vector")
        .schema.add("least_cosine", "double")
        .toNullable()
    )
    balls = spilled(
        tiled.groupBy("component", "tile").applyInArrow(
            compute_bounding_ball, ball_schema
        )
    )
    num_blocks, num_pages = (df.count() // _TILE_SIZE + 1 for df in (nodes, balls))
    with_tile_counts = nodes.join(
        aggregate_by_key(balls, "component", count("*").alias("tiles")),
        "component",
        "left",
    )
    node_blocks = with_tile_counts.selectExpr(
        "node",
        "vector",
        "component AS home",
        "tiles IS NOT NULL AS dense",
        f"pmod(node, {num_blocks}) AS block",
        f"explode(sequence(0L, {num_pages - 1})) AS page",
    )
    tile_pages = balls.selectExpr(
        "*",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
        f"pmod(xxhash64(component, tile), {num_pages}) AS page",
    )
    cogrouped = _cogroup(node_blocks, tile_pages, "block", "page")
    candidates = cogrouped.applyInArrow(
        match_nodes_to_tiles, "node long, home long, component long, tile long"
    )
    return candidates.join(nodes.drop("component"), "node")


def _cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``. ``toDF`` avoids ambiguous columns when both derive from the same table."""
    return (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )


def _group_by_length_with_index(
    table: pa.Table,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Apply ``group_by_vector_length`` to a table, adding each row's original index as ``place``."""
    for batch in (
        table.append_column("place", pa.array(np.arange(len(table))))
        .combine_chunks()
        .to_batches()
    ):
        yield from group_by_vector_length(batch)


def _merge_linked_components(nodes: DataFrame, cross_counts: DataFrame) -> DataFrame:
    """Merge linked components and update each node's ``component`` label."""
    component_links = spilled(cross_counts.select("one", "other").dropna().distinct())
    labels = find_components(component_links).selectExpr(
        "node AS component", "component AS joined"
    )
    relabelled = nodes.join(labels, "component", "left").withColumn(
        "component", coalesce("joined", "component")
    )
    return relabelled.drop("joined")


def _audited_recall(
    node_stats: DataFrame, true_links: DataFrame, max_neighbours: int
) -> float:
    """Compute link recall separately for saturated and unsaturated audited nodes, and return the lower value."""
    audited = true_links.join(node_stats, "node").groupBy(
        col("true_links") >= max_neighbours
    )
    recalls = audited.agg(
        expr(
            "sum(zeroifnull(links) / true_rows * true_links) / sum(true_links) AS share"
        )
    )
    return min((row.share for row in recalls.collect()), default=1.0)
