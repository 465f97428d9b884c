from __future__ import annotations

import math

import numpy as np
import pytest

from starmart.llm.embedding_dedup import cluster_embeddings
from starmart.llm.neighbour_descent import DescentConfig
from tests.llm.samples import make_df_with_conflicting_columns
from tests.support.brute_force import find_component_labels
from tests.support.spark import collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_links_and_clusters_against_brute_force(spark):
    rng = np.random.default_rng(1)
    cluster_specs = (
        [(1, 0)] * 600
        + [(2, 0.3)] * 150
        + [(12, 0.1), (150, 0.05), (120, 0.3), (40, 0)]
    )
    points = np.vstack(
        [
            rng.normal(size=24) + spread * rng.normal(size=(size, 24))
            for size, spread in cluster_specs
        ]
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(points), dtype=bool
    )
    expected_labels = find_component_labels(
        [node, *np.flatnonzero(row)] for node, row in enumerate(adjacency)
    )

    vectors_df = make_df_with_conflicting_columns(
        spark, list(enumerate(points.tolist())), VECTORS_SCHEMA
    )
    clusters = cluster_embeddings(
        vectors_df, settings=DescentConfig(max_neighbours=16, cell_size=32)
    )
    vec_ids, n_links, component_ids, keep_flags, recall = map(
        np.array, zip(*collect_sorted(clusters))
    )
    assert (
        (n_links <= adjacency.sum(axis=1)).all()
        and (keep_flags == (vec_ids == component_ids)).all()
        and recall[0] >= 0.98
    )
    has_all_links = n_links == adjacency.sum(axis=1)
    assert has_all_links[600:900].mean() >= 0.98 and has_all_links[900:].mean() >= 0.98
    assert (
        np.mean(
            [
                expected_labels[vec_id] == component
                for vec_id, component in zip(vec_ids, component_ids)
            ]
        )
        >= 0.995
    )


def count_exact_neighbours(points: np.ndarray) -> np.ndarray:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1


def test_merges_large_clusters_connected_by_few_links(spark):
    rng = np.random.default_rng(2)

    def sample_near_angle(degrees: float, size: int) -> np.ndarray:
        direction = [
            math.cos(math.radians(degrees)),
            math.sin(math.radians(degrees)),
            *[0] * 22,
        ]
        return direction + 0.002 * rng.normal(size=(size, 24))

    # Vectors within 25.8 degrees are linked, so only the pairs at (20, 45) and (85, 110) bridge adjacent clusters.
    cluster_specs = [
        (0, 1000),
        (65, 1000),
        (130, 300),
        (20, 1),
        (45, 1),
        (85, 1),
        (110, 1),
    ]
    connected_points = np.vstack([sample_near_angle(*spec) for spec in cluster_specs])
    points = np.vstack(
        [connected_points, connected_points[-2:], sample_near_angle(250, 50)]
    )
    rows_2d = [(len(points) + i, [1.0, i / 1000]) for i in range(40)]
    clusters = cluster_embeddings(
        make_df_with_conflicting_columns(
            spark, [*enumerate(points.tolist()), *rows_2d], VECTORS_SCHEMA
        )
    )
    _, n_links, component_ids, keep_flags, recall = map(
        list, zip(*collect_sorted(clusters))
    )
    assert (
        sum(keep_flags) == 3 and component_ids == [0] * 2306 + [2306] * 50 + [2356] * 40
    )
    assert n_links == [*count_exact_neighbours(points), *[39] * 40] and recall[0] == 1


def test_large_cluster_does_not_stop_search_for_isolated_pairs(spark):
    rng = np.random.default_rng(3)
    planes = np.linalg.qr(rng.normal(size=(150, 48, 2))).Q
    pairs = np.vstack([planes @ [1, 0], planes @ [0.905, math.sqrt(1 - 0.905**2)]])
    points = np.vstack(
        [pairs, rng.normal(size=48) + 0.01 * rng.normal(size=(1500, 48))]
    )
    vectors_df = make_df_with_conflicting_columns(
        spark, list(enumerate(points.tolist())), VECTORS_SCHEMA
    )
    # Small cells and short neighbour lists make a pair as hard to find as it is in a large table.
    clusters = cluster_embeddings(
        vectors_df,
        settings=DescentConfig(neighbours=2, max_neighbours=8, tables=3, cell_size=1),
    )
    _, n_links, _, _, recall = map(np.array, zip(*collect_sorted(clusters)))
    has_all_links = n_links == count_exact_neighbours(points)
    assert has_all_links[:300].mean() >= 0.98 and has_all_links[300:].all()
    assert recall[0] == pytest.approx(has_all_links[:300].mean())


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0, 0.0]),
        (21, [-1.0, 0.0]),
        (30, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
    ]
    clusters = cluster_embeddings(
        make_df_with_conflicting_columns(
            spark, [*rows, *[(31, [1.0, 0.0])] * 2], VECTORS_SCHEMA
        )
    ).drop("audited_recall")
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21)]
    assert collect_sorted(clusters) == [
        *singletons,
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]


def test_empty_input(spark):
    assert (
        cluster_embeddings(
            make_df_with_conflicting_columns(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )
