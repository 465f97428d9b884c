from __future__ import annotations

import random
from itertools import pairwise

import pytest

from starmart.operators.components import connected_components, link_by_value
from starmart.runtime.literals import create_literal_df
from tests.support.brute_force import find_component_labels
from tests.support.spark import collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")


def shuffled_chain(length: int) -> list[tuple[int, int]]:
    return list(pairwise(random.Random(length).sample(range(length), length)))


def random_graph(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(130)]


@pytest.mark.parametrize(
    "edges",
    [[], [(1, 1)], list(pairwise(range(300))), shuffled_chain(300), random_graph(1)],
    ids=["no edges", "a loop", "a rising chain", "a shuffled chain", "a random graph"],
)
def test_connected_components_match_brute_force(spark, edges):
    expected = sorted(
        (node, component_id)
        for node, component_id in find_component_labels(edges).items()
        if node != component_id
    )
    assert (
        collect_sorted(
            connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_hot_value_produces_star_graph_instead_of_all_pairs(spark):
    df = spark.range(5000).selectExpr(
        "id", "if(id < 4000, 'placeholder', NULL) AS value"
    )
    assert link_by_value(df, "id", "value").count() == 4000
