from __future__ import annotations

import random

import pytest

from starmart.operators.itemsets import find_frequent_itemsets
from starmart.runtime.literals import create_literal_df
from tests.support.brute_force import count_frequent_sets

pytestmark = pytest.mark.usefixtures("side_by_side")


def mine_itemsets(spark, baskets, min_baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets = find_frequent_itemsets(
        create_literal_df(spark, rows, "basket int, item bigint"), min_baskets
    ).collect()
    return sorted((tuple(items), count) for items, count in itemsets)


@pytest.mark.parametrize(("seed", "min_baskets"), [(1, 3), (2, 8), (3, 100)])
def test_itemsets_of_all_sizes_match_brute_force(spark, seed, min_baskets):
    rng = random.Random(seed)
    baskets = [{0, *rng.sample(range(-3, 9), rng.randrange(7))} for _ in range(60)]
    assert mine_itemsets(spark, baskets, min_baskets) == sorted(
        count_frequent_sets(baskets, min_baskets).items()
    )


def test_handles_basket_with_1000_frequent_items(spark):
    baskets = [
        set(range(1000)),
        *({item} for item in range(1000) for _ in range(2)),
        {5, 6, 7},
        {5, 6, 7},
    ]
    assert mine_itemsets(spark, baskets, 3) == [
        ((5, 6), 3),
        ((5, 6, 7), 3),
        ((5, 7), 3),
        ((6, 7), 3),
    ]
