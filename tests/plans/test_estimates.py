from __future__ import annotations

import random
from collections import Counter

import pytest
from starmart.model.tables import ORDER_ITEMS, ORDERS, STAGING_TABLES
from starmart.plans.estimates.best_sellers import approx_best_sellers
from starmart.plans.estimates.distinct_counts import (
    approx_column_profile,
    approx_distinct_customers,
)
from starmart.plans.estimates.order_values import approx_order_value_quantiles
from tests.support.exports import write_parquet
from tests.support.sql import connect

pytestmark = pytest.mark.usefixtures("side_by_side")


def close_to(expected: int):
    return pytest.approx(expected, rel=0.05, abs=2)


def assert_best_sellers(estimates, line_counts: Counter) -> None:
    estimates_by_product = {row.product_id: row for row in estimates}
    total_lines = line_counts.total()
    assert {
        product_id
        for product_id, count in line_counts.items()
        if count >= 0.005 * total_lines
    } <= set(estimates_by_product)
    for product_id, row in estimates_by_product.items():
        assert line_counts[product_id] >= 0.004 * total_lines
        assert abs(row.lines_estimate - line_counts[product_id]) <= 0.001 * total_lines
        assert row.total_lines == total_lines


@pytest.mark.parametrize("arrange", [list.sort, list.reverse, random.Random(0).shuffle])
def test_best_sellers_at_frequency_thresholds_in_any_input_order(
    spark, tmp_path, arrange
):
    product_ids = [1] * 500 + [2] * 399 + list(range(1000, 100_101))
    arrange(product_ids)
    for part in range(4):
        order_items = [
            (1, 1, product_id, 1, None, None)
            for product_id in product_ids[part * 25_000 : (part + 1) * 25_000]
        ]
        write_parquet(
            tmp_path / "order_items.parquet" / f"part-{part}.parquet",
            ORDER_ITEMS,
            order_items,
        )
    assert_best_sellers(
        approx_best_sellers(spark, str(tmp_path)).collect(), Counter(product_ids)
    )
