"""Test that a sales fact rebuild shuffles each line once and yields the same rows and keys under any partitioning."""

from __future__ import annotations

from functools import partial

import pytest

from starmart.model.rules import DEFAULT_CALENDAR
from starmart.model.tables import FACT_SALES, ORDERS
from starmart.operators import sizing
from starmart.plans.star import facts
from starmart.plans.star.build import replace_fact_sales, replace_star
from starmart.plans.star.keys import with_surrogate_keys
from starmart.runtime.session import copartitioned_joins
from starmart.sources.staging import open_staging
from starmart.sources.warehouse import Warehouse
from tests.support.busy_shop import LARGE_DATASET, LINE_COUNT
from tests.support.exports import write_exports
from tests.support.spark import collect_sorted, count_shuffled_rows, collect_job_metrics


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    return open_staging(
        spark, write_exports(tmp_path_factory.mktemp("busy"), LARGE_DATASET)
    )


@pytest.fixture(scope="module")
def star(spark, staging, tmp_path_factory):
    warehouse = Warehouse.at(spark, tmp_path_factory.mktemp("star"))
    replace_star(warehouse, staging, [FACT_SALES])
    return warehouse


@pytest.mark.usefixtures("as_if_large")
def test_order_lines_are_shuffled_once(spark, staging, star):
    with copartitioned_joins(spark):
        sales_df = facts.build_sales_rows(
            staging.orders, staging.order_items, star.read, ranged=True
        )
        assert len(sales_df.collect()) > 0.9 * LINE_COUNT
    assert (
        LINE_COUNT
        < count_shuffled_rows(sales_df) - DEFAULT_CALENDAR.days
        < 1.4 * LINE_COUNT
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("module", "bound", "value"),
    [
        (facts, "LINES_PER_RANGE", 2000),
        (facts, "LINES_PER_RANGE", 1000),
        (sizing, "_SAMPLED_OF_HOT", 2),
    ],
    ids=["few products", "many products", "hot ids"],
)
def test_sales_rows_and_surrogate_keys_match_baseline_joins(
    staging, star, monkeypatch, module, bound, value
):
    monkeypatch.setattr(sizing, "HOT_ROWS", 2)
    monkeypatch.setattr(module, bound, value)
    baseline_df = with_surrogate_keys(
        FACT_SALES,
        facts.build_sales_rows(staging.orders, staging.order_items, star.read),
    )
    expected = collect_sorted(FACT_SALES.conform(baseline_df), *FACT_SALES.columns)
    assert replace_fact_sales(star, staging) == len(expected)
    assert collect_sorted(star.contents(FACT_SALES)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_large_rebuild_reduces_shuffle_bytes_without_intermediate_writes(
    spark, staging, star, monkeypatch
):
    rebuild = partial(replace_fact_sales, star, staging)
    small_plan_metrics = collect_job_metrics(spark, rebuild)
    monkeypatch.setattr(facts, "LINES_PER_RANGE", LINE_COUNT - 1)
    large_plan_metrics = collect_job_metrics(spark, rebuild)
    assert large_plan_metrics["written_rows"] == star.read(FACT_SALES).count()
    assert (
        large_plan_metrics["shuffled_bytes"] < small_plan_metrics["shuffled_bytes"] / 2
    )


def test_in_memory_join_is_skipped_when_duplicate_orders_cause_fanout(
    spark, staging, star, monkeypatch
):
    monkeypatch.setattr(facts, "LINES_PER_RANGE", 2000)
    duplicated_orders_df = staging.orders.crossJoin(spark.range(5)).drop("id")
    expected_count = (
        5
        * facts.build_sales_rows(staging.orders, staging.order_items, star.read).count()
    )
    assert (
        facts.build_packed_sales_join(
            duplicated_orders_df, staging.order_items, star.read
        )
        is None
    )
    assert (
        replace_fact_sales(
            star, staging.with_rows(ORDERS, duplicated_orders_df), expected_count
        )
        == expected_count
    )
