"""Test that reports on large inputs avoid task skew, even when one product accounts for half of the order lines."""

from __future__ import annotations

import pytest

from starmart.jobs import JOBS
from starmart.operators import sizing
from starmart.plans.star import line_joins
from starmart.plans.star.views import open_star
from tests.support.busy_shop import LARGE_DATASET
from tests.support.exports import write_exports
from tests.support.spark import largest_task_share, collect_sorted, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def busy_exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("busy"), LARGE_DATASET)


def lower_size_thresholds(monkeypatch):
    monkeypatch.setattr(line_joins, "LINES_PER_TASK", 400)
    monkeypatch.setattr(sizing, "HOT_ROWS", 100)


def test_hot_product_key_does_not_cause_task_skew(spark, busy_exports, monkeypatch):
    expected = collect_sorted(JOBS["measures_by_order"](spark, busy_exports))
    lower_size_thresholds(monkeypatch)
    assert largest_task_share(open_star(spark, busy_exports).sales("order_id")) < 0.2
    assert collect_sorted(JOBS["measures_by_order"](spark, busy_exports)) == expected


def test_sales_by_category_scales_partitions_with_line_count(
    spark, busy_exports, monkeypatch
):
    expected = collect_sorted(JOBS["kpi_sales_by_category"](spark, busy_exports))
    lower_size_thresholds(monkeypatch)
    report_df = JOBS["kpi_sales_by_category"](spark, busy_exports)
    assert collect_sorted(report_df) == expected
    assert any(
        "_piece" in line and ", 16), REPARTITION_BY_NUM" in line
        for line in get_physical_plan(report_df).splitlines()
    )
