from __future__ import annotations

import re
from datetime import date

import pytest
from starmart.jobs import JOBS_BY_SUBJECT
from starmart.model.tables import STAGING_TABLES
from starmart.plans.loads.full import load_warehouse
from starmart.plans.reports import budget, kpis, payments, revenue, sales, stock
from tests.support.spark import collect_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")

REPORTS = [job.__name__ for job in JOBS_BY_SUBJECT["reports"]]


def desc_nulls_last_key(value):
    return value is None, -(value or 0)


def asc_nulls_last_key(*values):
    return [(value is None, value) for value in values]


def test_actual_vs_budget_excludes_budget_rows_without_sales(spark, loaded):
    assert collect_rows(budget.actual_vs_budget(spark, loaded.location)) == [
        (2025, 1, "January", "Lamps", "Online", 225, 400, 56.3),
        (2025, 1, "January", "Tea", "Online", 30, 0, None),
        (2025, 1, "January", None, "Store", 0, None, None),
    ]


def test_monthly_actuals_are_compared_with_total_monthly_budget(spark, loaded):
    assert collect_rows(budget.actual_vs_budget_monthly(spark, loaded.location)) == [
        (2025, 1, "January", 255, 450, 56.7)
    ]


def test_staging_revenue_includes_lines_rejected_by_warehouse(spark, loaded):
    assert collect_rows(kpis.kpi_revenue_summary(spark, loaded.location)) == [
        (288, 273, 3, 91.0)
    ]
    assert collect_sorted(revenue.revenue_bridge(spark, loaded.location)) == [
        (date(2025, 1, 1), 143, -112, 0, 255),
        (date(2025, 3, 1), 130, 130, 0, 0),
    ]


def test_revenue_order_statuses_are_configurable(spark, loaded):
    assert collect_rows(
        kpis.kpi_revenue_summary(spark, loaded.location, ["Returned"])
    ) == [(50, None, 1, None)]
    monthly_df = budget.actual_vs_budget_monthly(
        spark, loaded.location, ["Completed", "Returned"]
    )
    assert collect_rows(monthly_df, "month_num", "actual_total") == [
        (1, 255),
        (2, None),
    ]


def test_missing_amount_yields_null_difference_but_sorts_as_zero(spark, loaded):
    assert collect_rows(payments.reconcile_payments(spark, loaded.location)) == [
        (1003, "Completed", 130, None, None),
        (1001, "Completed", -112, None, None),
        (1000, "Completed", 255, 250, -5),
        (1002, "Returned", None, None, None),
    ]


@pytest.mark.parametrize(
    ("as_of", "bands"),
    [(date(2025, 2, 4), (55, 0, 0, 0)), (date(2025, 2, 5), (0, 55, 0, 0))],
)
def test_receivable_moves_to_next_ageing_band_after_30_days(
    spark, loaded, as_of, bands
):
    assert collect_rows(payments.receivables_ageing(spark, loaded.location, as_of)) == [
        (1, 1, *bands)
    ]


def test_stock_balance_carries_forward_in_month_without_movements(spark, loaded):
    balances = collect_sorted(
        stock.stock_balance_monthly(spark, loaded.location),
        "month(stock_month)",
        "qty_in",
        "closing_qty",
    )
    assert balances == [(1, 10, 10), (2, 0, 10), (3, 0, 8)]


def test_measures_roll_up_by_any_attribute(spark, loaded):
    margins = collect_sorted(
        sales.measure_rollup(spark, loaded.location, by=["region"]),
        "rolled_up",
        "region",
        "margin_amount",
    )
    assert margins == [(0, "Fès-Meknès", -6), (0, "Rabat-Salé", 103), (1, None, 97)]
