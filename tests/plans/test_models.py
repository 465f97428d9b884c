from __future__ import annotations

import math
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from starmart.crosscheck import prepend_shared_sql
from starmart.jobs import JOBS_BY_SUBJECT
from starmart.model.tables import CATEGORIES, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from starmart.plans.models.baskets import frequent_product_sets
from starmart.plans.models.categorisation import suggest_product_category
from starmart.plans.models.forecast import revenue_forecast
from starmart.plans.models.identity import customer_identity_groups
from starmart.plans.models.payment_anomalies import payment_anomaly_scores
from starmart.plans.models.return_risk import return_risk_model
from starmart.plans.models.segments import customer_segments
from tests.support.exports import EXPORTED_TABLES, write_exports
from tests.support.spark import collect_rows, collect_sorted
from tests.support.sql import assert_same_rows, connect

pytestmark = pytest.mark.usefixtures("side_by_side")


def run_reference_query(exports_dir: str, sql: str) -> list[tuple]:
    return connect(exports_dir).sql(prepend_shared_sql(sql)).fetchall()


def copy_exports_with_orders(source_dir: str, target_dir: Path, orders_sql: str) -> str:
    """Copy the exports to ``target_dir``, replacing the orders with the result of ``orders_sql``."""
    connection = connect(source_dir)
    for table in EXPORTED_TABLES:
        relation = connection.sql(
            orders_sql if table is ORDERS else f"FROM {table.source_name}"
        )
        relation.write_parquet(str(target_dir / f"{table.source_name}.parquet"))
    return str(target_dir)


@pytest.mark.parametrize("model", JOBS_BY_SUBJECT["models"])
def test_models_handle_empty_exports(spark, empty_exports, model):
    assert len(model(spark, empty_exports).collect()) == (
        18 if model is revenue_forecast else 0
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_return_risk_auc_and_calibration_on_holdout_orders(spark, data_dir, scale):
    scores_pdf = return_risk_model(spark, str(data_dir / scale)).toPandas()
    num_positives = scores_pdf.returned.sum()
    num_negatives = (~scores_pdf.returned).sum()
    auc = (
        scores_pdf.return_probability.rank()[scores_pdf.returned].mean()
        - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.68
    assert scores_pdf.return_probability.mean() == pytest.approx(
        scores_pdf.returned.mean(), abs=0.03
    )


def test_forecast_is_accurate_on_holdout_months_without_leakage(
    spark, large_exports, tmp_path
):
    forecast_df = revenue_forecast(spark, large_exports)
    rows = forecast_df.collect()
    actuals_sql = """
        SELECT channel, order_month, sum(net) FROM completed_lines
        WHERE channel IN ('Online', 'Store', 'Partner') AND order_month BETWEEN '2026-03-01' AND '2026-08-01'
        GROUP BY ALL
    """
    assert_same_rows(
        [row[:3] for row in rows], run_reference_query(large_exports, actuals_sql)
    )
    total_abs_error = sum(
        abs(row.forecast_revenue - float(row.actual_revenue)) for row in rows
    )
    assert total_abs_error <= 0.15 * float(sum(row.actual_revenue for row in rows))

    training_exports = copy_exports_with_orders(
        large_exports, tmp_path, "FROM shop_orders WHERE order_date < '2026-03-01'"
    )
    training_only_forecast_df = revenue_forecast(spark, training_exports)
    assert collect_sorted(
        training_only_forecast_df.drop("actual_revenue")
    ) == collect_sorted(forecast_df.drop("actual_revenue"))


def test_forecast_is_robust_to_single_quantity_outlier(spark, tmp_path):
    orders = [
        (n, 1, date(2024 + n // 12, n % 12 + 1, 9), "Store", "Completed", None)
        for n in range(26)
    ]
    order_lines = [
        (n, n, 1, 900_000 if n == 15 else 1, 100 + 10 * n, 0) for n in range(26)
    ]
    forecast_df = revenue_forecast(
        spark, write_exports(tmp_path, {ORDERS: orders, ORDER_ITEMS: order_lines})
    )
    store_forecast = collect_sorted(
        forecast_df.where("channel = 'Store'"), "order_month", "forecast_revenue"
    )
    assert [value for _, value in store_forecast] == pytest.approx(
        [100 + 10 * n for n in range(26, 32)], rel=0.01
    )
    assert (
        collect_rows(forecast_df.where("channel != 'Store'"), "forecast_revenue")
        == [(0,)] * 12
    )


def test_forecast_preserves_large_seasonal_peak(spark, tmp_path):
    orders = [
        (n, 1, date(2024 + n // 12, n % 12 + 1, 9), "Store", "Completed", None)
        for n in range(26)
    ]
    order_lines = [(n, n, 1, 5 if n % 12 == 6 else 1, 100, 0) for n in range(26)]
    forecast_df = revenue_forecast(
        spark, write_exports(tmp_path, {ORDERS: orders, ORDER_ITEMS: order_lines})
    )
    store_forecast = collect_sorted(
        forecast_df.where("channel = 'Store'"), "order_month", "forecast_revenue"
    )
    assert [value for _, value in store_forecast] == pytest.approx(
        [100, 100, 100, 100, 500, 100]
    )


@pytest.mark.parametrize("model", [customer_segments, return_risk_model])
def test_warns_when_fit_does_not_converge(spark, small_exports, recwarn, model):
    model(spark, small_exports, max_iterations=1)
    assert any("not converged after 1" in str(warning.message) for warning in recwarn)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dir, scale):
    customers_pdf = customer_segments(spark, str(data_dir / scale)).toPandas()
    spend = customers_pdf.net_revenue.astype(float).clip(lower=0)
    features = np.column_stack(
        [
            customers_pdf.recency_days,
            np.log(customers_pdf.orders_count),
            np.log1p(spend),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[customers_pdf.cluster == cluster].mean(axis=0)
            for cluster in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.cluster).mean() >= 0.95
    assert ((features - centroids[customers_pdf.cluster]) ** 2).sum() <= 0.33 * (
        features**2
    ).sum()


def test_segmentation_handles_fewer_customers_than_clusters(spark, tidy_exports):
    assert collect_sorted(customer_segments(spark, tidy_exports), "cluster") == [
        (0,),
        (1,),
    ]


def test_category_suggestions_match_most_held_out_labels(spark, data_dir):
    suggestions_df = suggest_product_category(spark, str(data_dir / "sf0.01"))
    labelled_rows = suggestions_df.where("known_category_id IS NOT NULL").collect()
    assert len(labelled_rows) >= 500
    assert (
        np.mean(
            [
                row.known_category_id == row.suggested_category_id
                for row in labelled_rows
            ]
        )
        >= 0.7
    )


@pytest.mark.parametrize(
    ("products", "expected"),
    [
        ([(1, "lamp", 1), (1, "lamp", 1)], [(1, 1, None), (1, 1, None)]),
        ([(1, "lamp", 1), (2, "rug", 2), (3, None, 1)], [(1, 1, 2), (2, 2, 1)]),
        (
            [(1, "red lamp", 1), (2, "Lamp", 1), (3, "LAMP 9", 1), (4, "lamp", 2)]
            + [(5, "rug", 2), (6, "RUG", 77), (7, "", None)],
            [
                (1, 1, 1),
                (2, 1, 1),
                (3, 1, 1),
                (4, 2, 1),
                (5, 2, 1),
                (6, None, 2),
                (7, None, 1),
            ],
        ),
    ],
    ids=["nothing to learn from", "only the other label", "misfiled and unfiled"],
)
def test_category_suggestions_use_only_labels_of_other_products(
    spark, tmp_path, products, expected
):
    dataset = {
        CATEGORIES: [(1, "Lamps", None), (2, "Rugs", None)],
        PRODUCTS: [(*row, 1, 1, 1) for row in products],
    }
    assert (
        collect_sorted(
            suggest_product_category(spark, write_exports(tmp_path, dataset)).drop(
                "product_name"
            )
        )
        == expected
    )


def test_injected_payment_anomalies_rank_first(spark, tmp_path):
    orders = [
        (n, 1, "2025-05-10", "Online", "Returned" if n >= 380 else "Completed", None)
        for n in range(400)
    ]
    order_lines = [(n, n, 1, 1, 20 + n, 0) for n in range(400)]
    payments = {
        n: (n, n, "2025-05-10", "Card", "Refunded" if n >= 380 else "Paid", 20 + n)
        for n in range(400)
    }
    payments[1] = (1, 1, "2025-05-10", "Card", "Paid", 210)  # Ten times the order total
    payments[2] = (2, 2, "2025-04-01", "Card", "Paid", 22)  # Paid before the order date
    payments[3] = (3, 3, "2025-05-10", "Barter", "Paid", 23)
    payments[4] = (
        4,
        4,
        "2025-05-10",
        "Card",
        "Paid",
        -24,
    )  # Negative amount without a return
    payments[399] = (
        399,
        399,
        "2025-05-10",
        "Card",
        "Paid",
        -419,
    )  # Negative amount for a returned order
    dataset = {
        ORDERS: orders,
        ORDER_ITEMS: order_lines,
        PAYMENTS: list(payments.values()),
    }
    scores_df = payment_anomaly_scores(spark, write_exports(tmp_path, dataset))
    ranked_rows = collect_sorted(scores_df, "anomaly_rank", "payment_id", "verdict")
    assert dict(row[1:] for row in ranked_rows[:5]) == {
        1: "unusual",
        2: "error",
        3: "unusual",
        4: "error",
        399: "refund",
    }
    assert Counter(verdict for *_, verdict in ranked_rows[5:]) == {
        "usual": 376,
        "refund": 19,
    }


def test_underpayments_overpayments_and_duplicates_rank_above_exact_payments(
    spark, tmp_path
):
    orders = [(n, 1, "2025-05-10", "Online", "Completed", None) for n in range(400)]
    payments = [
        (n, n % 400, "2025-05-10", "Card", "Paid", {1: 72, 2: 140}.get(n, 100))
        for n in range(401)
    ]
    dataset = {
        ORDERS: orders,
        ORDER_ITEMS: [(n, n, 1, 1, 100, 0) for n in range(400)],
        PAYMENTS: payments,
    }
    scores_df = payment_anomaly_scores(spark, write_exports(tmp_path, dataset))
    ranked_rows = collect_sorted(scores_df, "anomaly_rank", "payment_id", "verdict")
    assert dict(row[1:] for row in ranked_rows[:4]) == dict.fromkeys(
        (0, 1, 2, 400), "unusual"
    )
    assert {verdict for *_, verdict in ranked_rows[4:]} == {"usual"}
