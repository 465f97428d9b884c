"""Test report edge cases using synthetic data and hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from starmart.jobs import JOBS
from starmart.model.tables import (
    BUDGET,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STOCK_MOVEMENTS,
)
from starmart.runtime.session import configured
from starmart.sources.exports import FEED_LINES
from tests.support.exports import write_exports, write_parquet
from tests.support.spark import collect_rows, get_physical_plan
from tests.support.sql import assert_same_rows
from tests.support.tidy_shop import CLEAN_SHOP_DATA

pytestmark = pytest.mark.usefixtures("side_by_side")

ONE_ORDER = [(1, 1, "2025-01-05", "Online", "Completed", "Fes")]

# Maps each job name to (table overrides for CLEAN_SHOP_DATA, expected rows).
EXAMPLES = {
    "anomaly_rate": (
        {
            ORDERS: [
                *ONE_ORDER,
                *[(2, 1, "2025-01-05", None, "Completed", " fes ")] * 2,
                (3, 1, "2025-01-05", "Online", "Shipped", None),
            ],
            ORDER_ITEMS: [
                (1, 1, 100, None, None, None),
                (2, 3, None, -1, 5, 0),
                (None, 1, 100, -1, 5, 0),
            ],
        },
        [
            ("all", None, 4, 3, 0.75),
            ("channel", "Online", 2, 1, 0.5),
            ("channel", None, 2, 2, 1.0),
            ("city", "FES", 3, 2, 2 / 3),
            ("city", None, 1, 1, 1.0),
        ],
    ),
    "budget_variance": (
        {
            BUDGET: [
                (1, 2025, 1, 10, "Online", 400, 2),
                (2, 2025, 1, 10, "Online", 300, 5),
                (3, 2025, 3, 10, "Online", 25, None),
                (4, 2025, 13, 10, "Online", 9, 9),
            ]
        },
        [
            (2025, 1, 10, "Online", 225, 2, 400, 5, -175, -175),
            (2025, 3, 10, "Online", 0, 0, 25, 0, -25, -200),
            (2025, 1, 20, "Online", 30, 3, 0, 0, 30, 30),
            (2025, 1, 99, "Store", 0, 1, 0, 0, 0, 0),
        ],
    ),
    "customer_cohorts": (
        {
            CUSTOMERS: [
                (customer_id, name, None, None, None, signup_date, None)
                for customer_id, name, signup_date in [
                    (1, "A", "2025-03-31"),
                    (1, None, "2020-01-01"),
                    (2, "B", None),
                    (5, "C", "2025-03-01"),
                ]
            ]
        },
        [(date(2025, 3, 1), -2, 2, 1, 0.5, 255)],
    ),
    "kpi_return_rate": (
        {
            ORDERS: [
                *ONE_ORDER,
                (1, 1, None, None, "Returned", None),
                (2, 1, None, None, None, None),
            ],
            ORDER_ITEMS: [
                (1, 1, 100, 1, 1, 0),
                (1, 1, 100, 1, 1, 0),
                (2, 2, 100, 1, 1, 0),
                (3, 2, 999, 1, 1, 0),
            ],
        },
        [
            ("all", None, 2, 1, 0.5),
            ("product", 100, 2, 1, 0.5),
            ("product", 999, 1, 0, 0.0),
            ("category", 10, 2, 1, 0.5),
            ("category", None, 1, 0, 0.0),
        ],
    ),
    "product_revenue_classes": (
        {
            ORDERS: ONE_ORDER,
            ORDER_ITEMS: [
                (n, 1, n, 1, price, 0) for n, price in enumerate([5, 80, 10, 5, -3, 0])
            ],
        },
        [
            (1, 80, 1, 0.8, "A"),
            (2, 10, 2, 0.9, "B"),
            (0, 5, 3, 0.95, "B"),
            (3, 5, 4, 1.0, "C"),
        ],
    ),
    "discount_effect_model": (
        {
            ORDERS: ONE_ORDER,
            ORDER_ITEMS: [
                (1, 1, product_id, quantity, 10, discount)
                for product_id, order_lines in {
                    100: [(1, 0), (3, 15), (1, 11)],
                    200: [(2, 0), (2, 20)],
                    300: [(4, 0)],
                }.items()
                for quantity, discount in order_lines
            ],
        },
        [(10, 2, 4.0, 1.0, 1.0), (20, 2, 0.0, 2.0, None), (99, 1, None, None, None)],
    ),
    "csv_header_check": (
        {
            FEED_LINES: [
                (1, "products", 1, 1, 1, ",".join(reversed(PRODUCTS.columns))),
                (
                    2,
                    "products",
                    1,
                    2,
                    1,
                    ",".join(["x", " product_id", *PRODUCTS.attributes, "x"]),
                ),
                (3, "products", 1, 2, 2, ""),
            ]
        },
        [
            (1, "products", False, [], [], 0),
            (2, "products", False, ["product_id"], ["x", " product_id", "x"], 1),
        ],
    ),
    "csv_infer_schema": (
        {
            FEED_LINES: [
                (line_number, "products", 1, 1, line_number, text)
                for line_number, text in enumerate(
                    [
                        "a,b,c,d,e",
                        '"-1",1,2024-02-29,2025-02-29,',
                        ',9223372036854775808,,,""',
                        "x,x",
                        '"x,x,x,x,x',
                    ],
                    1,
                )
            ]
        },
        [
            (1, 1, "a", "integer", 1, 1),
            (1, 2, "b", "decimal", 2, 0),
            (1, 3, "c", "date", 1, 1),
            (1, 4, "d", "string", 1, 1),
            (1, 5, "e", "string", 0, 2),
        ],
    ),
    "check_price_outliers": (
        {
            ORDER_ITEMS: [
                (n, 1, 200, 1, price, 0)
                for n, price in enumerate([50, "49.99", 2, "2.01", 0])
            ]
        },
        [(0, 1, 200, 50, 10, 5.0), (2, 1, 200, 2, 10, 0.2)],
    ),
    "suggest_city_mappings": (
        {
            CUSTOMERS: [
                (1, "A", None, city, None, None, None)
                for city in (" rabbat", "Rabbat", "Oslo", "fez", None)
            ]
        },
        [("RABBAT", 2, "Rabat", 1), ("OSLO", 1, None, None)],
    ),
    "quarantine_stock_movements": (
        {
            STOCK_MOVEMENTS: [
                (1, 999, None, "IN", 1, None),
                (2, 100, "2024-01-01", "in", 0, None),
                (3, 100, "2026-12-31", "OUT", None, None),
                (4, 100, "2026-12-31", "OUT", 1, None),
            ]
        },
        [
            ("INVALID_DATE", 1, 999, None, "IN", 1, None),
            ("INVALID_TYPE", 2, 100, date(2024, 1, 1), "in", 0, None),
            ("INVALID_QUANTITY", 3, 100, date(2026, 12, 31), "OUT", None, None),
        ],
    ),
    "approx_order_value_quantiles": (
        {
            ORDERS: ONE_ORDER,
            ORDER_ITEMS: [(1, 1, 100, 2_000_000_001, "99999999.99", 0)],
        },
        [("Online", 1, *[Decimal("200000000079999999.99")] * 3)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    table_overrides, expected = EXAMPLES[name]
    assert_same_rows(
        collect_rows(
            JOBS[name](
                spark, write_exports(tmp_path, CLEAN_SHOP_DATA | table_overrides)
            )
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_order_key_triggers_skew_join_in_untuned_session(spark, tmp_path):
    dataset = CLEAN_SHOP_DATA | {
        ORDERS: [(key * 7919, *ONE_ORDER[0][1:]) for key in range(20_000)]
    }
    for table in dataset.keys() - {ORDER_ITEMS}:
        write_parquet(tmp_path / f"{table.source_name}.parquet", table, dataset[table])
    for part in range(4):
        order_lines = [
            (key, key * 7919 * (key % 2), 100, key + 1, key, 0)
            for key in range(part * 5000, (part + 1) * 5000)
        ]
        write_parquet(
            tmp_path / "order_items.parquet" / f"part-{part}.parquet",
            ORDER_ITEMS,
            order_lines * 4,
        )
    session_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "10k",
    }
    with configured(spark, session_conf):
        for name in ("measures_by_order", "kpi_sales_by_category", "kpi_return_rate"):
            report_df = JOBS[name](spark, str(tmp_path))
            assert report_df.collect() and "skew=true" in get_physical_plan(
                report_df
            ), name
