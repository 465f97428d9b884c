from __future__ import annotations

import json

import pytest

from starmart.model.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, QUARANTINE
from starmart.plans.ingest.feed_load import csv_technical_rejects, load_customers_csv
from starmart.plans.quality import checks
from starmart.plans.quality.anomalies import quality_report
from starmart.plans.quality.dictionary import Constraints, check_dictionary
from starmart.plans.quality.ledger import reconcile_load_counts
from starmart.plans.quality.quarantine import (
    ACCEPTED_TABLES,
    quarantine_customers,
    quarantine_order_lines,
)
from starmart.plans.quality.resends import profile_resent_rows
from starmart.sources.warehouse import Warehouse
from tests.support.spark import collect_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_checks_detect_duplicate_keys_orphans_and_suspect_values(spark, loaded):
    assert collect_rows(checks.check_duplicate_keys(spark, loaded.location)) == [
        ("customers.customer_id duplicate", 2, 2)
    ]
    assert collect_sorted(checks.check_orphans(spark, loaded.location)) == [
        ("order_items without product", 7, 999),
        ("orders without customer", 1003, 9),
        ("payments without order", 53, 7777),
        ("stock movements without product", 92, 999),
    ]
    assert collect_sorted(checks.check_suspect_values(spark, loaded.location)) == [
        ("order_items with non-positive quantity", 4, 1001, 100, -1),
        ("payments with negative amount", 52, 1002, None, -50),
    ]


def test_data_dictionary_has_38_default_rules_and_accepts_custom_rules(spark, loaded):
    results_df = check_dictionary(spark, loaded.location)
    assert results_df.count() == 38
    assert collect_sorted(results_df.filter("failed_rows > 0")) == [
        ("order_items", "quantity", "range", 7, 1),
        ("products", "category_id", "reference", 3, 1),
        ("shop_customers", "customer_id", "unique", 4, 2),
        ("shop_customers", "customer_name", "required", 4, 1),
    ]
    custom_rules = {
        ORDERS: Constraints(allowed={"channel": ["Store"]}, parents=[CUSTOMERS])
    }
    failures = collect_sorted(
        check_dictionary(spark, loaded.location, custom_rules), "rule", "failed_rows"
    )
    assert failures == [("allowed", 3), ("reference", 1), ("unique", 0)]


def test_rerun_replaces_only_its_own_rows_in_shared_quarantine(
    spark, tidy_exports, tmp_path
):
    warehouse = Warehouse.at(spark, tmp_path)
    for job in (quarantine_customers, quarantine_order_lines, quarantine_customers):
        job(spark, tidy_exports, warehouse.location)
    assert collect_sorted(
        warehouse.read(QUARANTINE), "table_name", "record_key", "layer", "reason_code"
    ) == [
        ("customers", 2, "warehouse", "DUP_CUSTOMER_ID"),
        ("customers", 3, "warehouse", "MISSING_NAME"),
        ("customers", None, "staging", "MISSING_KEY"),
        ("order_items", 4, "warehouse", "INVALID_QUANTITY"),
        ("order_items", 6, "warehouse", "ORPHAN_CUSTOMER"),
        ("order_items", 7, "warehouse", "ORPHAN_PRODUCT"),
    ]
    duplicate_row = warehouse.read(QUARANTINE).filter("record_key = 2").first()
    assert json.loads(duplicate_row.payload)["customer_name"] == "Bo Fenn Jr"
    assert collect_sorted(
        warehouse.read(ACCEPTED_TABLES[CUSTOMERS]), "customer_name"
    ) == [("Ada Quill",), ("Bo Fenn",)]
    assert collect_sorted(
        warehouse.read(ACCEPTED_TABLES[ORDER_ITEMS]), "order_item_id"
    ) == [(1,), (2,), (3,), (5,)]


def test_load_counts_reconcile_without_join_fanout(spark, tidy_exports):
    assert collect_sorted(reconcile_load_counts(spark, tidy_exports)) == [
        ("dim_customer", 5, 1, 2, 2, 0, True),
        ("fact_sales", 7, 0, 3, 4, 0, True),
        ("fact_stock", 3, 0, 1, 2, 0, True),
    ]


def test_rejected_csv_lines_are_reported_and_written_to_reject_files(
    spark, tidy_exports, tmp_path
):
    assert collect_sorted(csv_technical_rejects(spark, tidy_exports)) == [
        (
            5,
            "customers",
            "UNREADABLE_VALUE",
            "signup_date",
            "5,Bad Date,,,,2025-02-30,",
        ),
        (9, "products", "MALFORMED_LINE", None, ""),
    ]
    warehouse = Warehouse.at(spark, tmp_path)
    assert collect_sorted(
        load_customers_csv(spark, tidy_exports, warehouse.location), "line_id"
    ) == [(2,), (3,), (4,)]
    rejects_df = spark.read.csv(
        warehouse.rejects_path("full", "feed_customers"), header=True
    )
    assert collect_rows(rejects_df, "line_id", "reason_code") == [
        ("5", "UNREADABLE_VALUE")
    ]


def test_resent_row_profile_lists_changed_columns(spark, tidy_exports):
    assert collect_sorted(profile_resent_rows(spark, tidy_exports)) == [
        ("order_items", 1, ["quantity"], 1),
        ("order_items", 2, ["quantity"], 1),
        ("orders", 1, ["order_date", "order_status"], 1),
    ]
