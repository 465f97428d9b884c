from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from starmart.errors import CheckFailed, HeaderMismatch, LoadError
from starmart.model import tables
from starmart.model.rules import Calendar
from starmart.model.tables import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_BUDGET,
    FACT_SALES,
    FACT_STOCK,
)
from starmart.plans.control.catalog import register_layers, trial_prefix
from starmart.plans.control.watermarks import read_watermarks
from starmart.plans.ingest.staging_load import load_inferred_csv, load_staging
from starmart.plans.loads.budget_reload import reload_budget
from starmart.plans.loads.full import full_load
from starmart.plans.star.build import build_fact_budget
from starmart.sources.warehouse import Warehouse
from tests.support.exports import write_csv_exports, write_exports
from tests.support.spark import list_data_files, collect_rows, collect_sorted, snapshot
from tests.support.tidy_shop import CLEAN_SHOP_DATA

pytestmark = pytest.mark.usefixtures("side_by_side")

STAR_TABLES = (*tables.DIMENSIONS, *tables.FACTS)
INITIAL_WATERMARKS = {
    "orders": date(2025, 3, 18),
    "payments": date(2025, 3, 25),
    "stock_movements": date(2025, 3, 11),
}


def test_customers_are_deduplicated_and_conformed(loaded):
    columns = (
        "customer_key",
        "customer_name",
        "email",
        "city",
        "region",
        "country",
        "country_name",
        "tenure_days",
    )
    assert collect_sorted(loaded.read(DIM_CUSTOMER), *columns) == [
        (
            1,
            "Ada Quill",
            "ada@shop.example",
            "Rabat",
            "Rabat-Salé",
            "ma",
            "Morocco",
            1084,
        ),
        (
            2,
            "Bo Fenn",
            "unknown@unknown.com",
            "Fes",
            "Fès-Meknès",
            "FR",
            "Unknown",
            1062,
        ),
    ]


def test_loads_product_and_channel_dimensions(loaded):
    products = collect_sorted(
        loaded.read(DIM_PRODUCT), "product_key", "product_id_src", "category_name"
    )
    assert products == [(1, 100, "Lamps"), (2, 200, "Tea"), (3, 300, None)]
    assert collect_sorted(loaded.contents(DIM_CHANNEL)) == [
        (1, "Online", "Digital"),
        (2, "Store", "Physical"),
    ]


def test_fact_sales_has_expected_keys_and_measures(loaded):
    assert collect_sorted(loaded.contents(FACT_SALES)) == [
        (1, 1, 20250105, 1, 1, 1, 1000, 2, 120, 70, 15, 240, 225, 140, 85, "Completed"),
        (2, 2, 20250105, 1, 2, 1, 1000, 3, 10, 4, 0, 30, 30, 12, 18, "Completed"),
        (3, 3, 20250120, 2, 3, 2, 1001, 1, 0, 6, 0, 0, 0, 6, -6, "Completed"),
        (4, 5, 20250210, 1, 2, 1, 1002, 5, 10, 4, None, 50, None, 20, None, "Returned"),
    ]
    assert loaded.partitions(FACT_SALES) == [202501, 202502]
    assert loaded.read(FACT_SALES).filter("loaded_at IS NULL").isEmpty()


def test_loads_stock_and_budget_facts(loaded):
    assert collect_sorted(loaded.contents(FACT_STOCK)) == [
        (1, 90, 20250101, 1, 10, 0, "North"),
        (2, 91, 20250311, 1, 0, 2, "North"),
    ]
    budget_rows = collect_sorted(
        loaded.read(FACT_BUDGET), "budget_id", "category_name", "channel_key"
    )
    assert budget_rows == [(1, "Lamps", 1), (2, "Tea", 1), (3, "Tea", 2)]


def test_watermarks_reflect_staging_including_invalid_rows(loaded):
    assert read_watermarks(loaded).dates == INITIAL_WATERMARKS


def test_rows_with_missing_id_are_written_to_reject_file(loaded):
    def read_reject_lines(table_name: str) -> list[bytes]:
        (part_file,) = Path(loaded.rejects_path("full", table_name)).glob("*.csv")
        return part_file.read_bytes().split(b"\n")

    assert read_reject_lines("customers")[1:] == [
        b",No Id,,,,,,,customer_id,MISSING_KEY",
        b"",
    ]
    assert read_reject_lines("categories") == [
        b"category_id,category_name,department,line_text,column_name,reason_code",
        b"",
    ]


def test_loads_only_facts_within_calendar_range(spark, tidy_csv, tmp_path):
    summary_df = full_load(
        spark,
        tidy_csv,
        str(tmp_path),
        calendar=Calendar(date(2025, 1, 5), date(2025, 1, 19)),
    )
    assert collect_rows(summary_df, "fact_sales_rows", "fact_stock_rows") == [(2, 0)]


def test_header_mismatch_aborts_load_before_any_write(
    spark, loaded, warehouse, tmp_path
):
    source = write_csv_exports(tmp_path / "source", {})
    Path(source, "payments.csv").write_text(
        "payment_id,order_id,payment_date,payment_method,payment_status\n"
    )
    with pytest.raises(HeaderMismatch, match="amount"):
        full_load(spark, source, warehouse.location)
    assert snapshot(warehouse, tables.STAGING_TABLES) == snapshot(
        loaded, tables.STAGING_TABLES
    )


def test_header_mismatch_in_later_part_file_leaves_staging_unchanged(
    spark, loaded, warehouse, tmp_path
):
    source = write_csv_exports(
        tmp_path / "source", {}, list(set(tables.STAGING_TABLES) - {tables.ORDERS})
    )
    Path(source, "orders.csv").mkdir()
    for part, columns in enumerate([tables.ORDERS.columns, tables.ORDERS.columns[:-1]]):
        Path(source, "orders.csv", f"part-{part}.csv").write_text(",".join(columns))
    with pytest.raises(HeaderMismatch, match="part-1"):
        load_staging(spark, source, warehouse.location)
    assert snapshot(warehouse, [tables.ORDERS]) == snapshot(loaded, [tables.ORDERS])


def test_budget_reload_leaves_other_tables_unchanged(spark, warehouse, tmp_path):
    other_tables = [
        table
        for table in (*tables.STAGING_TABLES, *STAR_TABLES)
        if table not in (tables.BUDGET, FACT_BUDGET)
    ]
    files_before = [list_data_files(warehouse, table) for table in other_tables]
    (tmp_path / "bad.csv").write_text("budget_id,year\n")
    with pytest.raises(HeaderMismatch):
        reload_budget(spark, f"{tmp_path}/bad.csv", warehouse.location)
    with pytest.raises(LoadError, match="categories and warehouse.dim_channel"):
        reload_budget(spark, f"{tmp_path}/bad.csv", f"{tmp_path}/nowhere")

    budget_rows = [
        (1, 2025, 1, 10, "Online", 500, 2),
        (2, 2025, 13, 10, "Phone", 7, 1),
        (None, 2025, 2, 10, "Store", 1, 1),
    ]
    source = write_csv_exports(
        tmp_path / "source", {tables.BUDGET: budget_rows}, [tables.BUDGET]
    )
    revision_df = reload_budget(spark, f"{source}/budget.csv", warehouse.location)
    assert collect_sorted(revision_df) == [
        (2025, 1, 1, "Online", 1, 500, 400, 255),
        (2025, 13, None, None, 1, 7, None, None),
    ]
    assert [list_data_files(warehouse, table) for table in other_tables] == files_before


def test_dropping_temporary_schemas_preserves_table_data(spark, warehouse):
    with trial_prefix(spark) as prefix:
        register_layers(warehouse, prefix)
    assert (
        not spark.catalog.databaseExists(f"{prefix}warehouse")
        and warehouse.read(FACT_SALES).count() == 4
    )


def test_strict_keys_failure_leaves_star_schema_unchanged(
    spark, loaded, warehouse, tmp_path
):
    duplicate_product_data = {
        **CLEAN_SHOP_DATA,
        tables.PRODUCTS: [*CLEAN_SHOP_DATA[tables.PRODUCTS], (200, "tea", 20, 9, 5, 1)],
    }
    with pytest.raises(
        CheckFailed,
        match=r"dim_product\(product_id_src\).*fact_sales\(order_item_id_src\)",
    ):
        full_load(
            spark,
            write_csv_exports(tmp_path / "source", duplicate_product_data),
            warehouse.location,
            strict_keys=True,
        )
    assert snapshot(warehouse, STAR_TABLES) == snapshot(loaded, STAR_TABLES)


def test_invalid_budget_rows_are_loaded_and_failed_checks_logged(spark, tmp_path):
    budget_rows = [
        (1, 2025, 1, 10, "Online", 5, 1),
        (1, 2025, 13, 77, "Phone", None, None),
    ]
    source = write_exports(
        tmp_path / "source", {**CLEAN_SHOP_DATA, tables.BUDGET: budget_rows}
    )
    warehouse = Warehouse.at(spark, tmp_path / "warehouse")
    assert build_fact_budget(spark, source, warehouse.location).count() == 2
    assert collect_sorted(warehouse.contents(tables.CHECK_LOG)) == [
        ("fact_budget_null_channel", 0, 1, False),
        ("fact_budget_repeated_ids", 0, 1, False),
    ]


def test_staging_reports_control_totals(spark, tidy_csv, tmp_path):
    totals = {
        table_name: metrics
        for table_name, *metrics in collect_rows(
            load_staging(spark, tidy_csv, str(tmp_path))
        )
    }
    assert totals["categories"] == [2, 2, 0, 0, len("LampsHomeTeaFood")]
    assert totals["order_items"] == [7, 7, 0, 1, 0]
    assert totals["shop_customers"][:4] == [5, 4, 1, 3]


def test_schema_inference_stages_same_rows_as_explicit_schema(
    spark, loaded, tidy_csv, tmp_path
):
    staged_df = load_inferred_csv(
        spark, f"{tidy_csv}/customers.csv", str(tmp_path), tables.CUSTOMERS
    )
    assert collect_sorted(staged_df) == collect_sorted(
        loaded.contents(tables.CUSTOMERS)
    )


def test_registered_layers_are_queryable_with_sql(spark, warehouse):
    for _ in range(2):
        register_layers(warehouse, prefix="shop_")
    margins_df = spark.sql(
        "SELECT region, sum(margin_amount) FROM shop_warehouse.fact_sales "
        "JOIN shop_warehouse.dim_customer USING (customer_key) GROUP BY region"
    )
    assert collect_sorted(margins_df) == [("Fès-Meknès", -6), ("Rabat-Salé", 103)]
    assert (
        dict(
            collect_rows(
                spark.table("shop_control.load_watermark"), "table_name", "last_load_dt"
            )
        )
        == INITIAL_WATERMARKS
    )
