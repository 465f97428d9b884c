"""Table definitions for the staging, warehouse and control layers."""

from __future__ import annotations

from dataclasses import replace

from starmart.model.table import DerivedColumn, Table

PRICE_TYPE = "decimal(10,2)"
LINE_AMOUNT_TYPE = "decimal(20,2)"

FULL_LOAD_BATCH = 0

LOADED_AT = DerivedColumn("loaded_at", "timestamp", "current_timestamp()")
BATCH_NO = DerivedColumn("batch_no", "int", str(FULL_LOAD_BATCH))
MONTH_KEY = DerivedColumn("month_key", "int", "date_key DIV 100")


def _make_batch_partitioned_table(
    name: str, column_types: dict[str, str], export_name: str | None = None
) -> Table:
    """Define a staging table partitioned by batch. Late-arriving rows recovered from batch n go in partition -n."""
    return Table("staging", name, column_types, (BATCH_NO,), "batch_no", export_name)


def _make_dimension_table(name: str, column_types: dict[str, str]) -> Table:
    """Define a dimension partitioned by key range, so that a refresh rewrites only the affected partitions."""
    derived_columns = (
        replace(BATCH_NO, name="first_batch_no"),
        replace(BATCH_NO, name="last_batch_no"),
        LOADED_AT,
        DerivedColumn("key_block", "int", f"{next(iter(column_types))} DIV 10000000"),
    )
    return Table("warehouse", name, column_types, derived_columns, "key_block")


CUSTOMERS = Table(
    "staging",
    "customers",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "email": "string",
        "city": "string",
        "country": "string",
        "signup_date": "date",
        "segment": "string",
    },
    export_name="shop_customers",
)
CATEGORIES = Table(
    "staging",
    "categories",
    {"category_id": "bigint", "category_name": "string", "department": "string"},
)
PRODUCTS = Table(
    "staging",
    "products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category_id": "bigint",
        "unit_price": PRICE_TYPE,
        "cost_price": PRICE_TYPE,
        "active_flag": "int",
    },
)
ORDERS = _make_batch_partitioned_table(
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "channel": "string",
        "order_status": "string",
        "city": "string",
    },
    export_name="shop_orders",
)
ORDER_ITEMS = _make_batch_partitioned_table(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": PRICE_TYPE,
        "discount_amount": PRICE_TYPE,
    },
)
PAYMENTS = _make_batch_partitioned_table(
    "payments",
    {
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_date": "date",
        "payment_method": "string",
        "payment_status": "string",
        "amount": PRICE_TYPE,
    },
)
STOCK_MOVEMENTS = Table(
    "staging",
    "stock_movements",
    {
        "movement_id": "bigint",
        "product_id": "bigint",
        "movement_date": "date",
        "movement_type": "string",
        "quantity": "int",
        "warehouse": "string",
    },
)
BUDGET = Table(
    "staging",
    "budget",
    {
        "budget_id": "bigint",
        "year": "int",
        "month": "int",
        "category_id": "bigint",
        "channel": "string",
        "budget_amount": PRICE_TYPE,
        "budget_qty": "int",
    },
    export_name="sales_budget",
)

OPERATIONAL_TABLES = (
    CUSTOMERS,
    CATEGORIES,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    STOCK_MOVEMENTS,
)
STAGING_TABLES = (*OPERATIONAL_TABLES, BUDGET)
BATCH_PARTITIONED_TABLES = (ORDERS, ORDER_ITEMS, PAYMENTS)

# The date column used for each table's watermark.
BUSINESS_DATE_COLUMNS = {
    ORDERS: "order_date",
    PAYMENTS: "payment_date",
    STOCK_MOVEMENTS: "movement_date",
}

# Full version history of orders and order lines, for warehouses that merge corrections into the sales fact table.
VERSION_TABLES = {
    ORDERS: replace(ORDERS, name="order_versions"),
    ORDER_ITEMS: replace(ORDER_ITEMS, name="order_item_versions"),
}

DIM_DATE = Table(
    "warehouse",
    "dim_date",
    {
        "date_key": "int",
        "date_actual": "date",
        "year": "int",
        "quarter": "int",
        "month_num": "int",
        "month_name": "string",
        "day_num": "int",
        "day_name": "string",
        "day_of_week": "int",
        "is_weekend": "boolean",
        "season": "string",
    },
)
DIM_CUSTOMER = _make_dimension_table(
    "dim_customer",
    {
        "customer_key": "bigint",
        "customer_id_src": "bigint",
        "customer_name": "string",
        "email": "string",
        "city": "string",
        "region": "string",
        "country": "string",
        "country_name": "string",
        "signup_date": "date",
        "tenure_days": "int",
        "segment": "string",
    },
)
DIM_PRODUCT = _make_dimension_table(
    "dim_product",
    {
        "product_key": "bigint",
        "product_id_src": "bigint",
        "product_name": "string",
        "category_id": "bigint",
        "category_name": "string",
        "department": "string",
        "unit_price": PRICE_TYPE,
        "cost_price": PRICE_TYPE,
        "active_flag": "int",
    },
)
DIM_CHANNEL = _make_dimension_table(
    "dim_channel",
    {"channel_key": "bigint", "channel_name": "string", "channel_type": "string"},
)
FACT_SALES = Table(
    "warehouse",
    "fact_sales",
    {
        "sales_key": "bigint",
        "order_item_id_src": "bigint",
        "date_key": "int",
        "customer_key": "bigint",
        "product_key": "bigint",
        "channel_key": "bigint",
        "order_id": "bigint",
        "quantity": "int",
        "sale_unit_price": PRICE_TYPE,
        "cost_unit_price": PRICE_TYPE,
        "discount_amount": PRICE_TYPE,
        "gross_amount": LINE_AMOUNT_TYPE,
        "net_amount": LINE_AMOUNT_TYPE,
        "cost_amount": LINE_AMOUNT_TYPE,
        "margin_amount": LINE_AMOUNT_TYPE,
        "order_status": "string",
    },
    (BATCH_NO, LOADED_AT, MONTH_KEY),
    "month_key",
    formulas={
        "gross_amount": "quantity * sale_unit_price",
        "net_amount": "quantity * sale_unit_price - discount_amount",
        "cost_amount": "quantity * cost_unit_price",
        "margin_amount": "quantity * (sale_unit_price - cost_unit_price) - discount_amount",
    },
)
FACT_STOCK = Table(
    "warehouse",
    "fact_stock",
    {
        "stock_key": "bigint",
        "movement_id_src": "bigint",
        "date_key": "int",
        "product_key": "bigint",
        "qty_in": "int",
        "qty_out": "int",
        "warehouse": "string",
    },
    (LOADED_AT, MONTH_KEY),
    "month_key",
)
FACT_BUDGET = Table(
    "warehouse",
    "fact_budget",
    {
        "budget_id": "bigint",
        "year": "int",
        "month_num": "int",
        "category_id": "bigint",
        "category_name": "string",
        "channel_key": "bigint",
        "budget_amount": PRICE_TYPE,
        "budget_qty": "int",
    },
    (LOADED_AT,),
)

DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_CHANNEL)
FACTS = (FACT_SALES, FACT_STOCK, FACT_BUDGET)

WATERMARK_HISTORY = Table(
    "control",
    "watermark_history",
    {"table_name": "string", "last_load_dt": "date", "revision": "bigint"},
    (replace(LOADED_AT, name="updated_at"),),
)
LOAD_LOG = Table(
    "control",
    "load_log",
    {
        "log_id": "bigint",
        "table_name": "string",
        "load_type": "string",
        "batch_no": "int",
        "rows_loaded": "bigint",
        "load_start": "timestamp",
        "load_end": "timestamp",
        "status": "string",
    },
)
CHECK_LOG = Table(
    "control",
    "check_log",
    {
        "check_name": "string",
        "expected": "bigint",
        "actual": "bigint",
        "passed": "boolean",
    },
    (replace(LOADED_AT, name="checked_at"),),
)
QUARANTINE = Table(
    "control",
    "quarantine",
    {
        "record_key": "bigint",
        "layer": "string",
        "reason_code": "string",
        "payload": "string",
        "table_name": "string",
    },
    (BATCH_NO, LOADED_AT),
    "table_name",
)

CONTROL_TABLES = (WATERMARK_HISTORY, LOAD_LOG, CHECK_LOG, QUARANTINE)
ALL_TABLES = (*STAGING_TABLES, *DIMENSIONS, *FACTS, *CONTROL_TABLES)
