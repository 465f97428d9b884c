"""Full loads of dimensions and facts. Tables are overwritten and keys restart at 1, so reruns are idempotent."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.model.rules import DEFAULT_CALENDAR, Calendar
from starmart.model.table import Table
from starmart.model.tables import (
    BUDGET,
    CATEGORIES,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_BUDGET,
    FACT_SALES,
    FACT_STOCK,
    FACTS,
    ORDER_ITEMS,
    ORDERS,
)
from starmart.operators.assertions import (
    Check,
    check_empty,
    check_unique,
    enforce_checks,
)
from starmart.operators.sizing import has_hot_id
from starmart.plans.control.check_log import record_checks
from starmart.plans.ingest.staging_load import replace_staging
from starmart.plans.star import dimensions, facts
from starmart.plans.star.keys import (
    with_surrogate_keys_by_range,
    with_surrogate_keys_spilled,
    with_surrogate_keys,
)
from starmart.runtime.scratch import scratch_scope, spilled
from starmart.runtime.session import copartitioned_joins
from starmart.runtime.threads import run_concurrently
from starmart.sources.exports import Exports
from starmart.sources.staging import Staging, open_staging
from starmart.sources.warehouse import Warehouse

_REQUIRED_KEYS = ("date_key", "customer_key", "product_key")
UNRESOLVED_SALE_CONDITION = " OR ".join(f"{key} IS NULL" for key in _REQUIRED_KEYS)


def replace_dimension(
    warehouse: Warehouse, staging: Staging, dimension: Table, calendar: Calendar
) -> None:
    if dimension is DIM_DATE:
        dim_df = dimensions.build_date_members(warehouse.spark, calendar)
    elif dimension is DIM_CUSTOMER:
        dim_df = with_surrogate_keys(
            dimension, dimensions.build_customer_members(staging.customers, calendar)
        )
    elif dimension is DIM_PRODUCT:
        dim_df = with_surrogate_keys(
            dimension,
            dimensions.build_product_members(staging.products, staging.categories),
        )
    else:
        dim_df = with_surrogate_keys(
            dimension, dimensions.build_channel_members(staging.orders)
        )
        enforce_checks(
            [check_unique("dim_channel_repeated_names", dim_df, ["channel_name"])]
        )
    warehouse.replace(dimension, dim_df, clustered=True)


def replace_fact_sales(
    warehouse: Warehouse, staging: Staging, expected_rows: int | None = None
) -> int:
    """Rebuild the sales fact from all of staging and the stored dimensions, and return its row count.

    The existing fact is left unchanged if a required dimension key is null or the count differs from ``expected_rows``.

    Order lines are shuffled once into id range partitions, where they are joined, keyed and written. A hot id would
    make its partition too large, so skewed data uses separate, splittable shuffles for the joins and key assignment.
    Large inputs are shuffled in compressed blocks, from which sales are validated and written without a scratch copy.
    """
    orders = staging.orders
    lines = staging.order_items
    product_ids = warehouse.read(DIM_PRODUCT).select(DIM_PRODUCT.natural_key)
    use_ranges = not has_hot_id(
        lines.select(ORDER_ITEMS.key), orders.select(ORDERS.key), product_ids
    )
    with scratch_scope(warehouse.spark):
        if use_ranges and (
            packed_join := facts.build_packed_sales_join(orders, lines, warehouse.read)
        ):
            fact_df, foreign_keys = facts.assign_sales_keys(
                packed_join
            ), packed_join.select(*_REQUIRED_KEYS)
        else:
            sales = facts.build_sales_rows(orders, lines, warehouse.read, use_ranges)
            with copartitioned_joins(warehouse.spark):
                fact_df = (
                    with_surrogate_keys_by_range(FACT_SALES, sales)
                    if use_ranges
                    else with_surrogate_keys_spilled(FACT_SALES, spilled(sales))
                )
            foreign_keys = fact_df.select(*_REQUIRED_KEYS)
        row_count, null_key_count = foreign_keys.selectExpr(
            "count(*)", f"count_if({UNRESOLVED_SALE_CONDITION})"
        ).first()
        row_count_checks = (
            []
            if expected_rows is None
            else [Check("fact_sales_rows", expected_rows, row_count)]
        )
        enforce_checks(
            [Check("fact_sales_null_keys", 0, null_key_count), *row_count_checks]
        )
        return warehouse.replace(FACT_SALES, fact_df, clustered=use_ranges)


def replace_fact_stock(warehouse: Warehouse, staging: Staging) -> None:
    with scratch_scope(warehouse.spark):
        fact_df = spilled(
            facts.build_stock_rows(staging.stock_movements, warehouse.read)
        )
        warehouse.replace(FACT_STOCK, with_surrogate_keys_spilled(FACT_STOCK, fact_df))


def replace_fact_budget(warehouse: Warehouse, staging: Staging) -> None:
    """Load every budget row. Duplicate ids and unknown channels are recorded as failed checks, not dropped."""
    warehouse.replace(
        FACT_BUDGET,
        facts.budget_rows(staging.budget, staging.categories, warehouse.read),
    )
    fact_df = warehouse.read(FACT_BUDGET)
    checks = [
        check_unique("fact_budget_repeated_ids", fact_df, ["budget_id"]),
        check_empty("fact_budget_null_channel", fact_df.filter("channel_key IS NULL")),
    ]
    record_checks(warehouse, checks)


_FACT_LOADERS = {
    FACT_SALES: replace_fact_sales,
    FACT_STOCK: replace_fact_stock,
    FACT_BUDGET: replace_fact_budget,
}


def replace_star(
    warehouse: Warehouse,
    staging: Staging,
    fact_tables: Iterable[Table] = FACTS,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Rebuild the dimensions referenced by the given facts, then rebuild those facts."""
    spark, fact_tables = warehouse.spark, list(fact_tables)
    dim_tables = [
        table
        for table in DIMENSIONS
        if any(table.key in fact.types for fact in fact_tables)
    ]
    run_concurrently(
        spark,
        (
            partial(replace_dimension, warehouse, staging, table, calendar)
            for table in dim_tables
        ),
    )
    run_concurrently(
        spark,
        (partial(_FACT_LOADERS[fact], warehouse, staging) for fact in fact_tables),
    )


def build_dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the customer dimension: one row per customer, with conformed geography and tenure."""
    return _build_dimension(spark, source, target, DIM_CUSTOMER)


def build_dim_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the product dimension, denormalized with category name and department."""
    return _build_dimension(spark, source, target, DIM_PRODUCT)


def build_dim_channel(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the channel dimension, derived from the distinct order channels."""
    return _build_dimension(spark, source, target, DIM_CHANNEL)


def build_fact_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the four dimensions and the sales fact, at order-line grain, and return the fact."""
    warehouse = Warehouse.at(spark, target)
    replace_star(warehouse, open_staging(spark, source), [FACT_SALES])
    return warehouse.contents(FACT_SALES)


def build_fact_stock(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the date and product dimensions and the stock fact, one row per movement, and return the fact."""
    warehouse = Warehouse.at(spark, target)
    replace_star(warehouse, open_staging(spark, source), [FACT_STOCK])
    return warehouse.contents(FACT_STOCK)


def build_fact_budget(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the budget export, then write and return the budget fact with category names and channel keys."""
    warehouse = Warehouse.at(spark, target)
    exports = Exports(spark, source)
    steps = [
        partial(replace_staging, warehouse, exports.first_export(BUDGET, CATEGORIES)),
        partial(
            replace_dimension,
            warehouse,
            Staging(exports.staged),
            DIM_CHANNEL,
            DEFAULT_CALENDAR,
        ),
    ]
    run_concurrently(spark, steps)
    replace_fact_budget(warehouse, Staging(warehouse.read))
    return warehouse.contents(FACT_BUDGET)


def _build_dimension(
    spark: SparkSession, source: str, target: str | None, dimension: Table
) -> DataFrame:
    warehouse = Warehouse.at(spark, target)
    replace_dimension(
        warehouse, open_staging(spark, source), dimension, DEFAULT_CALENDAR
    )
    return warehouse.contents(dimension)
