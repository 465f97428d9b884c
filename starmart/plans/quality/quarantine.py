"""Validate source rows and quarantine rejects with their first matching reason code, so none are silently dropped."""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    inline,
    struct,
    to_json,
    when,
    zeroifnull,
)

from starmart.functions.mapping import case_when, holds
from starmart.model import rules
from starmart.model.rules import DEFAULT_CALENDAR, Calendar
from starmart.model.table import Table
from starmart.model.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    QUARANTINE,
    STOCK_MOVEMENTS,
)
from starmart.operators.dedup import mark_first
from starmart.operators.joins import (
    flag_candidates,
    flag_matches,
    find_missing_keys,
    aggregate_by_key,
)
from starmart.operators.routing import split_by_reason, with_reason_code
from starmart.plans.star.dimensions import CUSTOMER_DEDUP_ORDER, filter_named_customers
from starmart.runtime.scratch import checkpointed, spilled
from starmart.runtime.threads import run_concurrently
from starmart.sources.exports import Exports
from starmart.sources.screening import MISSING_KEY, cast_to_schema
from starmart.sources.staging import Staging
from starmart.sources.warehouse import Warehouse

ACCEPTED_TABLES = {
    table: Table("staging", f"accepted_{table.name}", table.types)
    for table in (CUSTOMERS, ORDERS, ORDER_ITEMS, STOCK_MOVEMENTS)
}


def validate_customers(customers: DataFrame) -> DataFrame:
    """Add a ``reason_code`` to exported customer rows excluded from the dimension; null for accepted rows."""
    typed = cast_to_schema(customers, CUSTOMERS).withColumn(
        "_nameless", col("customer_name").isNull()
    )
    flagged = mark_first(
        typed, ["customer_id"], ["_nameless", *CUSTOMER_DEDUP_ORDER], "_survivor"
    )
    reject_rules = {
        MISSING_KEY: "customer_id IS NULL",
        "MISSING_NAME": "_nameless",
        "DUP_CUSTOMER_ID": "NOT _survivor",
    }
    return with_reason_code(flagged, reject_rules).select(
        *customers.columns, "reason_code"
    )


def validate_orders(
    orders: DataFrame,
    staging: Staging,
    calendar: Calendar = DEFAULT_CALENDAR,
    channels: DataFrame | None = None,
) -> DataFrame:
    """Add a ``reason_code`` to exported orders ineligible for the sales fact; null for accepted rows.

    ``channels`` lists the allowed ``channel`` values. If omitted, any non-null value is allowed.
    """
    flagged, checks = _prepare_order_checks(orders, staging, calendar, channels)
    reject_rules = {MISSING_KEY: "order_id IS NULL"} | {
        reason: ~holds(check) for reason, check in checks.items()
    }
    return with_reason_code(flagged, reject_rules).select(
        *orders.columns, "reason_code"
    )


def validate_order_lines(
    lines: DataFrame,
    staging: Staging,
    calendar: Calendar = DEFAULT_CALENDAR,
    channels: DataFrame | None = None,
) -> DataFrame:
    """Add a ``reason_code`` to exported order lines excluded from the sales fact; null for accepted rows.

    Orders are first aggregated to the maximum number of consecutive checks passed per ID, so duplicate orders
    cause no join fan-out.
    """
    orders, checks = _prepare_order_checks(staging.orders, staging, calendar, channels)
    num_passed = case_when(
        ((index, ~holds(check)) for index, check in enumerate(checks.values())),
        default=len(checks),
    )
    joined = lines.join(
        aggregate_by_key(orders, "order_id", F.max(num_passed).alias("tests_passed")),
        "order_id",
        "left",
    )
    reject_rules = {
        MISSING_KEY: "order_item_id IS NULL",
        "ORPHAN_ORDER": "tests_passed IS NULL",
        "INVALID_DATE": "tests_passed = 0",
        "ORPHAN_CUSTOMER": "tests_passed = 1",
        "ORPHAN_PRODUCT": "NOT has_product",
        "MISSING_CHANNEL": "tests_passed = 2",
        "INVALID_STATUS": "tests_passed = 3",
        "INVALID_QUANTITY": ~holds("quantity > 0"),
        "INVALID_PRICE": ~holds("unit_price >= 0"),
    }
    joined = flag_matches(joined, staging.products, "product_id", "has_product")
    return with_reason_code(joined, reject_rules).select(*lines.columns, "reason_code")


def validate_movements(
    movements: DataFrame, staging: Staging, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Add a ``reason_code`` to exported stock movements excluded from the stock fact; null for accepted rows."""
    reject_rules = {
        MISSING_KEY: "movement_id IS NULL",
        "INVALID_DATE": ~holds(calendar.covers("movement_date")),
        "ORPHAN_PRODUCT": "NOT has_product",
        "INVALID_TYPE": ~holds(col("movement_type").isin(*rules.MOVEMENT_TYPES)),
        "INVALID_QUANTITY": ~holds("quantity > 0"),
    }
    flagged = flag_matches(movements, staging.products, "product_id", "has_product")
    return with_reason_code(flagged, reject_rules).select(
        *movements.columns, "reason_code"
    )


def find_reject_candidates(
    staging: Staging, calendar: Calendar, channels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the orders and lines that may be invalid. All other rows are guaranteed valid and need no reason code.

    Only distinct keys are shuffled. The results are written to scratch storage and last until the
    ``scratch_scope`` exits.
    """
    orders = staging.orders
    lines = staging.order_items
    missing_customers = find_missing_keys(
        orders, filter_named_customers(staging.customers), "customer_id"
    )
    orders = flag_candidates(
        flag_matches(orders, channels, "channel", "has_channel"),
        missing_customers,
        "customer_id",
        "_odd",
    )
    orders = orders.withColumn(
        "has_customer", expr("customer_id IS NOT NULL AND NOT _odd")
    )
    is_valid = reduce(
        and_, _build_order_checks(calendar).values(), col("order_id").isNotNull()
    )
    orders = spilled(orders.filter(~holds(is_valid)).select(*staging.orders.columns))

    candidate_order_ids = find_missing_keys(lines, staging.orders, "order_id").union(
        orders.select("order_id")
    )
    missing_products = find_missing_keys(lines, staging.products, "product_id")
    flagged = flag_candidates(lines, candidate_order_ids, "order_id", "_odd_order")
    flagged = flag_candidates(flagged, missing_products, "product_id", "_odd_product")
    keys_not_null = " AND ".join(
        f"{key} IS NOT NULL" for key in ("order_item_id", "order_id", "product_id")
    )
    is_valid = f"{keys_not_null} AND NOT _odd_order AND NOT _odd_product AND {rules.SELLABLE_LINE}"
    return orders, spilled(flagged.filter(~holds(is_valid)).select(*lines.columns))


def build_quarantine_entries(
    rejected: DataFrame, table: Table, layer: Column
) -> DataFrame:
    """Convert rejected rows to the ``control.quarantine`` schema, serializing each row as a JSON payload."""
    payload_columns = [
        name for name in rejected.columns if name in table.types or name == "line_text"
    ]
    return rejected.select(
        col(table.key).try_cast("bigint").alias("record_key"),
        layer.alias("layer"),
        to_json(struct(*payload_columns)).alias("payload"),
        *(name for name in ("reason_code", "batch_no") if name in rejected.columns),
    )


def write_accepted_and_rejected(
    warehouse: Warehouse, table: Table, validated: DataFrame
) -> DataFrame:
    """Write a table's accepted and rejected rows, and return the rejects read back from the quarantine table.

    All tables share ``control.quarantine``, which stores each row as a JSON payload. Only this table's partition
    is overwritten.
    """
    accepted, rejected = split_by_reason(checkpointed(validated))
    layer = when(col("reason_code") == MISSING_KEY, "staging").otherwise("warehouse")
    entries = build_quarantine_entries(rejected, table, layer)
    writes = [
        partial(warehouse.replace, ACCEPTED_TABLES[table], accepted),
        partial(warehouse.write_partition, QUARANTINE, table.name, entries),
    ]
    run_concurrently(warehouse.spark, writes)
    quarantined = warehouse.read(QUARANTINE).filter(col("table_name") == table.name)
    return quarantined.select(
        "layer", "reason_code", inline(array(from_json("payload", table.ddl)))
    )


def quarantine_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return exported customer rows excluded from the dimension, with reason codes."""
    validated = validate_customers(Exports(spark, source).read(CUSTOMERS))
    return write_accepted_and_rejected(
        Warehouse.at(spark, target), CUSTOMERS, validated
    )


def quarantine_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return exported orders ineligible for the sales fact, with reason codes and line counts."""
    exports = Exports(spark, source)
    validated = validate_orders(exports.read(ORDERS), Staging(exports.staged))
    rejected = write_accepted_and_rejected(
        Warehouse.at(spark, target), ORDERS, validated
    )
    lines_per_order = aggregate_by_key(
        exports.staged(ORDER_ITEMS), "order_id", count("*").alias("lines")
    )
    line_count = zeroifnull("lines").alias("line_count")
    return rejected.join(lines_per_order, "order_id", "left").select(
        "reason_code", *ORDERS.columns, line_count
    )


def quarantine_order_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return exported order lines excluded from the sales fact, with reason codes."""
    exports = Exports(spark, source)
    validated = validate_order_lines(exports.read(ORDER_ITEMS), Staging(exports.staged))
    return write_accepted_and_rejected(
        Warehouse.at(spark, target), ORDER_ITEMS, validated
    ).drop("layer")


def quarantine_stock_movements(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return exported stock movements excluded from the stock fact, with reason codes."""
    exports = Exports(spark, source)
    validated = validate_movements(
        exports.read(STOCK_MOVEMENTS), Staging(exports.staged)
    )
    return write_accepted_and_rejected(
        Warehouse.at(spark, target), STOCK_MOVEMENTS, validated
    ).drop("layer")


def _prepare_order_checks(
    orders: DataFrame, staging: Staging, calendar: Calendar, channels: DataFrame | None
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the orders with validation flags added, and the checks they must pass, keyed by reason code."""
    orders = flag_matches(
        orders, filter_named_customers(staging.customers), "customer_id", "has_customer"
    )
    if channels is None:
        orders = orders.withColumn("has_channel", col("channel").isNotNull())
    else:
        orders = flag_matches(orders, channels, "channel", "has_channel")
    return orders, _build_order_checks(calendar)


def _build_order_checks(calendar: Calendar) -> dict[str, Column]:
    return {
        "INVALID_DATE": calendar.covers("order_date"),
        "ORPHAN_CUSTOMER": col("has_customer"),
        "MISSING_CHANNEL": col("has_channel"),
        "INVALID_STATUS": col("order_status").isin(*rules.ORDER_STATUSES),
    }
