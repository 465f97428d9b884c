"""Data dictionary constraints and validation of the staging tables against them."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, expr, lit, struct

from starmart.model import rules
from starmart.model.table import Table
from starmart.model.tables import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    STOCK_MOVEMENTS,
)
from starmart.operators.combine import union_all
from starmart.operators.joins import flag_matches
from starmart.sources.staging import Staging, open_staging


@dataclass(frozen=True)
class Constraints:
    """A table's constraints in addition to key uniqueness. Only ``required`` treats nulls as violations."""

    required: Collection[str] = ()
    allowed: Mapping[str, Collection] = field(default_factory=dict)
    ranges: Mapping[str, str] = field(default_factory=dict)
    parents: Collection[Table] = ()


DATA_DICTIONARY = {
    CUSTOMERS: Constraints(
        required=["customer_name"], allowed={"segment": rules.SEGMENTS}
    ),
    CATEGORIES: Constraints(required=["category_name"]),
    PRODUCTS: Constraints(
        required=["product_name", "category_id", "unit_price"],
        allowed={"active_flag": (0, 1)},
        ranges={
            "unit_price": "unit_price > 0 OR active_flag != 1",
            "cost_price": "cost_price > 0",
        },
        parents=[CATEGORIES],
    ),
    ORDERS: Constraints(
        required=["customer_id", "order_date"],
        allowed={"channel": rules.CHANNELS, "order_status": rules.ORDER_STATUSES},
    ),
    ORDER_ITEMS: Constraints(
        required=["order_id", "product_id", "quantity", "unit_price"],
        ranges={"quantity": "quantity > 0", "discount_amount": "discount_amount >= 0"},
    ),
    PAYMENTS: Constraints(
        required=["order_id", "payment_date", "amount"],
        allowed={
            "payment_method": rules.PAYMENT_METHODS,
            "payment_status": rules.PAYMENT_STATUSES,
        },
    ),
    STOCK_MOVEMENTS: Constraints(
        required=["product_id", "movement_date", "movement_type", "quantity"],
        allowed={"movement_type": rules.MOVEMENT_TYPES},
        ranges={"quantity": "quantity > 0"},
    ),
}


def check_dictionary(
    spark: SparkSession,
    location: str,
    dictionary: Mapping[Table, Constraints] = DATA_DICTIONARY,
) -> DataFrame:
    """Return checked and failed row counts for each table, column and rule in the data dictionary.

    Each table is scanned twice regardless of its rule count: once for key uniqueness and once for all other rules.
    """
    staging = open_staging(spark, location)
    results = [_check_unique_id(staging, table) for table in dictionary]
    results += [
        _check_rows(staging, table, constraints)
        for table, constraints in dictionary.items()
        if constraints != Constraints()
    ]
    return union_all(results)


def _check_unique_id(staging: Staging, table: Table) -> DataFrame:
    key_counts = staging.read(table).groupBy(table.key).agg(count("*").alias("copies"))
    return key_counts.selectExpr(
        f"'{table.source_name}' AS table_name",
        f"'{table.key}' AS column_name",
        "'unique' AS rule",
        "zeroifnull(sum(copies)) AS checked_rows",
        "zeroifnull(sum(copies) FILTER (WHERE copies > 1)) AS failed_rows",
    )


def _check_rows(staging: Staging, table: Table, constraints: Constraints) -> DataFrame:
    df = staging.read(table)
    checks: list[tuple[str, str, Column]] = [
        *(
            (column, "required", col(column).isNull())
            for column in constraints.required
        ),
        *(
            (column, "allowed", ~col(column).isin(*values))
            for column, values in constraints.allowed.items()
        ),
        *(
            (column, "range", ~expr(condition))
            for column, condition in constraints.ranges.items()
        ),
    ]
    for parent in constraints.parents:
        df = flag_matches(df, staging.read(parent), parent.key, f"in_{parent.name}")
        checks.append(
            (
                parent.key,
                "reference",
                expr(f"{parent.key} IS NOT NULL AND NOT in_{parent.name}"),
            )
        )
    result_structs = [
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            count_if(is_violation).alias("failed_rows"),
        )
        for column, rule, is_violation in checks
    ]
    summary = df.agg(
        count("*").alias("checked_rows"), array(*result_structs).alias("outcomes")
    )
    return summary.selectExpr(
        f"'{table.source_name}' AS table_name", "checked_rows", "inline(outcomes)"
    )
