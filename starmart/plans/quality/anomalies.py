"""Report the severity and distribution of data quality anomalies in the transaction tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, desc, expr, lit

from starmart.functions.mapping import Condition, as_column, holds, map_values
from starmart.functions.text import trim_lower_ascii, normalize_name
from starmart.model import rules
from starmart.model.table import Table
from starmart.model.tables import LOADED_AT, ORDER_ITEMS, ORDERS, PAYMENTS
from starmart.operators.assertions import find_duplicate_keys
from starmart.operators.combine import union_all
from starmart.operators.joins import flag_matches
from starmart.sources.staging import Staging, open_staging
from starmart.sources.warehouse import Warehouse

# High-severity anomalies make a KPI unreliable, medium ones bias totals, and low ones only affect label consistency.
SEVERITIES = {
    "duplicate_key": "high",
    "orphan": "high",
    "negative_amount": "medium",
    "missing_date": "medium",
    "casing": "low",
}

QUALITY_REPORT = Table(
    "control",
    "quality_report",
    {
        "table_name": "string",
        "anomaly": "string",
        "severity": "string",
        "issue_count": "bigint",
        "issue_rate": "double",
        "example_id": "bigint",
    },
    (LOADED_AT,),
)


def quality_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the anomaly report for orders, lines and payments, most severe first, with example ids."""
    warehouse = Warehouse.at(spark, target)
    severity_order = [
        array_position(lit(["high", "medium", "low"]), col("severity")),
        desc("issue_count"),
    ]
    # The report has only one row per table and anomaly, so it fits in a single sorted file.
    report = (
        summarise_anomalies(open_staging(spark, source))
        .repartition(1)
        .sortWithinPartitions(*severity_order)
    )
    warehouse.replace(QUALITY_REPORT, report)
    return warehouse.contents(QUALITY_REPORT)


def summarise_anomalies(staging: Staging) -> DataFrame:
    """Return one row for each anomaly type found in each transaction table."""
    orders = flag_matches(
        staging.orders, staging.customers, "customer_id", "has_customer"
    )
    lines = flag_matches(staging.order_items, staging.orders, "order_id", "has_order")
    lines = flag_matches(lines, staging.products, "product_id", "has_product")
    payments = flag_matches(staging.payments, staging.orders, "order_id", "has_order")
    order_checks = {
        "orphan": "NOT has_customer",
        "missing_date": "order_date IS NULL",
        "casing": _has_case_mismatch("channel", rules.CHANNELS),
    }
    line_checks = {
        "orphan": "NOT (has_order AND has_product)",
        "negative_amount": "unit_price < 0 OR discount_amount < 0",
    }
    payment_checks = {
        "orphan": "NOT has_order",
        "negative_amount": "amount < 0",
        "missing_date": "payment_date IS NULL",
        "casing": _has_case_mismatch("payment_method", rules.PAYMENT_METHODS),
    }
    anomaly_counts = [
        *(
            _count_duplicate_keys(staging.read(table), table)
            for table in (ORDERS, ORDER_ITEMS, PAYMENTS)
        ),
        _count_anomalies(orders, ORDERS, order_checks),
        _count_anomalies(lines, ORDER_ITEMS, line_checks),
        _count_anomalies(payments, PAYMENTS, payment_checks),
    ]
    return (
        union_all(anomaly_counts)
        .filter("issue_count > 0")
        .withColumns(
            {
                "severity": map_values("anomaly", SEVERITIES),
                "issue_rate": expr("issue_count / all_rows"),
            }
        )
        .select(*QUALITY_REPORT.columns)
    )


def anomaly_rate(spark: SparkSession, location: str) -> DataFrame:
    """Compute the share of anomalous orders overall, per channel and per city.

    An order row is anomalous if its id is duplicated, its customer, date or status is missing or unknown, or one of
    its lines has a suspect numeric value or an unknown product.
    """
    staging = open_staging(spark, location)
    lines = flag_matches(
        staging.order_items, staging.products, "product_id", "has_product"
    )
    flagged_order_ids = union_all(
        df.select("order_id")
        for df in (
            lines.filter(f"NOT has_product OR {rules.SUSPECT_LINE}"),
            find_duplicate_keys(staging.orders, ["order_id"]),
        )
    )
    orders = flag_matches(staging.orders, flagged_order_ids, "order_id", "tainted")
    orders = flag_matches(orders, staging.customers, "customer_id", "has_customer")
    has_valid_status = holds(col("order_status").isin(*rules.ORDER_STATUSES))
    is_anomalous = (
        expr("tainted OR NOT has_customer OR order_date IS NULL") | ~has_valid_status
    )

    channel_city_counts = orders.groupBy(
        "channel", normalize_name("city").alias("city")
    ).agg(count("*").alias("checked"), count_if(is_anomalous).alias("problems"))
    scope_counts = channel_city_counts.groupingSets(
        [[], ["channel"], ["city"]], "channel", "city"
    ).agg(
        expr(
            "CASE 0 WHEN grouping(channel) THEN 'channel' WHEN grouping(city) THEN 'city' ELSE 'all' END AS scope"
        ),
        F.sum("checked").alias("checked_orders"),
        F.sum("problems").alias("problem_orders"),
    )
    return scope_counts.selectExpr(
        "scope",
        "coalesce(channel, city) AS group_value",
        "checked_orders",
        "problem_orders",
        "problem_orders / checked_orders AS anomaly_rate",
    )


def _has_case_mismatch(column: str, allowed_values: Collection[str]) -> Column:
    return ~col(column).isin(*allowed_values) & trim_lower_ascii(column).isin(
        *(value.lower() for value in allowed_values)
    )


def _count_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    key_counts = df.groupBy(table.key).agg(count("*").alias("copies"))
    return _count_anomalies(
        key_counts, table, {"duplicate_key": "copies > 1"}, weight="copies"
    )


def _count_anomalies(
    df: DataFrame, table: Table, checks: Mapping[str, Condition], weight: str = "1L"
) -> DataFrame:
    """Count several anomaly types in a single pass, using the smallest affected id as the example for each."""
    flagged_df = df.withColumns(
        {name: as_column(condition) for name, condition in checks.items()}
    )
    anomaly_structs = ", ".join(
        f"struct('{name}' AS anomaly, sum({weight}) FILTER (WHERE {name}) AS issue_count, "
        f"min({table.key}) FILTER (WHERE {name}) AS example_id)"
        for name in checks
    )
    summary = flagged_df.selectExpr(
        f"sum({weight}) AS all_rows", f"array({anomaly_structs}) AS findings"
    )
    return summary.selectExpr(
        f"'{table.source_name}' AS table_name", "all_rows", "inline(findings)"
    )
