"""Compare monthly revenue definitions and reconcile staging revenue with the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, zeroifnull

from starmart.functions.dates import month_start
from starmart.functions.mapping import holds
from starmart.functions.money import line_net_amount, sum_or_zero
from starmart.model.rules import FULFILLED_STATUSES, REVENUE_STATUSES, SELLABLE_LINE
from starmart.operators.combine import drill_across
from starmart.operators.joins import flag_matches, aggregate_by_key
from starmart.plans.loads.merge import with_current_versions
from starmart.plans.reports.order_amounts import (
    aggregate_order_amounts,
    filter_orders_by_status,
)
from starmart.plans.star.views import open_star
from starmart.sources.staging import open_staging
from starmart.sources.warehouse import Warehouse


def revenue_definitions(spark: SparkSession, location: str) -> DataFrame:
    """Compare revenue definitions per order month: completed, completed or shipped, returned, paid and refunded."""
    staging = open_staging(spark, location)
    order_totals = aggregate_order_amounts(
        staging,
        paid=expr("CASE payment_status WHEN 'Paid' THEN amount END"),
        refunded=expr("CASE payment_status WHEN 'Refunded' THEN abs(amount) END"),
    )

    def sum_net_for_statuses(*statuses: str) -> Column:
        return sum_or_zero(when(col("order_status").isin(*statuses), col("line_net")))

    return (
        staging.orders.join(order_totals, "order_id", "left")
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            sum_net_for_statuses(*REVENUE_STATUSES).alias("completed_net"),
            sum_net_for_statuses(*FULFILLED_STATUSES).alias("completed_or_shipped_net"),
            sum_net_for_statuses("Returned").alias("returned_net"),
            sum_or_zero("paid").alias("paid_amount"),
            sum_or_zero("refunded").alias("refunded_amount"),
        )
    )


def revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile monthly completed revenue between staging and the warehouse.

    A staged line produces no fact rows if it is excluded, and several if its product is duplicated.
    ``staging_net - excluded_net + multiplied_net`` should therefore equal ``warehouse_net``, which is summed directly
    from the sales fact. If batches were merged, the current versions of orders and lines replace the staged ones.
    """
    star = open_star(spark, location)
    staging = with_current_versions(Warehouse.at(spark, location), star.staging)
    customers = star.customers().withColumnRenamed("customer_id_src", "customer_id")
    orders = flag_matches(
        filter_orders_by_status(staging, REVENUE_STATUSES),
        customers,
        "customer_id",
        "has_customer",
    )
    is_valid = holds(
        star.calendar.covers("order_date")
        & expr("has_customer AND channel IS NOT NULL")
    )
    orders = orders.groupBy(
        "order_id",
        month_start("order_date").alias("order_month"),
        is_valid.alias("admitted"),
    ).agg(count("*").alias("copies"))
    products = star.products().withColumnRenamed("product_id_src", "product_id")
    fact_row_count = when(
        expr(f"admitted AND {SELLABLE_LINE}"), zeroifnull("members")
    ).otherwise(0)
    staged_revenue = (
        staging.order_items.join(orders, "order_id")
        .join(
            aggregate_by_key(products, "product_id", count("*").alias("members")),
            "product_id",
            "left",
        )
        .groupBy("order_month", "copies", fact_row_count.alias("sales"))
        .agg((F.sum(line_net_amount()) * col("copies")).alias("net"))
    )
    sales = star.sales("date_actual", "net_amount", statuses=REVENUE_STATUSES)
    return drill_across(
        [
            staged_revenue,
            sales.select(month_start("date_actual").alias("order_month"), "net_amount"),
        ],
        ["order_month"],
        sum_or_zero("net").alias("staging_net"),
        sum_or_zero("CASE WHEN sales = 0 THEN net END").alias("excluded_net"),
        sum_or_zero("CASE WHEN sales > 1 THEN net * (sales - 1) END").alias(
            "multiplied_net"
        ),
        sum_or_zero("net_amount").alias("warehouse_net"),
    )
