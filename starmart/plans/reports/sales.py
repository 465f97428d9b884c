"""Aggregate the additive measures of the sales fact at different grains."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc_nulls_last, grouping_id

from starmart.functions.dates import month_start, calendar_months_between
from starmart.functions.money import total
from starmart.model.rules import REVENUE_STATUSES
from starmart.plans.star.facts import SALES_MEASURES
from starmart.plans.star.views import open_star


def sales_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Return the sales line count and net amount per order status, highest net amount first."""
    return (
        open_star(spark, location)
        .sales("order_status", "net_amount")
        .groupBy("order_status")
        .agg(count("*").alias("line_count"), total("net_amount").alias("net_amount"))
        .orderBy(desc_nulls_last("net_amount"), "order_status")
    )


def measures_by_order(spark: SparkSession, location: str) -> DataFrame:
    """Sum gross, discount, net, cost and margin amounts per order, regardless of status."""
    sales = open_star(spark, location).sales("order_id", *SALES_MEASURES)
    agg_exprs = (total(name).alias(name) for name in SALES_MEASURES)
    return sales.groupBy("order_id").agg(count("*").alias("line_count"), *agg_exprs)


def measure_rollup(
    spark: SparkSession,
    location: str,
    by: Sequence[str] = ("year", "department", "channel_name", "segment"),
    statuses: Collection[str] = REVENUE_STATUSES,
) -> DataFrame:
    """Aggregate the five sales measures by the given dimension attributes, including all subtotals.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from actual nulls: one bit is set per rolled-up
    attribute, with the first attribute as the most significant bit. Sales are pre-aggregated at the finest grain
    so the cube does not replicate individual fact rows.
    """
    sales = open_star(spark, location).sales(*by, *SALES_MEASURES, statuses=statuses)
    pre_aggregated = sales.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in SALES_MEASURES)
    )
    agg_exprs = (total(name).alias(name) for name in SALES_MEASURES)
    subtotals = pre_aggregated.cube(*by).agg(
        grouping_id().cast("int").alias("rolled_up"), *agg_exprs
    )
    return subtotals.select("rolled_up", *by, *SALES_MEASURES)


def customer_cohorts(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Return the active customer share and net revenue per monthly signup cohort, by months since signup."""
    star = open_star(spark, location)
    cohort = month_start("signup_date").alias("cohort_month")
    cohort_sizes = star.customers().groupBy(cohort).agg(count("*").alias("cohort_size"))
    return (
        star.sales(
            "customer_id_src",
            "signup_date",
            "date_actual",
            "net_amount",
            statuses=statuses,
        )
        .groupBy(
            cohort,
            calendar_months_between("signup_date", "date_actual").alias("months_since"),
        )
        .agg(
            count_distinct("customer_id_src").alias("active_customers"),
            total("net_amount").alias("net_revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS active_share",
            "net_revenue",
        )
    )
