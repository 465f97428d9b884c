"""Actual vs. budget reports for completed sales.

Sales and budget are each aggregated to the report's grain before joining. A row-level join would fan out and
count a budget once per sale.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, row_number, zeroifnull

from starmart.functions.dates import month_name
from starmart.functions.money import (
    cast_to_total_type,
    percentage,
    ratio,
    total,
    sum_or_zero,
)
from starmart.model.rules import REVENUE_STATUSES
from starmart.model.tables import PRICE_TYPE
from starmart.operators.combine import drill_across
from starmart.plans.star.views import open_star
from starmart.sources.staging import Staging

_MONTH_COLUMNS = ["year", "month_num"]


def actual_vs_budget(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Return revenue, budget and achievement for each month, category name and channel with sales.

    Uses the maximum matching budget rather than the sum, so duplicate budget rows are not double-counted.
    """
    star = open_star(spark, location)
    grain = [*_MONTH_COLUMNS, "category_id", "channel_name"]
    actuals = (
        star.sales(*grain, "category_name", "net_amount", statuses=statuses)
        .groupBy(*grain, "category_name")
        .agg(F.sum("net_amount").alias("net_amount"))
    )
    budgets = (
        star.budget(*grain, "budget_amount")
        .groupBy(*grain)
        .agg(F.max("budget_amount").alias("budget_amount"))
    )
    return (
        actuals.join(budgets, grain, "left")
        .groupBy(
            *_MONTH_COLUMNS,
            month_name("month_num").alias("month_name"),
            "category_name",
            "channel_name",
        )
        .agg(
            total("net_amount").alias("actual_revenue"),
            F.max("budget_amount").alias("budget_revenue"),
        )
        .withColumn("achievement_pct", percentage("actual_revenue", "budget_revenue"))
        .orderBy(*_MONTH_COLUMNS, asc_nulls_last("category_name"), "channel_name")
    )


def actual_vs_budget_monthly(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Compare each month's sales with its total budget, including categories and channels with no sales."""
    star = open_star(spark, location)
    sales = star.sales(*_MONTH_COLUMNS, "net_amount", statuses=statuses)
    return (
        sales.groupBy(*_MONTH_COLUMNS)
        .agg(
            month_name("month_num").alias("month_name"),
            total("net_amount").alias("actual_total"),
        )
        .join(aggregate_budget(star.staging, *_MONTH_COLUMNS), _MONTH_COLUMNS, "left")
        .withColumn("pct_of_budget", percentage("actual_total", "budget_total"))
        .orderBy(*_MONTH_COLUMNS)
    )


def budget_variance(
    spark: SparkSession, location: str, statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Compare actual revenue and quantity with budget, including the year-to-date revenue variance.

    Covers every month, category and channel combination that has either sales or a budget.
    """
    star = open_star(spark, location)
    grain = [*_MONTH_COLUMNS, "category_id", "channel"]
    sales = star.sales(
        *_MONTH_COLUMNS,
        "category_id",
        "channel_name",
        "net_amount",
        "quantity",
        statuses=statuses,
    )
    budgets = (
        _get_staged_budget(star.staging)
        .dropna(subset=grain)
        .filter("month_num BETWEEN 1 AND 12")
    )
    comparison = drill_across(
        [sales.withColumnRenamed("channel_name", "channel"), budgets],
        grain,
        sum_or_zero("net_amount").alias("actual_revenue"),
        zeroifnull(F.sum("quantity")).alias("actual_qty"),
        zeroifnull(F.max("budget_amount")).cast(PRICE_TYPE).alias("budget_amount"),
        zeroifnull(F.max("budget_qty")).alias("budget_qty"),
    )
    ytd_window = Window.partitionBy("year", "category_id", "channel").orderBy(
        "month_num"
    )
    return comparison.withColumn(
        "variance", cast_to_total_type("actual_revenue - budget_amount")
    ).withColumn("ytd_variance", cast_to_total_type(F.sum("variance").over(ytd_window)))


def best_budget_achievement(
    spark: SparkSession,
    location: str,
    top: int = 10,
    statuses: Collection[str] = REVENUE_STATUSES,
) -> DataFrame:
    """Return the top month and category pairs by budget achievement, across all channels."""
    star = open_star(spark, location)
    grain = [*_MONTH_COLUMNS, "category_id"]
    sort_order = [desc("achievement"), *grain]
    top_rows = (
        star.sales(*grain, "net_amount", statuses=statuses)
        .groupBy(*grain)
        .agg(total("net_amount").alias("actual_revenue"))
        .join(aggregate_budget(star.staging, *grain), grain)
        .filter("actual_revenue IS NOT NULL AND budget_total > 0")
        .withColumn("achievement", ratio("actual_revenue", "budget_total"))
        .orderBy(*sort_order)
        .limit(top)
    )
    # The unpartitioned window is safe because its input is already limited to the top rows.
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def aggregate_budget(staging: Staging, *grain: str) -> DataFrame:
    """Compute ``budget_total`` at the given grain from staging, as duplicate categories fan out the fact table."""
    return (
        _get_staged_budget(staging)
        .groupBy(*grain)
        .agg(total("budget_amount").alias("budget_total"))
    )


def _get_staged_budget(staging: Staging) -> DataFrame:
    return staging.budget.withColumnRenamed("month", "month_num")
