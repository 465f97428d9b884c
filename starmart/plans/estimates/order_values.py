"""Approximate order value quantiles, which describe the distribution better than the mean alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, percentile_approx

from starmart.functions.money import cast_to_total_type
from starmart.model.rules import REVENUE_STATUSES
from starmart.plans.reports.order_amounts import compute_order_values
from starmart.runtime.scratch import spilled
from starmart.sources.staging import open_staging

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_order_value_quantiles(
    spark: SparkSession, location: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 values of completed orders per channel.

    Each result is an actual order value whose rank is within ``rank_error`` of the exact quantile. Tasks exchange
    only quantile sketches, so no channel is sorted in a single task. The sketches store doubles, so a second pass
    replaces each estimate with the nearest actual value.
    """
    order_values_df = compute_order_values(
        open_staging(spark, location), REVENUE_STATUSES, channel=col("channel")
    )
    quantiles = percentile_approx(
        "net_amount", list(QUANTILES.values()), int(1 / rank_error)
    )
    order_values_df = spilled(
        order_values_df.filter("net_amount IS NOT NULL").withColumn(
            "net_amount", cast_to_total_type("net_amount")
        )
    )
    estimates_df = order_values_df.groupBy(col("channel").alias("estimated")).agg(
        quantiles.alias("estimates")
    )
    nearest_value_exprs = (
        min_by("net_amount", F.abs(col("net_amount") - col("estimates")[i])).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    joined_df = order_values_df.join(estimates_df, expr("channel <=> estimated"))
    return joined_df.groupBy("channel").agg(
        count("*").alias("orders_count"), *nearest_value_exprs
    )
