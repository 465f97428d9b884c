"""Estimate the effect of the discount rate on the quantity purchased."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from starmart.model.rules import REVENUE_STATUSES
from starmart.plans.reports.order_amounts import filter_orders_by_status
from starmart.sources.staging import open_staging

# Below this variance the discount rate is treated as constant, and the regression slope is undefined.
_MIN_VARIANCE = 1e-12


def discount_effect_model(spark: SparkSession, location: str) -> DataFrame:
    """Regress order line quantity on discount rate per category, returning the OLS coefficients and R-squared.

    The fit uses only moments, which support partial aggregation, so a category can have any number of order lines.
    """
    staging = open_staging(spark, location)
    valid_line_filter = "quantity > 0 AND unit_price > 0 AND discount_amount BETWEEN 0 AND quantity * unit_price"
    observations_df = (
        staging.order_items.filter(valid_line_filter)
        .selectExpr(
            "order_id",
            "product_id",
            "quantity",
            "double(discount_amount) / (quantity * double(unit_price)) AS rate",
        )
        .join(filter_orders_by_status(staging, REVENUE_STATUSES), "order_id")
        .join(staging.products, "product_id")
    )
    moments_df = observations_df.groupBy("category_id").agg(
        count("*").alias("line_count"),
        avg("rate").alias("mean_rate"),
        avg("quantity").alias("mean_quantity"),
        var_pop("rate").alias("rate_variance"),
        var_pop("quantity").alias("quantity_variance"),
        covar_pop("rate", "quantity").alias("covariance"),
    )
    slope = when(
        col("rate_variance") >= _MIN_VARIANCE, try_divide("covariance", "rate_variance")
    )
    return moments_df.withColumn("slope", slope).selectExpr(
        "category_id",
        "line_count",
        "slope",
        "mean_quantity - slope * mean_rate AS intercept",
        "try_divide(slope * covariance, quantity_variance) AS r_squared",
    )
