"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import warnings
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, datediff, expr, lit

from starmart.functions.money import sum_or_zero
from starmart.model.rules import REVENUE_STATUSES
from starmart.plans.star.views import Star, open_star
from starmart.runtime.scratch import checkpointed
from starmart.runtime.threads import run_concurrently

# Frequency and spend have long tails, so they are compared on a log scale.
FEATURES = (
    "double(recency_days)",
    "ln(orders_count)",
    "ln(1 + greatest(double(net_revenue), 0))",
)


def customer_segments(
    spark: SparkSession,
    location: str,
    segments: int = 5,
    starts: int = 3,
    max_iterations: int = 60,
) -> DataFrame:
    """Return each purchasing customer's RFM metrics and k-means cluster, fitted on the standardised metrics.

    k-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is kept.
    Warns if that model reaches ``max_iterations``.
    """
    customers = checkpointed(compute_rfm_metrics(open_star(spark, location)))
    segments = min(segments, customers.selectExpr(*FEATURES).distinct().count())
    if segments < 2:
        return customers.withColumn("cluster", lit(0))
    features_df = customers.withColumn("features", _standardise_features(customers))
    # Initialisation needs k distinct points, and each step may add only one when a few outliers dominate.
    kmeans_params = {
        "k": segments,
        "initSteps": segments,
        "maxIter": max_iterations,
        "tol": 5e-3,
    }
    estimators = (
        KMeans(seed=seed, predictionCol="cluster", **kmeans_params)
        for seed in range(starts)
    )
    models = run_concurrently(
        spark, (partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        warnings.warn(
            f"The customer segments have not converged after {max_iterations} iterations.",
            stacklevel=2,
        )
    return best_model.transform(features_df).drop("features")


def compute_rfm_metrics(star: Star) -> DataFrame:
    """Compute recency in days as of the calendar's end, order count and net revenue of completed sales per customer."""
    return (
        star.sales(
            "customer_id_src",
            "date_actual",
            "order_id",
            "net_amount",
            statuses=REVENUE_STATUSES,
        )
        .groupBy(col("customer_id_src").alias("customer_id"))
        .agg(
            datediff(lit(star.calendar.last_day), F.max("date_actual")).alias(
                "recency_days"
            ),
            count_distinct("order_id").alias("orders_count"),
            sum_or_zero("net_amount").alias("net_revenue"),
        )
    )


def _standardise_features(customers: DataFrame) -> Column:
    """Return a vector of the features scaled to zero mean and unit variance. Constant features are set to 0."""
    feature_stats = customers.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in FEATURES)
    ).first()
    scaled_features = (
        (expr(feature) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    return array_to_vector(array(*scaled_features))
