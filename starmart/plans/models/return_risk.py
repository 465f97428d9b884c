"""Predict the return probability of recent orders with a logistic regression trained on past orders."""

from __future__ import annotations

import warnings
from collections.abc import Collection
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from starmart.functions.mapping import holds
from starmart.functions.money import extended_amount
from starmart.model.rules import CHANNELS, SEGMENTS
from starmart.operators.joins import aggregate_by_key
from starmart.runtime.scratch import checkpointed
from starmart.sources.staging import Staging, open_staging

# Smoothing pseudo-count, in order lines, that shrinks each category's return rate towards the overall rate.
_CATEGORY_PRIOR_LINES = 50
_L2_REG_PARAM = 1e-3
_MIN_PROBABILITY = 1e-6


def return_risk_model(
    spark: SparkSession,
    location: str,
    score_from: date = date(2026, 1, 1),
    max_iterations: int = 50,
) -> DataFrame:
    """Train on completed and returned orders before ``score_from``, and score those on or after it.

    Orders with duplicate ids are excluded because their outcome is ambiguous. ``returned`` is included for
    evaluation only: to prevent leakage, scored orders have their label withheld before features are derived.
    Warns if training reaches ``max_iterations``.
    """
    staging = open_staging(spark, location)
    orders = checkpointed(_get_labelled_orders(staging, score_from))
    labelled_count, returned_count = orders.agg(
        count("label"), count_if(col("label") == 1)
    ).first()
    base_rate = (returned_count + 1) / (labelled_count + 2)

    probability = lit(base_rate)
    if 0 < returned_count < labelled_count:
        orders = checkpointed(_with_features(orders, staging, base_rate))
        probability = _fit_model(orders.filter("label IS NOT NULL"), max_iterations)
    return orders.filter("label IS NULL").select(
        "order_id", "returned", probability.alias("return_probability")
    )


def _get_labelled_orders(staging: Staging, score_from: date) -> DataFrame:
    attribute_aggs = (
        F.max(name).alias(name)
        for name in ("customer_id", "order_date", "channel", "order_status")
    )
    orders = staging.orders.groupBy("order_id").agg(
        count("*").alias("copies"), *attribute_aggs
    )
    is_returned = col("order_status") == "Returned"
    return orders.filter(
        "copies = 1 AND order_date IS NOT NULL AND order_status IN ('Completed', 'Returned')"
    ).select(
        "order_id",
        "customer_id",
        "channel",
        is_returned.alias("returned"),
        when(col("order_date") < score_from, is_returned.cast("int")).alias("label"),
    )


def _with_features(orders: DataFrame, staging: Staging, base_rate: float) -> DataFrame:
    """Build each order's feature array from its channel, customer segment and order lines."""
    segments = aggregate_by_key(
        staging.customers, "customer_id", F.min("segment").alias("segment")
    )
    features = [
        *_one_hot_encode("channel", CHANNELS),
        *_one_hot_encode("segment", SEGMENTS),
        *(zeroifnull(name) for name in ("category_risk", "discount_rate", "log_value")),
    ]
    return (
        orders.join(segments, "customer_id", "left")
        .join(_build_basket_features(orders, staging, base_rate), "order_id", "left")
        .select(
            "order_id",
            "returned",
            "label",
            array(*(column.cast("double") for column in features)).alias("features"),
        )
    )


def _build_basket_features(
    orders: DataFrame, staging: Staging, base_rate: float
) -> DataFrame:
    """Compute each order's average historical category return risk, average discount rate and log value.

    Averages use decimals so that the sums do not depend on task completion order.
    """
    categories = aggregate_by_key(
        staging.products, "product_id", F.min("category_id").alias("category_id")
    )
    lines = staging.order_items.join(categories, "product_id", "left")
    smoothed_rate = (F.sum("label") + _CATEGORY_PRIOR_LINES * base_rate) / (
        count("*") + _CATEGORY_PRIOR_LINES
    )
    training_lines = lines.join(orders.filter("label IS NOT NULL"), "order_id")
    category_risks = aggregate_by_key(
        training_lines,
        "category_id",
        log(smoothed_rate / base_rate).cast("decimal(8,5)").alias("risk"),
    )
    discount_rate = expr(
        "least(greatest(try_divide(double(discount_amount), quantity * double(unit_price)), 0), 1)"
    )
    return (
        lines.join(category_risks, "category_id", "left")
        .groupBy("order_id")
        .agg(
            expr("sum(risk) / nullif(count(risk), 0) AS category_risk"),
            (F.sum(discount_rate.cast("decimal(8,5)")) / count("*")).alias(
                "discount_rate"
            ),
            log1p(greatest(F.sum(extended_amount()), lit(0))).alias("log_value"),
        )
    )


def _one_hot_encode(column: str, values: Collection[str]) -> list[Column]:
    return [holds(col(column) == value) for value in values]


def _fit_model(labelled_df: DataFrame, max_iterations: int) -> Column:
    """Fit the model and return its predicted probability as an expression over ``features``.

    Gradients are summed in task completion order, so the last digits of the weights are non-deterministic.
    Rounding to six decimal places keeps the results reproducible.
    """
    training_df = labelled_df.select(
        "label", array_to_vector("features").alias("features")
    )
    model = LogisticRegression(regParam=_L2_REG_PARAM, maxIter=max_iterations).fit(
        training_df
    )
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"The return risk model has not converged after {max_iterations} iterations.",
            stacklevel=3,
        )
    terms = (
        col("features")[i] * round(float(weight), 6)
        for i, weight in enumerate(model.coefficients)
    )
    probability = 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 6)))))
    return least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
