"""Rank payments by anomaly score and distinguish errors from refunds.

Normal behaviour is modelled with histograms, as in the histogram-based outlier score of Goldstein and Dengel (2012).
Each feature of a payment is scored by its rarity among comparable payments, which keeps the scores explainable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    greatest,
    lit,
    log2,
    rint,
    signum,
    xxhash64,
)

from starmart.functions.mapping import case_when
from starmart.functions.money import cast_to_total_type, line_net_amount
from starmart.model.rules import COVERING_PAYMENT_STATUSES
from starmart.operators.joins import lookup, aggregate_by_key, allow_skew_split
from starmart.operators.ranking import number_rows
from starmart.runtime.scratch import checkpointed, spilled
from starmart.sources.staging import Staging, open_staging

# Maps each feature to the column that groups comparable payments for it.
_FEATURE_CONTEXT_COLUMNS = {
    "amount": "payment_status",
    "total": "payment_status",
    "method": "channel",
    "delay": "payment_method",
}
_PAYMENT_COLUMNS = (
    "payment_id",
    "order_id",
    "payment_method",
    "payment_status",
    "amount",
)
_ORDER_METRIC_COLUMNS = ("order_net", "order_paid", "delay_days")


def payment_anomaly_scores(
    spark: SparkSession, location: str, rarity: float = 0.01, tolerance: float = 0.05
) -> DataFrame:
    """Rank all payments by descending anomaly score and include each feature's surprisal.

    Surprisal is the negative log of a feature value's frequency among comparable payments. The ``verdict`` is
    ``refund`` if the statuses indicate a refund, ``error`` for an invalid payment, ``unusual`` if a feature's
    frequency is below ``rarity`` or the order's paid and pending total differs from its net value by more than
    the relative ``tolerance``, and ``usual`` otherwise.
    """
    payments = checkpointed(_build_payment_features(open_staging(spark, location)))
    surprisal_df = spilled(_compute_surprisal(payments))
    for feature in _FEATURE_CONTEXT_COLUMNS:
        feature_surprisal = surprisal_df.selectExpr(
            f"cell AS {feature}_cell", f"surprise AS {feature}_surprise"
        )
        payments = payments.join(feature_surprisal, f"{feature}_cell")

    surprisal_cols = [f"{feature}_surprise" for feature in _FEATURE_CONTEXT_COLUMNS]
    is_refund = "payment_status = 'Refunded' OR (amount < 0 AND order_status IN ('Returned', 'Cancelled'))"
    verdict_rules = [
        ("error", "amount IS NULL OR NOT has_order OR delay_days < 0"),
        (
            "refund",
            f"({is_refund}) AND abs(amount) <= coalesce(abs(order_net), abs(amount))",
        ),
        ("error", f"({is_refund}) OR amount < 0"),
        ("unusual", greatest(*surprisal_cols) > -math.log(rarity)),
        (
            "unusual",
            _is_covering_payment()
            & (F.abs(_relative_difference("order_paid")) > tolerance),
        ),
    ]
    scored_payments = payments.select(
        *_PAYMENT_COLUMNS,
        *_ORDER_METRIC_COLUMNS,
        *surprisal_cols,
        expr(" + ".join(surprisal_cols)).alias("anomaly_score"),
        case_when(verdict_rules, default="usual").alias("verdict"),
    )
    return number_rows(
        scored_payments, "anomaly_rank", [desc("anomaly_score"), "payment_id"]
    )


def _build_payment_features(staging: Staging) -> DataFrame:
    """Enrich payments with order attributes and the histogram bucket of each feature."""
    order_cols = {name: name for name in ("order_date", "channel", "order_status")}
    orders = staging.orders.select("order_id", *order_cols)
    net_totals = aggregate_by_key(
        staging.order_items,
        "order_id",
        cast_to_total_type(F.sum(line_net_amount())).alias("order_net"),
    )
    paid_totals = aggregate_by_key(
        staging.payments.filter(_is_covering_payment()),
        "order_id",
        cast_to_total_type(F.sum("amount")).alias("order_paid"),
    )
    payments = (
        lookup(staging.payments, orders, ["order_id"], order_cols, found="has_order")
        .join(
            allow_skew_split(
                net_totals.join(paid_totals, "order_id", "full"), "order_id"
            ),
            "order_id",
            "left",
        )
        .withColumn("delay_days", datediff("payment_date", "order_date"))
    )
    buckets = {
        "amount": _log2_bucket(_relative_difference("amount")),
        "total": _log2_bucket(_relative_difference("order_paid")),
        "method": [col("payment_method")],
        "delay": _log2_bucket(col("delay_days")),
    }
    context_keys = {
        f"{feature}_context": xxhash64(lit(feature), column)
        for feature, column in _FEATURE_CONTEXT_COLUMNS.items()
    }
    bucket_keys = {
        f"{feature}_cell": xxhash64(f"{feature}_context", *bucket)
        for feature, bucket in buckets.items()
    }
    return payments.withColumns(context_keys).withColumns(bucket_keys)


def _is_covering_payment() -> Column:
    return col("payment_status").isin(*COVERING_PAYMENT_STATUSES)


def _relative_difference(amount_col: str) -> Column:
    """Return an amount's relative difference from the order's net value, exactly 0 if they match to the cent."""
    return expr(f"try_divide(double({amount_col} - order_net), abs(double(order_net)))")


def _log2_bucket(value: Column) -> list[Column]:
    """Bucket a value by its sign and rounded log2 magnitude. Zero and null each get their own bucket."""
    return [signum(value).cast("int"), rint(log2(F.abs(value))).cast("int")]


def _compute_surprisal(payments: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{feature}_context, {feature}_cell" for feature in _FEATURE_CONTEXT_COLUMNS
    )
    buckets = payments.selectExpr(
        f"stack({len(_FEATURE_CONTEXT_COLUMNS)}, {stack_args}) AS (context, cell)"
    )
    bucket_counts = buckets.groupBy("context", "cell").agg(count("*").alias("payments"))
    context_totals = aggregate_by_key(
        bucket_counts, "context", F.sum("payments").alias("comparable")
    )
    return bucket_counts.join(context_totals, "context").selectExpr(
        "cell", "ln(comparable / payments) AS surprise"
    )
