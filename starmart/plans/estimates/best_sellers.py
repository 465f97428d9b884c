"""The most frequently ordered products, estimated with a frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from starmart.operators.combine import sketch_merge_bucket
from starmart.sources.staging import open_staging


def approx_best_sellers(
    spark: SparkSession, location: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every product on at least ``share`` of all order lines, and none below ``share - error``.

    The sketch size is independent of the number of products. With capacity ``n``, its count error is at most
    ``3.5 / n`` of all lines, regardless of input order. It is sized for half of ``error``, and the
    threshold is the midpoint of the two bounds.
    """
    max_items_tracked = math.ceil(3.5 / (error / 2))
    threshold = share - error / 2
    order_items_df = open_staging(spark, location).order_items.filter(
        "product_id IS NOT NULL"
    )
    agg_exprs = [
        count("*").alias("lines"),
        expr(f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"),
    ]
    # Merging zero sketches fails, so always include an empty sketch.
    partials_df = (
        order_items_df.groupBy(sketch_merge_bucket())
        .agg(*agg_exprs)
        .drop("merge_group")
        .union(order_items_df.filter("false").agg(*agg_exprs))
    )
    merged_df = partials_df.selectExpr(
        "sum(lines) AS total_lines",
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))", "total_lines"
        )
        .filter(col("count") >= threshold * col("total_lines"))
        .selectExpr("item AS product_id", "count AS lines_estimate", "total_lines")
    )
