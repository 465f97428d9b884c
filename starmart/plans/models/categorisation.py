"""Predict a product's category from its name.

The model is a decision list (Yarowsky, 1994): each token in a name predicts its most frequent category, and the
token with the highest confidence determines the result. The model is count-based, so a product's own contribution can
be subtracted exactly, giving leave-one-out predictions without label leakage in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    struct,
)

from starmart.operators.joins import flag_matches, allow_skew_split
from starmart.runtime.scratch import checkpointed
from starmart.sources.staging import open_staging

# Append an empty token to every name. Its counts are the category priors, the fallback when no real token applies.
_TOKENS_EXPR = r"array_append(array_distinct(regexp_extract_all(lower(upper(product_name)), r'[\p{L}\p{M}]+', 0)), '')"


def suggest_product_category(spark: SparkSession, location: str) -> DataFrame:
    """Return each named product row with its known category, if any, and the category predicted from its name.

    Use it to classify uncategorised products and to review those whose known and predicted categories differ.
    """
    staging = open_staging(spark, location)
    named_products_df = staging.products.filter("product_name IS NOT NULL")
    products_df = flag_matches(
        named_products_df, staging.categories, "category_id", "is_known"
    ).selectExpr(
        "product_id",
        "product_name",
        "CASE WHEN is_known THEN category_id END AS known_category_id",
    )
    suggestions_df = allow_skew_split(suggest_categories(products_df), "product_id")
    return products_df.join(suggestions_df, ["product_id", "product_name"], "left")


def suggest_categories(products_df: DataFrame) -> DataFrame:
    """Predict ``suggested_category_id`` per product id and name from the labelled rows of the other products.

    Counts are aggregated before they are collected, so array sizes are bounded by the number of categories.
    """
    tokens_df = checkpointed(
        products_df.distinct().withColumn("word", explode(expr(_TOKENS_EXPR)))
    )
    token_labels_df = tokens_df.groupBy("product_id", "word").agg(
        collect_set("known_category_id").alias("own")
    )
    category_counts_df = (
        token_labels_df.select("word", explode("own").alias("category"))
        .groupBy("word", "category")
        .agg(count("*").alias("products"))
        .groupBy("word")
        .agg(collect_list(struct("products", "category")).alias("votes"))
    )
    leave_one_out_expr = "struct(v.products - int(array_contains(own, v.category)) AS products, v.category)"
    token_predictions_df = (
        tokens_df.join(
            allow_skew_split(token_labels_df, "product_id"), ["product_id", "word"]
        )
        .join(allow_skew_split(category_counts_df, "word"), "word")
        .withColumn("votes", expr(f"transform(votes, v -> {leave_one_out_expr})"))
        .selectExpr(
            "product_id",
            "product_name",
            "word != '' AS is_real",
            "inline(array(array_max(votes)))",
            "aggregate(votes, 0L, (so_far, v) -> so_far + v.products) AS all_products",
        )
        .filter("products > 0")
    )
    # Smooth the confidence by adding 2 to the denominator, so a token seen once does not outrank a well-supported one.
    best_category = expr(
        "max(struct(is_real, products / (all_products + 2) AS reliability, category)).category"
    )
    return token_predictions_df.groupBy("product_id", "product_name").agg(
        best_category.alias("suggested_category_id")
    )
