"""Restate margins in the sales fact table when product costs change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, expr, when

from starmart.functions.money import total
from starmart.model.tables import DIM_PRODUCT, FACT_SALES, FULL_LOAD_BATCH
from starmart.plans.loads.members import latest_records
from starmart.plans.star.build import replace_star
from starmart.plans.star.facts import with_measures
from starmart.runtime.scratch import checkpointed
from starmart.sources.exports import FEED_LINES, Exports
from starmart.sources.feed import typed_records
from starmart.sources.staging import Staging
from starmart.sources.warehouse import Warehouse


def overwrite_costs(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Update all of a product's dimension rows with its latest cost, even if null. New products are not inserted."""
    latest_costs_df = latest_records(
        updates_df.select("product_id", "batch_no", "line_id", "cost_price"),
        "product_id",
    ).selectExpr(
        "product_id AS product_id_src", "cost_price", "batch_no AS last_batch_no"
    )
    products_df = warehouse.read(DIM_PRODUCT).drop(
        "cost_price", "last_batch_no", "loaded_at"
    )
    warehouse.upsert(
        DIM_PRODUCT,
        products_df.join(latest_costs_df, "product_id_src"),
        [DIM_PRODUCT.key],
    )


def restate_sales(warehouse: Warehouse) -> DataFrame:
    """Recompute the sales whose cost differs from the product dimension's, and summarise the impact by month.

    Stale rows are detected by comparing the two stored tables, so an interrupted restatement is completed by
    rerunning it. Month partitions without stale rows are not rewritten.
    """
    updated_products_df = warehouse.read(DIM_PRODUCT).filter(
        col("last_batch_no") != FULL_LOAD_BATCH
    )
    is_stale = expr(
        "last_batch_no IS NOT NULL AND cost_unit_price IS DISTINCT FROM cost_price"
    )
    restated_df = (
        warehouse.read(FACT_SALES)
        .join(
            updated_products_df.select("product_key", "cost_price", "last_batch_no"),
            "product_key",
            "left",
        )
        .withColumns(
            {
                "restated": is_stale,
                "margin_before": col("margin_amount"),
                "cost_unit_price": when(is_stale, col("cost_price")).otherwise(
                    col("cost_unit_price")
                ),
                "loaded_at": when(is_stale, current_timestamp()).otherwise(
                    col("loaded_at")
                ),
            }
        )
        .transform(with_measures)
    )
    summary_df = checkpointed(
        restated_df.groupBy("month_key").agg(
            count("*").alias("line_count"),
            count_if("restated").alias("restated_lines"),
            total("margin_before").alias("margin_before"),
            total("margin_amount").alias("margin_after"),
        )
    )
    stale_months = [
        row.month_key for row in summary_df.filter("restated_lines > 0").collect()
    ]
    warehouse.rewrite_partitions(
        FACT_SALES,
        stale_months,
        restated_df.filter(col("month_key").isin(stale_months)),
    )
    return summary_df.selectExpr(
        "make_date(month_key DIV 100, month_key % 100, 1) AS order_month",
        *summary_df.columns[1:],
    )


def restate_sales_costs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the initial export's sales, apply the product feed's cost updates, and return the monthly margin impact."""
    warehouse = Warehouse.at(spark, target)
    exports = Exports(spark, source)
    replace_star(warehouse, Staging(exports.staged), [FACT_SALES])
    overwrite_costs(warehouse, typed_records(exports.read(FEED_LINES), "products"))
    return restate_sales(warehouse)
