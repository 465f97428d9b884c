"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
)

from starmart.functions.dates import month_start
from starmart.functions.mapping import map_values
from starmart.model.rules import REVENUE_STATUSES
from starmart.model.table import Table
from starmart.model.tables import LOADED_AT, STAGING_TABLES
from starmart.operators.combine import sketch_merge_bucket, union_all
from starmart.plans.reports.order_amounts import filter_orders_by_status
from starmart.sources.exports import Exports
from starmart.sources.staging import open_staging
from starmart.sources.warehouse import Warehouse

# 2**14 registers take at most 16 KB and have a standard error of 0.8%.
_HLL_PRECISION = 14

BUYER_SKETCHES = Table(
    "warehouse",
    "buyer_sketches",
    {
        "order_month": "date",
        "channel": "string",
        "order_rows": "bigint",
        "buyers": "binary",
    },
    (LOADED_AT,),
)


def approx_distinct_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store one buyer sketch per month and channel, then estimate distinct buyers at four aggregation levels."""
    warehouse = Warehouse.at(spark, target)
    warehouse.replace(
        BUYER_SKETCHES,
        build_buyer_sketches(
            filter_orders_by_status(open_staging(spark, source), REVENUE_STATUSES)
        ),
    )
    return estimate_distinct_buyers(warehouse.read(BUYER_SKETCHES))


def build_buyer_sketches(orders_df: DataFrame) -> DataFrame:
    """Compute an order count and buyer sketch per month and channel. Results from separate batches can be unioned."""
    return (
        orders_df.dropna(subset=["customer_id", "order_date", "channel"])
        .groupBy(month_start("order_date").alias("order_month"), "channel")
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg("customer_id", _HLL_PRECISION).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per month and channel, per month, per channel and overall."""
    scope_by_grouping_id = {0: "month_channel", 1: "month", 2: "channel", 3: "all"}
    merged_df = sketches_df.cube("order_month", "channel").agg(
        map_values(grouping_id().cast("int"), scope_by_grouping_id).alias("scope"),
        F.sum("order_rows").alias("order_rows"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_estimate"),
    )
    return merged_df.select(
        "scope", "order_month", "channel", "order_rows", "customers_estimate"
    )


def approx_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every column of the eight raw exports."""
    exports = Exports(spark, source)
    return union_all(
        profile_columns(exports.read(table)).select(
            lit(table.source_name).alias("table_name"), "*"
        )
        for table in STAGING_TABLES
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one profile row per column, using a single scan that shuffles only sketches and counts."""
    column_indices = range(len(df.columns))
    partials_df = df.groupBy(sketch_merge_bucket()).agg(
        count("*").alias("rows"),
        *(expr(f"count(`{name}`) AS filled_{i}") for i, name in enumerate(df.columns)),
        *(
            _sketch_values(name).alias(f"sketch_{i}")
            for i, name in enumerate(df.columns)
        ),
    )
    profiles_sql = ", ".join(
        f"struct(zeroifnull(sum(rows)) AS row_count, zeroifnull(sum(rows - filled_{i})) AS null_count, "
        f"hll_sketch_estimate(hll_union_agg(sketch_{i})) AS distinct_estimate)"
        for i in column_indices
    )
    merged_df = partials_df.agg(
        map_from_arrays(lit(df.columns), expr(f"array({profiles_sql})")).alias(
            "profiles"
        )
    )
    return merged_df.select(explode("profiles").alias("column_name", "profile")).select(
        "column_name", "profile.*"
    )


def _sketch_values(col_name: str) -> Column:
    """Build an HLL sketch of a column. Values are hashed because sketches support few types and skip empty strings."""
    return expr(
        f"hll_sketch_agg(CASE WHEN `{col_name}` IS NOT NULL THEN xxhash64(`{col_name}`) END, {_HLL_PRECISION})"
    )
