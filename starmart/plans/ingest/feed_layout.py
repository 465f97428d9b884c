"""Validate the headers and infer the schemas of feed CSV files before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bool_and,
    col,
    count,
    count_if,
    lit,
    posexplode,
    size,
    split,
    zeroifnull,
)

from starmart.functions.csv_text import is_valid_for_type, is_number
from starmart.functions.mapping import case_when
from starmart.sources.exports import FEED_LINES, Exports
from starmart.sources.feed import FEED_ENTITIES, with_fields


def csv_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare each file's header, exactly as written, with the expected columns of its entity."""
    lines_df = Exports(spark, source).read(FEED_LINES)
    line_counts_df = (
        lines_df.filter("line_no > 1")
        .groupBy("file_id")
        .agg(count("*").alias("data_lines"))
    )
    header_cases = [
        (lit(table.columns), col("entity") == entity)
        for entity, table in FEED_ENTITIES.items()
    ]
    expected_columns = case_when(header_cases, default=array().cast("array<string>"))
    actual_columns = split("line_text", ",", -1)
    return (
        lines_df.filter("line_no = 1")
        .join(line_counts_df, "file_id", "left")
        .select(
            "file_id",
            "entity",
            (actual_columns == expected_columns).alias("header_ok"),
            array_except(expected_columns, actual_columns).alias("missing_columns"),
            F.filter(
                actual_columns, lambda name: ~array_contains(expected_columns, name)
            ).alias("extra_columns"),
            zeroifnull("data_lines").alias("data_lines"),
        )
    )


def csv_infer_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer each file's column types from all of its values, to detect schema drift.

    Lines whose field count differs from their header's are ignored. Values are pre-aggregated by field count,
    so the headers are joined to a few rows per file rather than to every line.
    """
    lines_df = Exports(spark, source).read(FEED_LINES)
    join_keys = ["file_id", "width", "index"]
    value = col("value")
    column_stats_df = (
        _explode_fields(lines_df.filter("line_no > 1"), "value")
        .groupBy(*join_keys)
        .agg(
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
            bool_and(is_valid_for_type(value, "bigint")).alias("integer"),
            bool_and(is_number(value)).alias("decimal"),
            bool_and(is_valid_for_type(value, "date")).alias("date"),
        )
    )
    inferred_type = case_when(
        ((dtype, col(dtype)) for dtype in ("integer", "decimal", "date")),
        default="string",
    )
    return (
        _explode_fields(lines_df.filter("line_no = 1"), "column_name")
        .join(column_stats_df, join_keys, "left")
        .select(
            "file_id",
            (col("index") + 1).alias("position"),
            "column_name",
            inferred_type.alias("inferred_type"),
            zeroifnull("value_count").alias("value_count"),
            zeroifnull("null_count").alias("null_count"),
        )
    )


def _explode_fields(lines_df: DataFrame, output_column: str) -> DataFrame:
    """Explode each well-formed line into one row per field, with the line's field count."""
    return with_fields(lines_df).select(
        "file_id",
        size("fields").alias("width"),
        posexplode("fields").alias("index", output_column),
    )
