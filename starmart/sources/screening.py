"""Structural validation that determines whether a source row can be staged.

Every source returns *screened* rows: the original columns plus ``reason_code`` (null for a valid row),
``column_name`` (the leftmost invalid column) and ``line_text`` (the raw line, set at least when it could not be
parsed into columns). Business rules are applied later, in the warehouse layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from starmart.functions.csv_text import all_pass_fast_type_check, is_valid_for_type
from starmart.functions.mapping import case_when
from starmart.functions.text import blank_to_null
from starmart.model.table import Table

MALFORMED_LINE = "MALFORMED_LINE"
MISSING_KEY = "MISSING_KEY"
UNREADABLE_VALUE = "UNREADABLE_VALUE"


def screen_typed(df: DataFrame, table: Table) -> DataFrame:
    """Validate already typed rows, which can only fail on a null key."""
    is_key_null = col(table.key).isNull()
    return df.withColumns(
        {
            "line_text": lit(None).cast("string"),
            "column_name": when(is_key_null, table.key),
            "reason_code": when(is_key_null, MISSING_KEY),
        }
    )


def screen_text(df: DataFrame, table: Table, malformed: Column) -> DataFrame:
    """Validate rows whose columns are still strings. ``malformed`` flags lines that could not be parsed."""
    cast_types = {
        name: dtype for name, dtype in table.types.items() if dtype != "string"
    }
    type_errors = [
        (name, ~is_valid_for_type(col(name), dtype))
        for name, dtype in cast_types.items()
    ]
    is_key_null = col(table.key).isNull()
    invalid_column = case_when(
        [
            (None, malformed),
            (table.key, is_key_null),
            (None, all_pass_fast_type_check(cast_types)),
            *type_errors,
        ]
    )
    reasons = [
        (MALFORMED_LINE, malformed),
        (MISSING_KEY, is_key_null),
        (UNREADABLE_VALUE, "column_name IS NOT NULL"),
    ]
    return with_pushdown_barrier(df, "column_name", invalid_column).withColumn(
        "reason_code", case_when(reasons)
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that Spark cannot inline into later filters, to avoid re-evaluating an expensive expression."""
    return df.withColumn(name, explode(array(expr)))


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to their declared types and trim email addresses, the only cleansing done in staging."""
    source_types = dict(df.dtypes)
    exprs = {
        name: col(name).try_cast(dtype)
        for name, dtype in table.types.items()
        if source_types[name] != dtype
    }
    if "email" in table.types:
        exprs["email"] = blank_to_null("email")
    return df.withColumns(exprs) if exprs else df


def get_valid_rows(screened_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that passed validation, cast to the staging schema."""
    return cast_to_schema(
        screened_df.filter("reason_code IS NULL").drop(
            "line_text", "column_name", "reason_code"
        ),
        table,
    )


def get_rejected_rows(screened_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original values."""
    return screened_df.filter("reason_code IS NOT NULL")
