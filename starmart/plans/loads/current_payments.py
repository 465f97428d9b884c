"""Maintain the current payments table by upserting on payment id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.model.table import DerivedColumn, Table
from starmart.model.tables import FULL_LOAD_BATCH, LOADED_AT, PAYMENTS
from starmart.operators.dedup import Descending, keep_first
from starmart.sources.exports import BATCH_TABLES, Exports
from starmart.sources.warehouse import Warehouse

# Deliveries contain mostly recent payments, so few month partitions are rewritten. Null dates go to partition 0.
CURRENT_PAYMENTS = Table(
    "warehouse",
    "current_payments",
    {**PAYMENTS.types, "batch_no": "int"},
    (
        LOADED_AT,
        DerivedColumn(
            "month_key",
            "int",
            "zeroifnull(year(payment_date) * 100 + month(payment_date))",
        ),
    ),
    "month_key",
)


def deduplicate_payments(payments_df: DataFrame, batch_no: int) -> DataFrame:
    """Deduplicate a delivery by payment id, keeping the row with the latest payment date and dropping null ids."""
    valid_df = payments_df.filter("payment_id IS NOT NULL").select(*PAYMENTS.columns)
    return keep_first(
        valid_df, ["payment_id"], [Descending("payment_date")]
    ).withColumn("batch_no", lit(batch_no))


def apply_payments(warehouse: Warehouse, payments_df: DataFrame, batch_no: int) -> None:
    """Upsert a delivery's payments, replacing the entire row when the payment id already exists."""
    warehouse.upsert(
        CURRENT_PAYMENTS,
        deduplicate_payments(payments_df, batch_no),
        ["payment_id"],
        may_move=True,
    )


def upsert_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the initial export's payments, upsert each incremental delivery, and return the current payments."""
    warehouse = Warehouse.at(spark, target)
    exports = Exports(spark, source)
    warehouse.replace(
        CURRENT_PAYMENTS, deduplicate_payments(exports.read(PAYMENTS), FULL_LOAD_BATCH)
    )
    for batch_no in exports.batch_numbers(PAYMENTS):
        apply_payments(
            warehouse,
            exports.read(BATCH_TABLES[PAYMENTS]).filter(col("batch_no") == batch_no),
            batch_no,
        )
    return warehouse.contents(CURRENT_PAYMENTS)
