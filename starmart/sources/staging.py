"""Read access to the staging layer, backed by a loaded warehouse or a directory of exports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import LoadError
from starmart.model import tables
from starmart.model.table import Table
from starmart.runtime import files
from starmart.sources.exports import Exports
from starmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Staging:
    """The eight typed staging tables. Every row has an id, but other nulls, duplicates and orphans are possible."""

    read: Callable[[Table], DataFrame]

    def with_rows(self, table: Table, df: DataFrame) -> Staging:
        """Return a copy of the staging layer with ``table`` overridden by ``df``."""
        return Staging(
            lambda requested_table: (
                df if requested_table is table else self.read(requested_table)
            )
        )

    @property
    def customers(self) -> DataFrame:
        return self.read(tables.CUSTOMERS)

    @property
    def categories(self) -> DataFrame:
        return self.read(tables.CATEGORIES)

    @property
    def products(self) -> DataFrame:
        return self.read(tables.PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(tables.ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.read(tables.ORDER_ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.read(tables.PAYMENTS)

    @property
    def stock_movements(self) -> DataFrame:
        return self.read(tables.STOCK_MOVEMENTS)

    @property
    def budget(self) -> DataFrame:
        return self.read(tables.BUDGET)


def is_warehouse(spark: SparkSession, location: str) -> bool:
    return files.exists(spark, f"{location}/staging")


def open_staging(spark: SparkSession, location: str) -> Staging:
    """Open the staging layer of a loaded warehouse, or derive it from a directory of Parquet exports."""
    if is_warehouse(spark, location):
        return Staging(Warehouse.at(spark, location).contents)
    if not files.exists(spark, str(location)):
        raise LoadError(f"There is no warehouse or folder of exports at {location}.")
    return Staging(Exports(spark, location).staged)
