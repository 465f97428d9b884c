"""Reporting views that join facts to the requested dimension attributes.

A report specifies the columns it needs and gets the same rows from either ``Star`` implementation. Surrogate keys
are not exposed: they are only used to join stored tables, so ``StagedStar`` never has to compute them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.functions.dates import DATE_ATTRIBUTES
from starmart.model.rules import DEFAULT_CALENDAR, ORDER_STATUSES, Calendar
from starmart.model.table import Table
from starmart.model.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_BUDGET,
    FACT_SALES,
    FACT_STOCK,
)
from starmart.operators.joins import semi_join, semi_join_history, allow_skew_split
from starmart.plans.star import dimensions, facts
from starmart.plans.star.line_joins import make_line_joiner
from starmart.sources.staging import Staging, open_staging
from starmart.sources.warehouse import Warehouse


class Star(Protocol):
    @property
    def staging(self) -> Staging: ...

    @property
    def calendar(self) -> Calendar: ...

    def customers(self) -> DataFrame:
        """Return the members of the customer dimension."""

    def products(self) -> DataFrame:
        """Return the members of the product dimension."""

    def sales(
        self, *columns: str, statuses: Collection[str] = ORDER_STATUSES
    ) -> DataFrame:
        """Return the sales fact rows whose order status is in ``statuses``."""

    def stock(self, *columns: str) -> DataFrame:
        """Return the stock fact rows."""

    def budget(self, *columns: str) -> DataFrame:
        """Return the budget fact rows. ``channel_name`` may be null if no order uses that channel."""


@dataclass(frozen=True)
class StoredStar:
    """Reads a loaded warehouse, joining only the dimensions that contain a requested column."""

    warehouse: Warehouse

    @property
    def staging(self) -> Staging:
        return Staging(self.warehouse.contents)

    @property
    def calendar(self) -> Calendar:
        return Calendar(
            *self.warehouse.read(DIM_DATE)
            .agg(F.min("date_actual"), F.max("date_actual"))
            .first()
        )

    def customers(self) -> DataFrame:
        return self.warehouse.read(DIM_CUSTOMER).select(*DIM_CUSTOMER.attributes)

    def products(self) -> DataFrame:
        return self.warehouse.read(DIM_PRODUCT).select(*DIM_PRODUCT.attributes)

    def sales(
        self, *columns: str, statuses: Collection[str] = ORDER_STATUSES
    ) -> DataFrame:
        return (
            self._star_join(FACT_SALES, columns)
            .filter(col("order_status").isin(*statuses))
            .select(*columns)
        )

    def sales_of(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Return the sales matching ``lines`` on ``order_item_id_src``, filtering before the dimension joins."""
        matched_sales = semi_join_history(
            self.warehouse.contents(FACT_SALES), lines, FACT_SALES.natural_key
        )
        valid_sales = matched_sales.filter(col("order_status").isin(*ORDER_STATUSES))
        return self._star_join(FACT_SALES, columns, valid_sales).select(*columns)

    def stock(self, *columns: str) -> DataFrame:
        return self._star_join(FACT_STOCK, columns).select(*columns)

    def budget(self, *columns: str) -> DataFrame:
        return self._star_join(FACT_BUDGET, columns).select(*columns)

    def _star_join(
        self, fact: Table, columns: Sequence[str], df: DataFrame | None = None
    ) -> DataFrame:
        df = self.warehouse.contents(fact) if df is None else df
        for dimension in DIMENSIONS:
            requested = [name for name in dimension.attributes if name in columns]
            if requested and dimension.key in fact.types:
                df = df.join(
                    self.warehouse.read(dimension).select(dimension.key, *requested),
                    dimension.key,
                    "left",
                )
        return df


@dataclass(frozen=True)
class StagedStar:
    """Derives the star schema directly from staging, matching a full load without writing any tables."""

    staging: Staging
    calendar: Calendar = DEFAULT_CALENDAR

    def customers(self) -> DataFrame:
        return dimensions.build_customer_members(self.staging.customers, self.calendar)

    def products(self) -> DataFrame:
        return dimensions.build_product_members(
            self.staging.products, self.staging.categories
        )

    def sales(
        self, *columns: str, statuses: Collection[str] = ORDER_STATUSES
    ) -> DataFrame:
        orders = self.staging.orders.filter(
            self.calendar.covers("order_date")
            & col("channel").isNotNull()
            & col("order_status").isin(
                [status for status in statuses if status in ORDER_STATUSES]
            )
        ).selectExpr(
            "order_id",
            "order_date",
            "order_status",
            "customer_id AS customer_id_src",
            "channel AS channel_name",
        )
        orders = self._with_customers(
            _with_date_attributes(orders, "order_date", columns), columns
        )
        if "channel_type" in columns:
            orders = orders.withColumn("channel_type", dimensions.channel_type())
        lines = facts.filter_valid_lines(self.staging.order_items)
        join_lines = make_line_joiner(self.staging, lines, "order_item_id_src")
        sales = join_lines(
            join_lines(lines, orders, "order_id"), self.products(), "product_id_src"
        )
        return facts.with_measures(
            sales.withColumn("cost_unit_price", col("cost_price"))
        ).select(*columns)

    def stock(self, *columns: str) -> DataFrame:
        movements = facts.filter_valid_movements(
            self.staging.stock_movements.filter(self.calendar.covers("movement_date"))
        )
        return self._with_products(
            _with_date_attributes(movements, "movement_date", columns)
        ).select(*columns)

    def budget(self, *columns: str) -> DataFrame:
        return facts.join_budget_categories(
            self.staging.budget, self.staging.categories
        ).select(*columns)

    def _with_products(self, df: DataFrame) -> DataFrame:
        return allow_skew_split(
            df.join(self.products(), "product_id_src"), "product_id_src"
        )

    def _with_customers(self, orders: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Keep orders with a matching customer. Customers are deduplicated only if an attribute is requested."""
        key, *attributes = DIM_CUSTOMER.attributes
        requested = [name for name in attributes if name in columns]
        if requested:
            return orders.join(
                allow_skew_split(self.customers().select(key, *requested), key), key
            )
        return semi_join(
            orders,
            dimensions.filter_named_customers(self.staging.customers).withColumnRenamed(
                "customer_id", key
            ),
            key,
        )


def _with_date_attributes(
    df: DataFrame, date_column: str, columns: Sequence[str]
) -> DataFrame:
    return df.withColumns(
        {
            name: derive(col(date_column))
            for name, derive in DATE_ATTRIBUTES.items()
            if name in columns
        }
    )


def open_star(spark: SparkSession, location: str) -> Star:
    """Return a ``StoredStar`` if the sales fact exists, otherwise a ``StagedStar`` over staging or Parquet exports."""
    warehouse = Warehouse.at(spark, location)
    return (
        StoredStar(warehouse)
        if warehouse.exists(FACT_SALES)
        else StagedStar(open_staging(spark, location))
    )
