"""Build the rows of the three fact tables, before surrogate key assignment.

Dimension keys are resolved with joins: sales and stock rows with no matching member are dropped, and duplicate order
or product ids cause fan-out. The data quality jobs report both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, greatest

from starmart.functions.mapping import pivot_measure
from starmart.model import rules
from starmart.model.table import Table
from starmart.model.tables import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_BUDGET,
    FACT_SALES,
    FACT_STOCK,
    LINE_AMOUNT_TYPE,
    ORDER_ITEMS,
    ORDERS,
)
from starmart.operators.joins import join_by_range
from starmart.operators.packed_join import PackedJoin
from starmart.operators.ranking import with_id_ranges
from starmart.operators.sizing import compute_task_count

TableReader = Callable[[Table], DataFrame]

SALES_MEASURES = (
    "gross_amount",
    "discount_amount",
    "net_amount",
    "cost_amount",
    "margin_amount",
)

LINES_PER_RANGE = 1_000_000

_MAX_SALES_PER_LINE = 2
_ORDER_HEADER_COLUMNS = (
    "order_id",
    "date_key",
    "channel_key",
    "order_status",
    "order_batch_no",
)
_BASE_SALES_COLUMNS = [
    name for name in FACT_SALES.attributes if name not in FACT_SALES.formulas
]


def build_sales_rows(
    orders: DataFrame, lines: DataFrame, read_table: TableReader, ranged: bool = False
) -> DataFrame:
    """Return one row per valid line of a valid order, with dimension keys, prices and the latest batch number.

    Date, channel and customer keys are resolved on the orders before joining the much larger order lines table. With
    ``ranged``, the joins are partitioned by line id range and the output keeps the ``_range`` column. Products are
    then broadcast only if their count is at most ``LINES_PER_RANGE``, the most that one range could reference.
    """
    customers, products = _read_dimension_lookups(read_table)
    headers = _resolve_order_keys(orders, read_table).join(customers, "customer_id")
    valid_lines = filter_valid_lines(ORDER_ITEMS.conform(lines))
    if not ranged:
        return _select_sales_columns(
            valid_lines.join(headers.hint("merge"), "order_id").join(
                products, "product_id_src"
            )
        )
    valid_lines, num_ranges = _assign_id_ranges(
        valid_lines, "order_item_id_src", lines.count()
    )
    if products.count() <= LINES_PER_RANGE:
        sales = join_by_range(valid_lines, num_ranges, {"order_id": headers}).join(
            broadcast(products), "product_id_src"
        )
    else:
        sales = join_by_range(
            valid_lines, num_ranges, {"order_id": headers, "product_id_src": products}
        )
    return _select_sales_columns(sales, "_range")


def build_packed_sales_join(
    orders: DataFrame, lines: DataFrame, read_table: TableReader
) -> PackedJoin | None:
    """Build the range-partitioned joins of ``build_sales_rows``, shuffling all large tables in compressed blocks.

    Return None if there are too few lines to benefit from packing, or if fan-out from duplicate ids makes a range
    too large for one task.
    """
    line_count = lines.count()
    if line_count <= LINES_PER_RANGE:
        return None
    customers, products = _read_dimension_lookups(read_table)
    keyed_orders, num_order_ranges = _assign_id_ranges(
        _resolve_order_keys(orders, read_table), "order_id", orders.count()
    )
    headers = PackedJoin(
        keyed_orders, num_order_ranges, {"customer_id": customers}
    ).select(*_ORDER_HEADER_COLUMNS, "customer_key")
    valid_lines, num_line_ranges = _assign_id_ranges(
        filter_valid_lines(ORDER_ITEMS.conform(lines)), "order_item_id_src", line_count
    )
    sales = PackedJoin(
        valid_lines, num_line_ranges, {"order_id": headers, "product_id_src": products}
    )
    return (
        sales
        if max(sales.sizes.values(), default=0) <= _MAX_SALES_PER_LINE * LINES_PER_RANGE
        else None
    )


def assign_sales_keys(sales: PackedJoin) -> DataFrame:
    """Return the rows of ``build_packed_sales_join`` with the same keys that ``with_surrogate_keys`` would assign."""
    return _select_sales_columns(
        sales.numbered(
            FACT_SALES.key, [*_BASE_SALES_COLUMNS, "batch_no", "order_batch_no"]
        ),
        FACT_SALES.key,
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep the order lines that qualify as sales and rename their columns to match the star schema."""
    return lines.filter(rules.SELLABLE_LINE).withColumnsRenamed(
        {
            "order_item_id": "order_item_id_src",
            "product_id": "product_id_src",
            "unit_price": "sale_unit_price",
        }
    )


def with_measures(sales: DataFrame) -> DataFrame:
    """Add the sales measures derived from quantity, discount, sale price and cost price."""
    measures = {
        name: expr(formula).cast(LINE_AMOUNT_TYPE)
        for name, formula in FACT_SALES.formulas.items()
    }
    return sales.withColumns(measures)


def build_stock_rows(movements: DataFrame, read_table: TableReader) -> DataFrame:
    """Return one row per valid stock movement that matches the date and product dimensions."""
    return (
        filter_valid_movements(movements)
        .join(_read_key_lookup(read_table, DIM_DATE, "movement_date"), "movement_date")
        .join(
            _read_key_lookup(read_table, DIM_PRODUCT, "product_id_src"),
            "product_id_src",
        )
        .select(*FACT_STOCK.attributes)
    )


def filter_valid_movements(movements: DataFrame) -> DataFrame:
    """Keep receipts and issues with a positive quantity, and pivot the quantity into ``qty_in`` and ``qty_out``."""
    return (
        movements.filter(
            col("movement_type").isin(*rules.MOVEMENT_TYPES) & (col("quantity") > 0)
        )
        .withColumns(
            pivot_measure(
                "movement_type", "quantity", {"qty_in": "IN", "qty_out": "OUT"}
            )
        )
        .withColumnsRenamed(
            {"movement_id": "movement_id_src", "product_id": "product_id_src"}
        )
    )


def budget_rows(
    budget: DataFrame, categories: DataFrame, read_table: TableReader
) -> DataFrame:
    """Return every budget row with its category name and channel key, which are null when unmatched."""
    channels = _read_key_lookup(read_table, DIM_CHANNEL, "channel_name")
    return (
        join_budget_categories(budget, categories)
        .join(channels, "channel_name", "left")
        .select(*FACT_BUDGET.columns)
    )


def join_budget_categories(budget: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category names to the budget and rename its columns to match the star schema."""
    category_names = categories.select("category_id", "category_name")
    renamed = budget.withColumnsRenamed(
        {"month": "month_num", "channel": "channel_name"}
    )
    return renamed.join(category_names, "category_id", "left")


def _resolve_order_keys(orders: DataFrame, read_table: TableReader) -> DataFrame:
    """Resolve date and channel keys for orders with a valid status. The caller resolves the customer key."""
    return (
        ORDERS.conform(orders)
        .filter(col("order_status").isin(*rules.ORDER_STATUSES))
        .join(_read_key_lookup(read_table, DIM_DATE, "order_date"), "order_date")
        .join(_read_key_lookup(read_table, DIM_CHANNEL, "channel"), "channel")
        .withColumnRenamed("batch_no", "order_batch_no")
        .select(*_ORDER_HEADER_COLUMNS, "customer_id")
    )


def _read_dimension_lookups(read_table: TableReader) -> tuple[DataFrame, DataFrame]:
    """Return the customer and product key lookups. The product lookup includes the unit cost."""
    products = _read_key_lookup(
        read_table, DIM_PRODUCT, "product_id_src", "cost_price AS cost_unit_price"
    )
    return _read_key_lookup(read_table, DIM_CUSTOMER, "customer_id"), products


def _assign_id_ranges(df: DataFrame, key: str, size: int) -> tuple[DataFrame, int]:
    num_ranges = compute_task_count(df.sparkSession, size, LINES_PER_RANGE)
    return with_id_ranges(df, key, num_ranges, size), num_ranges


def _select_sales_columns(joined: DataFrame, *extra_columns: str) -> DataFrame:
    return joined.select(
        *_BASE_SALES_COLUMNS,
        greatest("batch_no", "order_batch_no").alias("batch_no"),
        *extra_columns,
    )


def _read_key_lookup(
    read_table: TableReader, dimension: Table, join_key: str, *extra_exprs: str
) -> DataFrame:
    """Read a dimension's surrogate and natural keys, aliasing the natural key to the fact source's ``join_key``."""
    return read_table(dimension).selectExpr(
        dimension.key, f"{dimension.natural_key} AS {join_key}", *extra_exprs
    )
