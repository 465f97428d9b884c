"""Join staged order lines to orders and products with a bounded number of lines per task.

Spark sizes tasks by compressed bytes. Order lines compress so well that a single task would have to sort and
aggregate millions of them in memory, and even more when a popular product skews the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.model.tables import ORDER_ITEMS, ORDERS, PRODUCTS
from starmart.operators.joins import salted_join, allow_skew_split
from starmart.operators.sizing import has_hot_id, find_hot_keys, compute_task_count
from starmart.sources.staging import Staging

LINES_PER_TASK = 500_000


def make_line_joiner(
    staging: Staging, lines: DataFrame, line_id: str
) -> Callable[..., DataFrame]:
    """Return a function that joins a table to ``lines``, or a DataFrame derived from it, on one of its keys.

    The join is salted unless the input is small or a line, order or product id is heavily duplicated. Only Spark's
    own skew handling can split such an id, so both cases use a regular join.
    """
    spark = lines.sparkSession
    line_count = staging.order_items.count()
    id_dfs = (
        staging.read(table).select(table.key)
        for table in (ORDER_ITEMS, ORDERS, PRODUCTS)
    )
    skip_salting = line_count <= LINES_PER_TASK or has_hot_id(*id_dfs)

    def join_lines(
        left: DataFrame, right: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        if skip_salting:
            return allow_skew_split(left.join(right, key, how), key)
        num_tasks = compute_task_count(spark, line_count, LINES_PER_TASK)
        hot_keys = find_hot_keys(lines, key)
        return allow_skew_split(
            salted_join(
                left, right, key, how, tasks=num_tasks, hot=hot_keys, by=line_id
            ),
            key,
        )

    return join_lines
