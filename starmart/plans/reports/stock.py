"""Stock reports: monthly balances and reconciliation of stock issues against sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, lead, zeroifnull

from starmart.functions.dates import month_start
from starmart.model.rules import FULFILLED_STATUSES
from starmart.operators.combine import drill_across
from starmart.plans.star.views import open_star
from starmart.runtime.scratch import checkpointed


def stock_balance_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Return month-end stock per product and warehouse, from its first movement to the latest month in the fact.

    Movements are pre-aggregated by month, which bounds each window partition by the number of calendar months.
    Closing balances are then forward-filled across months with no movements.
    """
    movements = open_star(spark, location).stock(
        "product_id_src", "warehouse", "date_actual", "qty_in", "qty_out"
    )
    monthly_groups = movements.groupBy(
        col("product_id_src").alias("product_id"),
        "warehouse",
        month_start("date_actual").alias("active_month"),
    )
    monthly_totals = checkpointed(
        monthly_groups.agg(
            F.sum("qty_in").alias("qty_in"), F.sum("qty_out").alias("qty_out")
        )
    )
    latest_month = monthly_totals.agg(F.max("active_month")).scalar()

    window = Window.partitionBy("product_id", "warehouse").orderBy("active_month")
    balances = monthly_totals.withColumns(
        {
            "closing_qty": F.sum(col("qty_in") - col("qty_out")).over(window),
            "quiet_until": coalesce(
                add_months(lead("active_month").over(window), -1), latest_month
            ),
        }
    )
    filled = balances.withColumn(
        "stock_month",
        expr("explode(sequence(active_month, quiet_until, INTERVAL 1 MONTH))"),
    )
    return filled.selectExpr(
        "product_id",
        "warehouse",
        "stock_month",
        *(
            f"if(stock_month = active_month, {name}, 0) AS {name}"
            for name in ("qty_in", "qty_out")
        ),
        "closing_qty",
    )


def stock_vs_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return units sold, received and issued per product and month, with the variance between issued and sold."""
    star = open_star(spark, location)
    facts = [
        star.sales(
            "product_id_src", "date_actual", "quantity", statuses=FULFILLED_STATUSES
        ),
        star.stock("product_id_src", "date_actual", "qty_in", "qty_out"),
    ]
    grain = {
        "product_id": col("product_id_src"),
        "activity_month": month_start("date_actual"),
    }
    measures = {"units_sold": "quantity", "qty_in": "qty_in", "qty_out": "qty_out"}
    totals = drill_across(
        [fact.withColumns(grain) for fact in facts],
        list(grain),
        *(zeroifnull(F.sum(measure)).alias(name) for name, measure in measures.items()),
    )
    return totals.withColumn("unexplained_qty", col("qty_out") - col("units_sold"))
