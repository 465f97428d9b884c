"""Monthly revenue forecasts per channel, as a basis for budgeting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    median,
    month,
    sequence,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from starmart.functions.dates import month_start
from starmart.functions.money import cast_to_total_type
from starmart.model.rules import CHANNELS, REVENUE_STATUSES
from starmart.plans.reports.order_amounts import compute_order_values
from starmart.runtime.literals import create_literal_df
from starmart.sources.staging import open_staging


def revenue_forecast(
    spark: SparkSession,
    location: str,
    history_from: date = date(2024, 1, 1),
    history_months: int = 26,
    horizon: int = 6,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Forecast revenue for the months after the history period, alongside actual revenue to date (0 if none).

    The model multiplies a linear trend per channel by a seasonal index shared across channels. All estimates use
    medians for robustness to outliers such as a mistyped quantity. It is fitted on one row per channel and month.
    """
    order_values = compute_order_values(
        open_staging(spark, location),
        REVENUE_STATUSES,
        channel=col("channel"),
        order_month=month_start("order_date"),
    )
    monthly_revenue = order_values.groupBy("channel", "order_month").agg(
        F.sum("net_amount").alias("net_amount")
    )
    series = (
        create_literal_df(spark, [(channel,) for channel in channels], "channel string")
        .withColumn(
            "step", explode(sequence(lit(0), lit(history_months + horizon - 1)))
        )
        .withColumn("order_month", add_months(month_start(lit(history_from)), "step"))
        .join(monthly_revenue, ["channel", "order_month"], "left")
        .withColumn("actual_revenue", cast_to_total_type("zeroifnull(net_amount)"))
        .withColumn(
            "known",
            when(col("step") < history_months, col("actual_revenue").cast("double")),
        )
    )
    seasonal_df = _with_seasonal_index(_with_trend(series, "known"))
    fitted_df = _with_trend(
        seasonal_df.withColumn("adjusted", try_divide("known", "season")), "adjusted"
    )
    return fitted_df.filter(col("step") >= history_months).selectExpr(
        "channel",
        "order_month",
        "actual_revenue",
        "greatest(trend * season, 0D) AS forecast_revenue",
    )


def _with_seasonal_index(series: DataFrame) -> DataFrame:
    """Add the seasonal index: each calendar month's uncapped median ratio to the trend, or 1 if it has no ratios.

    Any value between the two middle ratios is a valid median, and the one closest to 1 is used. With two years of
    history, a peak in only one year is therefore treated as noise, and a peak in both as seasonality.
    """
    ratio = expr("if(trend > 0 AND known >= 0, known / trend, NULL)")
    ratios = sort_array(
        collect_list(ratio).over(Window.partitionBy(month("order_month")))
    )
    nearest_to_one = "least(greatest(1D, get(ratios, int((size(ratios) - 1) / 2))), get(ratios, int(size(ratios) / 2)))"
    return series.withColumn("ratios", ratios).withColumn(
        "season", expr(nearest_to_one)
    )


def _with_trend(series: DataFrame, value_col: str) -> DataFrame:
    """Add a linear trend per channel, estimating the slope from year-over-year changes to cancel out seasonality."""
    channel_window = Window.partitionBy("channel")
    return (
        series.withColumn(
            "yearly_change",
            col(value_col) - lag(value_col, 12).over(channel_window.orderBy("step")),
        )
        .withColumn(
            "rise",
            zeroifnull(median("yearly_change").over(channel_window)) / 12 * col("step"),
        )
        .withColumn(
            "trend",
            median(col(value_col) - col("rise")).over(channel_window) + col("rise"),
        )
    )
