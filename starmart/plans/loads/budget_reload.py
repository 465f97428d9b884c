"""Reload only the budget data of an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from starmart.errors import LoadError
from starmart.functions.money import total
from starmart.model.rules import REVENUE_STATUSES
from starmart.model.tables import (
    BUDGET,
    CATEGORIES,
    DIM_CHANNEL,
    FACT_BUDGET,
    FACT_SALES,
)
from starmart.operators.combine import drill_across
from starmart.plans.ingest.staging_load import replace_staging
from starmart.plans.quality.ledger import is_quarantine_enabled, refresh_quarantine
from starmart.plans.star.build import replace_fact_budget
from starmart.runtime.scratch import checkpointed, scratch_scope
from starmart.sources.csv_files import STANDARD_CSV, CsvFormat, read_export
from starmart.sources.staging import Staging
from starmart.sources.warehouse import Warehouse

_BUDGET_GRAIN = ["year", "month_num", "channel_key"]


def reload_budget(
    spark: SparkSession, path: str, target: str, csv: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Overwrite the budget staging and fact tables from one CSV export, using the stored categories and channels.

    Returns the new budget by month and channel, compared with the previous budget and completed sales. The existing
    budget is unchanged if the export is missing a column or the warehouse is missing its category or channel table.
    """
    warehouse = Warehouse.at(spark, target)
    if missing_tables := [
        str(table) for table in (CATEGORIES, DIM_CHANNEL) if not warehouse.exists(table)
    ]:
        raise LoadError(
            f"{warehouse.location} lacks {' and '.join(missing_tables)}; run a full load first."
        )
    with scratch_scope(spark):
        export_df = read_export(spark, path, BUDGET, csv)
        warehouse.create(FACT_BUDGET, FACT_SALES)
        grouped_budget = warehouse.read(FACT_BUDGET).groupBy(_BUDGET_GRAIN)
        previous_df = checkpointed(
            grouped_budget.agg(total("budget_amount").alias("previous"))
        )
        replace_staging(warehouse, {BUDGET: export_df})
    replace_fact_budget(warehouse, Staging(warehouse.read))
    if is_quarantine_enabled(warehouse):
        refresh_quarantine(warehouse, [BUDGET])
    return _compare_budgets(warehouse, previous_df)


def _compare_budgets(warehouse: Warehouse, previous_df: DataFrame) -> DataFrame:
    sales_df = warehouse.read(FACT_SALES).filter(
        col("order_status").isin(*REVENUE_STATUSES)
    )
    sales_df = sales_df.withColumns(
        {"year": expr("int(month_key DIV 100)"), "month_num": expr("month_key % 100")}
    )
    budget_df = warehouse.read(FACT_BUDGET).select(
        *_BUDGET_GRAIN, "budget_id", "budget_amount"
    )
    measures = {
        "budget_rows": count("budget_id"),
        "budget_total": total("budget_amount"),
        "previous_total": total("previous"),
        "actual_total": total("net_amount"),
    }
    totals_df = drill_across(
        [budget_df, previous_df, sales_df],
        _BUDGET_GRAIN,
        *(measure.alias(name) for name, measure in measures.items()),
    )
    comparison_df = totals_df.filter("budget_rows > 0").join(
        warehouse.read(DIM_CHANNEL), "channel_key", "left"
    )
    return comparison_df.select(*_BUDGET_GRAIN, "channel_name", *measures)
