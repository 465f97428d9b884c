"""Stage the incremental customer and product feeds from raw CSV lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from starmart.model.table import Table
from starmart.plans.ingest.staging_load import replace_staging
from starmart.runtime.threads import run_concurrently
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.exports import FEED_LINES, Exports
from starmart.sources.feed import FEED_ENTITIES, screen_lines
from starmart.sources.screening import get_rejected_rows
from starmart.sources.warehouse import Warehouse

FEED_TABLES = {
    entity: Table(
        "staging",
        f"feed_{entity}",
        {"line_id": "bigint", "batch_no": "int", **table.types},
    )
    for entity, table in FEED_ENTITIES.items()
}
REJECTED_LINES = Table(
    "control",
    "rejected_lines",
    {
        "line_id": "bigint",
        "entity": "string",
        "reason_code": "string",
        "column_name": "string",
        "line_text": "string",
    },
)


def load_customers_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse raw customer lines into a typed staging table and return it. Invalid lines go to a reject file."""
    return _load_entity(
        Exports(spark, source).read(FEED_LINES),
        "customers",
        Warehouse.at(spark, target),
    )


def load_products_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse raw product lines into a typed staging table and return it. Invalid lines go to a reject file."""
    return _load_entity(
        Exports(spark, source).read(FEED_LINES), "products", Warehouse.at(spark, target)
    )


def csv_technical_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write invalid lines and their reject reasons to one CSV per entity, and read them back."""
    warehouse = Warehouse.at(spark, target)
    lines_df = Exports(spark, source).read(FEED_LINES)

    def write_rejects(entity: str) -> str:
        path = warehouse.rejects_path("feed", entity)
        write_csv(
            REJECTED_LINES.conform(get_rejected_rows(screen_lines(lines_df, entity))),
            path,
        )
        return path

    paths = run_concurrently(
        spark, (partial(write_rejects, entity) for entity in FEED_ENTITIES)
    )
    # The CSV reader parses empty fields as null, so restore the empty string for blank source lines.
    return read_csv(spark, paths, REJECTED_LINES.ddl).withColumn(
        "line_text", coalesce("line_text", lit(""))
    )


def _load_entity(lines_df: DataFrame, entity: str, warehouse: Warehouse) -> DataFrame:
    replace_staging(warehouse, {FEED_TABLES[entity]: screen_lines(lines_df, entity)})
    return warehouse.contents(FEED_TABLES[entity])
