from __future__ import annotations

from starmart.model.table import Table
from starmart.sources.warehouse import Warehouse
from tests.support.spark import list_data_files, collect_sorted


def test_sequential_ids_and_high_precision_decimals_are_stored_compactly(
    spark, tmp_path
):
    table = Table("warehouse", "amounts", {"id": "bigint", "amount": "decimal(20,2)"})
    df = table.conform(
        spark.range(0, 20_000, 1, 1).selectExpr(
            "id + 4000000000 AS id", "id % 97 - 9.5 AS amount"
        )
    )
    warehouse = Warehouse.at(spark, tmp_path)
    warehouse.replace(table, df)
    assert collect_sorted(warehouse.read(table)) == collect_sorted(df)
    assert (
        sum(file.stat().st_size for file in list_data_files(warehouse, table)) < 20_000
    )
