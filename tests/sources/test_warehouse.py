from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from starmart.model.table import DerivedColumn, Table
from starmart.runtime.literals import create_literal_df
from starmart.runtime.session import configured
from starmart.sources.warehouse import Warehouse
from tests.support.spark import list_data_files, collect_sorted

NAMES = Table(
    "warehouse",
    "names",
    {"id": "bigint", "name": "string"},
    (DerivedColumn("tens", "int", "id DIV 10"),),
    "tens",
)
INITIAL_ROWS = [(1, "a"), (2, "b"), (11, "c")]


@pytest.fixture
def store(spark, tmp_path):
    warehouse = Warehouse.at(spark, tmp_path)
    assert (
        warehouse.replace(NAMES, create_literal_df(spark, INITIAL_ROWS, NAMES.ddl)) == 3
    )
    return warehouse


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    warehouse = Warehouse.at(spark, tmp_path)
    warehouse.create(NAMES)
    assert warehouse.read(NAMES).dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("tens", "int"),
    ]
    assert warehouse.next_key(NAMES) == 1


def test_create_preserves_existing_rows(store):
    store.create(NAMES)
    assert collect_sorted(store.contents(NAMES)) == INITIAL_ROWS
    assert (store.partitions(NAMES), store.next_key(NAMES)) == ([0, 1], 12)


def test_append_resolves_columns_by_name(spark, store):
    assert (
        store.append(
            NAMES,
            create_literal_df(
                spark, [("d", True, 3)], "name string, extra boolean, id int"
            ),
        )
        == 1
    )
    assert (3, "d") in collect_sorted(store.contents(NAMES))
    with pytest.raises(AnalysisException, match="name"):
        store.append(NAMES, spark.range(1))


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, store):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        store.replace(NAMES, create_literal_df(spark, [(25, "z")], NAMES.ddl))
    assert collect_sorted(store.contents(NAMES)) == [(25, "z")]


def test_upsert_does_not_rewrite_unaffected_partitions(spark, store):
    original_files = list_data_files(store, NAMES, "tens=1")
    for _ in range(2):
        store.upsert(
            NAMES,
            create_literal_df(spark, [(2, None), (3, "new"), (30, "far")], NAMES.ddl),
            ["id"],
        )
    assert collect_sorted(store.contents(NAMES)) == [
        (1, "a"),
        (2, None),
        (3, "new"),
        (11, "c"),
        (30, "far"),
    ]
    assert list_data_files(store, NAMES, "tens=1") == original_files


def test_rewrite_clears_partitions_without_replacement_rows(store):
    store.rewrite_partitions(NAMES, [0, 1], store.read(NAMES).filter("id = 2"))
    assert collect_sorted(store.contents(NAMES)) == [(2, "b")]


def test_failed_rewrite_preserves_existing_rows(store):
    with pytest.raises(SparkRuntimeException, match="broken"):
        store.rewrite_partitions(
            NAMES,
            [0, 1],
            store.read(NAMES).selectExpr("id", "string(raise_error('broken')) AS name"),
        )
    assert collect_sorted(store.contents(NAMES)) == INITIAL_ROWS
