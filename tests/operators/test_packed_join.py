"""Tests for joins over compressed row batches, using synthetic data."""

from __future__ import annotations

import pytest

from starmart.operators.packed_join import PackedJoin
from starmart.operators.ranking import number_rows, with_id_ranges
from tests.support.spark import collect_sorted

RANGES = 5
COLUMNS = ["id", "note", "owner", "kind", "amount", "weight"]


@pytest.fixture(scope="module")
def rows(spark):
    sparse_ids_df = spark.range(0, 2000, 1, 3).selectExpr(
        "if(id % 97 = 0, NULL, xxhash64(id DIV 2)) AS id",
        "if(id % 13 = 0, NULL, xxhash64(id % 110)) AS owner",
        "if(id % 17 = 0, NULL, id % 2 * (id % 9) - 4) AS kind",
        "CAST(if(id % 5 = 0, NULL, id / 7 - 50) AS decimal(10,2)) AS amount",
    )
    return with_id_ranges(sparse_ids_df, "id", RANGES)


@pytest.fixture(scope="module")
def parents(spark):
    note_expr = "array('', NULL, 'é😀', 'Z', 'a')[id % 7 % 5] AS note"
    return {
        "owner": spark.range(0, 130, 1, 2).selectExpr(
            note_expr, "if(id = 7, NULL, xxhash64(id % 100)) AS owner"
        ),
        "kind": spark.range(0, 10, 1, 2).selectExpr(
            "id % 8 - 4 AS kind", "int(nullif(id, 8)) AS weight"
        ),
    }


def test_rows_and_numbering_match_standard_join_with_sparse_duplicate_and_null_keys(
    rows, parents
):
    expected_df = rows.join(parents["owner"], "owner").join(parents["kind"], "kind")
    packed_join = PackedJoin(rows, RANGES, parents)
    assert packed_join.sizes == dict(expected_df.groupBy("_range").count().collect())
    assert collect_sorted(packed_join.select("weight", "amount")) == collect_sorted(
        expected_df, "weight", "amount"
    )
    assert collect_sorted(packed_join.numbered("key", COLUMNS)) == collect_sorted(
        number_rows(expected_df.select(COLUMNS), "key", COLUMNS)
    )


@pytest.mark.parametrize(
    ("of_rows", "of_kinds"),
    [("false", "true"), ("true", "false"), ("kind IS NULL", "true")],
)
def test_handles_empty_join_result(rows, parents, of_rows, of_kinds):
    packed_join = PackedJoin(
        rows.filter(of_rows),
        RANGES,
        {**parents, "kind": parents["kind"].filter(of_kinds)},
    )
    assert packed_join.sizes == {}
    assert packed_join.numbered("key", COLUMNS).collect() == []
