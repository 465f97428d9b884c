from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.operators.combine import drill_across
from starmart.operators.joins import (
    flag_matches,
    lookup,
    semi_join,
    find_orphans,
    semi_join_history,
    filter_new_rows,
    upsert_rows,
)
from starmart.runtime.literals import create_literal_df
from starmart.runtime.session import configured
from tests.support.spark import collect_sorted, get_physical_plan


@pytest.fixture
def children(spark):
    return create_literal_df(spark, [(1,), (1,), (2,), (3,), (None,)], "id int")


@pytest.fixture
def parents(spark):
    return create_literal_df(
        spark,
        [(1, "b", 1), (1, "a", 2), (2, None, 1), (None, "x", 1)],
        "id int, name string, age int",
    )


def test_null_keys_are_orphans_and_duplicate_parents_do_not_fan_out(children, parents):
    assert collect_sorted(semi_join(children, parents, "id")) == [(1,), (1,), (2,)]
    assert collect_sorted(find_orphans(children, parents, "id")) == [(3,), (None,)]
    assert (
        collect_sorted(flag_matches(children, parents, "id", "known"), "known")
        == [(False,)] * 2 + [(True,)] * 3
    )


def test_lookup_distinguishes_unmatched_key_from_null_value(children, parents):
    enriched_df = lookup(
        children,
        parents,
        ["id"],
        {"label": "name"},
        defaults={"label": "?"},
        found="found",
    )
    assert collect_sorted(enriched_df) == [
        (1, True, "a"),
        (1, True, "a"),
        (2, True, None),
        (3, False, "?"),
        (None, False, "?"),
    ]


def test_lookup_applies_order_by_and_drops_unmatched_rows(children, parents):
    enriched_df = lookup(
        children, parents, ["id"], {"label": "name"}, order_by=["age"], drop_misses=True
    )
    assert collect_sorted(enriched_df) == [(1, "b"), (1, "b"), (2, None)]


def test_lookup_supports_composite_key(spark, parents):
    keys_df = create_literal_df(spark, [(1, 1), (1, 2), (1, None)], "id int, age int")
    assert collect_sorted(
        lookup(keys_df, parents, ["id", "age"], {"name": "name"}), "name"
    ) == [("a",), ("b",), (None,)]


def test_strict_lookup_fails_only_on_matched_duplicate_keys(children, parents):
    def strict_lookup(df):
        return lookup(df, parents, ["id"], {"label": "name"}, fail_on_multiple=True)

    assert collect_sorted(strict_lookup(children.filter("id > 1"))) == [
        (2, None),
        (3, None),
    ]
    with pytest.raises(SparkRuntimeException, match="several rows for 1"):
        strict_lookup(children).collect()


def test_filter_new_rows_preserves_duplicates_and_is_null_safe(spark, parents):
    batch_df = create_literal_df(
        spark,
        [(1, "a"), (1, "c"), (1, "c"), (2, None), (3, None)],
        "id int, name string",
    )
    assert collect_sorted(filter_new_rows(batch_df, parents, ["id"])) == [(3, None)]
    assert collect_sorted(filter_new_rows(batch_df, parents, ["id", "name"])) == [
        (1, "c"),
        (1, "c"),
        (3, None),
    ]


def test_semi_join_history_is_exact_for_boundary_ids(spark):
    matching_ids = [-(2**63), -1025, -1, 0, 1023, 1024, 63 * 1024, 2**36 + 5, 2**63 - 1]
    unmatched_ids = [-1024, 1, 5, 1025, 2**36, None]
    history_df = create_literal_df(
        spark, [(row_id,) for row_id in matching_ids + unmatched_ids], "id bigint"
    )
    batch_df = create_literal_df(
        spark, [(row_id,) for row_id in [*matching_ids, 0, 77, None]], "id bigint"
    )
    assert collect_sorted(semi_join_history(history_df, batch_df, "id")) == [
        (row_id,) for row_id in matching_ids
    ]


def test_upsert_replaces_entire_rows(spark):
    target_df = create_literal_df(
        spark, [(1, "old"), (2, "old"), (None, "old")], "id int, name string"
    )
    updates_df = create_literal_df(
        spark, [(2, None), (3, "new"), (None, "new")], "id int, name string"
    )
    assert collect_sorted(upsert_rows(target_df, updates_df, ["id"])) == [
        (1, "old"),
        (2, None),
        (3, "new"),
        (None, "new"),
    ]


def test_drill_across_does_not_fan_out(children, parents):
    totals_df = drill_across(
        [children.withColumn("child", lit(1)), parents],
        ["id"],
        F.sum("child"),
        F.sum("age"),
    )
    assert collect_sorted(totals_df) == [
        (1, 2, 3),
        (2, 1, 1),
        (3, 1, None),
        (None, 1, 1),
    ]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize(
    "join",
    [
        lambda left_df, right_df: find_orphans(left_df, right_df, "key"),
        lambda left_df, right_df: flag_matches(left_df, right_df, "key", "known"),
        lambda left_df, right_df: lookup(left_df, right_df, ["key"], {"found": "id"}),
    ],
    ids=["orphans", "flag_matches", "lookup"],
)
def test_hot_key_triggers_skew_join_optimization(spark, as_if_large, join, hot_key):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "hash(id) AS payload"
    )
    joined_df = join(
        skewed_df,
        spark.range(0, 30_000, 2).selectExpr("if(id % 3 = 0, 7, id) AS key", "id"),
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_downstream_aggregation_on_join_key_preserves_skew_join_optimization(
    spark, as_if_large
):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "hash(id) AS payload"
    )
    with configured(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}):
        totals_df = (
            semi_join(skewed_df, skewed_df.filter("key > 0"), "key")
            .groupBy("key")
            .sum("payload")
        )
        totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)
