from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from starmart.operators.ranking import (
    number_rows,
    number_stored_rows,
    with_running_total,
    sort_with_salt,
)
from starmart.runtime.literals import create_literal_df
from tests.support.spark import largest_task_share, collect_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_in_sort_order(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (rng.choice([None, *range(40)]), rng.choice([None, "a", "B", "é"]))
        for _ in range(500)
    ]
    df = create_literal_df(spark, rows, "id int, name string").repartition(partitions)
    expected = [
        (row_number, *row) for row_number, row in enumerate(collect_sorted(df), 1)
    ]
    assert collect_sorted(number_rows(df, "key", ["id", "name"])) == expected
    assert collect_sorted(number_stored_rows(df, "key", ["id", "name"])) == expected


def test_number_rows_supports_custom_start_and_step(spark):
    numbered_df = number_rows(
        spark.range(3), "key", [desc("id")], start=2**40, step=-10
    )
    assert collect_sorted(numbered_df) == [(2**40 - 20, 0), (2**40 - 10, 1), (2**40, 2)]


def test_tie_breaking_is_independent_of_partitioning(spark):
    df = spark.range(300).selectExpr("id % 3 AS tied", "id")
    first, second = (
        collect_sorted(number_rows(df.repartition(n), "key", ["tied"])) for n in (2, 5)
    )
    assert first == second


@pytest.mark.parametrize("number", [number_rows, number_stored_rows])
def test_numbering_distributes_duplicate_rows_across_tasks(spark, number):
    numbered_df = number(
        spark.range(0, 8000, 1, 16).selectExpr("if(id % 2 = 0, 7, id) AS id"),
        "key",
        ["id"],
    )
    assert collect_sorted(numbered_df, "key") == [(key,) for key in range(1, 8001)]
    assert largest_task_share(numbered_df) < 0.25


def test_salted_sort_balances_skewed_keys(spark):
    sorted_df = sort_with_salt(
        spark.range(0, 8000, 1, 2).selectExpr("if(id % 10 = 0, id, 0) AS gap", "id"),
        [desc("gap")],
    )
    gaps = [gap for gap, _ in collect_rows(sorted_df)]
    assert gaps == sorted(gaps, reverse=True)
    assert largest_task_share(sorted_df) < 0.25


def test_running_totals_accumulate_across_range_partitions(spark):
    amounts = [
        Decimal(cents) / 100
        for cents in random.Random(0).choices(range(-500, 5000), k=400)
    ]
    df = create_literal_df(spark, enumerate(amounts), "id int, amount decimal(10,2)")
    expected = [
        (n, amounts[n], n + 1, running_total, sum(amounts))
        for n, running_total in enumerate(accumulate(amounts))
    ]
    assert collect_sorted(with_running_total(df, "amount", ["id"])) == expected


def test_handles_empty_input(spark):
    assert number_rows(spark.range(0), "key", ["id"]).isEmpty()
    assert with_running_total(spark.range(0), "id", ["id"]).isEmpty()
