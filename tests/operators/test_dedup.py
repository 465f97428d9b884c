from __future__ import annotations

from collections import Counter
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators.dedup import Descending, keep_first, mark_first
from starmart.runtime.literals import create_literal_df
from tests.support.spark import largest_task_share, collect_rows

ROWS = st.lists(
    st.tuples(
        st.none() | st.integers(0, 3),
        st.none() | st.sampled_from(["", "a", "B", "é", "￮", "😀"]),
        st.none()
        | st.sampled_from([date(1969, 12, 31), date(2025, 1, 1), date(2025, 1, 2)]),
    ),
    max_size=30,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(ROWS, st.integers(1, 4))
def test_keep_first_and_mark_first_select_first_row_in_sort_order(
    spark, rows, num_partitions
):
    def sort_key(row):
        _, name, day = row
        return day is None, -day.toordinal() if day else 0, name is None, name or ""

    expected = Counter(
        min((row for row in rows if row[0] == key), key=sort_key)
        for key in {row[0] for row in rows}
    )
    df = create_literal_df(spark, rows, "id int, name string, day date").repartition(
        num_partitions
    )
    assert (
        Counter(collect_rows(keep_first(df, ["id"], [Descending("day")]))) == expected
    )

    marked_rows = collect_rows(mark_first(df, ["id"], [Descending("day")], "first"))
    assert Counter(row[:-1] for row in marked_rows if row[-1]) == expected
    assert Counter(row[:-1] for row in marked_rows) == Counter(rows)


def test_descending_order_handles_bigint_boundaries(spark):
    df = create_literal_df(
        spark,
        [(1, -(2**63)), (1, 2**63 - 1), (2, -(2**63)), (2, None)],
        "id int, version bigint",
    )
    assert sorted(collect_rows(keep_first(df, ["id"], [Descending("version")]))) == [
        (1, 2**63 - 1),
        (2, -(2**63)),
    ]


def test_mark_first_distributes_duplicate_rows_across_tasks(spark, as_if_large):
    marked_df = mark_first(
        spark.range(0, 6400, 1, 64).selectExpr("1 AS id", "'same' AS name"),
        ["id"],
        [],
        "first",
    )
    assert marked_df.filter("first").count() == 1
    assert largest_task_share(marked_df) < 0.3
