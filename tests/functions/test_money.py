from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from starmart.functions.money import (
    extended_amount,
    line_net_amount,
    percentage,
    ratio,
    total,
    sum_or_zero,
)
from starmart.runtime.literals import create_literal_df
from tests.support.spark import collect_rows

CENTS = st.integers(-(10**13), 10**13) | st.integers(-3000, 3000)


def make_amounts_df(spark, cents):
    rows = [(Decimal(part) / 100, Decimal(whole) / 100) for part, whole in cents]
    return create_literal_df(spark, rows, "part decimal(38,2), whole decimal(38,2)")


def exact_percentage(part: int, whole: int) -> float | None:
    if whole == 0:
        return None
    tenths = Fraction(1000 * part, whole)
    return math.copysign(math.floor(abs(tenths) + Fraction(1, 2)) / 10, tenths)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=20, max_size=60))
@example([(1, 2000), (-1, 2000), (3, -2000), (10**10 - 1, 2 * 10**13), (5, 0), (0, 5)])
def test_percentage_is_exact_and_rounds_half_away_from_zero(spark, cents):
    actual = collect_rows(
        make_amounts_df(spark, cents).select(percentage("part", "whole"))
    )
    assert actual == [(exact_percentage(*pair),) for pair in cents]


def test_equal_fractions_give_equal_ratios(spark):
    actual = collect_rows(
        make_amounts_df(spark, [(10, 30), (70, 210), (1, 3), (1, 0)]).select(
            ratio("part", "whole")
        )
    )
    assert actual == [(1 / 3,), (1 / 3,), (1 / 3,), (None,)]


def test_maximum_line_amount_preserves_precision(spark):
    price = Decimal("99999999.99")
    line_df = create_literal_df(
        spark,
        [(2**31 - 1, price, -price)],
        "quantity int, unit_price decimal(10,2), discount_amount decimal(10,2)",
    )
    assert collect_rows(line_df.select(extended_amount(), line_net_amount())) == [
        ((2**31 - 1) * price, 2**31 * price)
    ]


def test_sums_on_empty_input(spark):
    assert collect_rows(
        make_amounts_df(spark, []).agg(total("part"), sum_or_zero("part"))
    ) == [(None, 0)]
