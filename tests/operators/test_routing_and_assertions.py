from __future__ import annotations

import pytest

from starmart.errors import CheckFailed
from starmart.operators.assertions import (
    Check,
    check_empty,
    check_unique,
    count_rows,
    enforce_checks,
)
from starmart.operators.routing import split_by_reason, split_rows, with_reason_code
from starmart.runtime.literals import create_literal_df
from tests.support.spark import collect_sorted


@pytest.fixture
def numbers(spark):
    return create_literal_df(spark, [(-2,), (0,), (3,), (None,), (None,)], "n int")


def test_rows_with_null_predicate_are_routed_to_rejects(numbers):
    valid_df, rejected_df = split_rows(numbers, "n > 0")
    assert (collect_sorted(valid_df), collect_sorted(rejected_df)) == (
        [(3,)],
        [(-2,), (0,), (None,), (None,)],
    )


def test_first_matching_rule_sets_reason_code(numbers):
    valid_df, rejected_df = split_by_reason(
        with_reason_code(numbers, {"NEGATIVE": "n < 0", "NOT_POSITIVE": "n <= 0"})
    )
    assert (collect_sorted(valid_df), collect_sorted(rejected_df)) == (
        [(3,), (None,), (None,)],
        [(-2, "NEGATIVE"), (0, "NOT_POSITIVE")],
    )


def test_count_rows_handles_multiple_tables(numbers):
    assert count_rows({"all": numbers, "none": numbers.filter("false")}) == {
        "all": 5,
        "none": 0,
    }


def test_error_message_lists_exactly_the_failed_checks(numbers):
    checks = [
        check_unique("repeats", numbers, ["n"]),
        check_empty("huge", numbers.filter("n > 9")),
        Check("rows", 4, 5),
    ]
    with pytest.raises(CheckFailed) as exc_info:
        enforce_checks(checks)
    assert (
        str(exc_info.value)
        == "Failed checks: repeats (expected 0, found 1); rows (expected 4, found 5)"
    )
