"""The malformed records and values in this file are synthetic test data."""

from __future__ import annotations

import csv
from itertools import product

import pytest
from pyspark.sql.functions import col, struct

from starmart.functions.csv_text import (
    all_pass_fast_type_check,
    is_valid_for_type,
    split_record,
)
from starmart.runtime.literals import create_literal_df


def evaluate(spark, texts, build_expr) -> dict:
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", build_expr(col("text"))).collect())


def parse_fields_strictly(line: str) -> list[str | None] | None:
    try:
        return [
            field or None for field in next(csv.reader([line], strict=True)) or [""]
        ]
    except csv.Error:
        return None


def test_split_record_matches_strict_csv_reader_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\\', repeat=length)
    ]
    assert evaluate(spark, lines, split_record) == {
        line: parse_fields_strictly(line) for line in lines
    }


def test_parses_long_lines_without_truncation(spark):
    quoted = '1,"' + 'é""😀,' * 100_000 + '"'
    wide = '"x",' * 50_000
    fields = evaluate(spark, [quoted, quoted[:-1], wide], split_record)
    assert fields == {
        quoted: ["1", 'é"😀,' * 100_000],
        quoted[:-1]: None,
        wide: ["x"] * 50_000 + [None],
    }


@pytest.mark.parametrize(
    ("sql_type", "good", "bad"),
    [
        (
            "bigint",
            ["0", "-0", "007", "-9223372036854775808"],
            ["9223372036854775808", "+1", " 1", "1\n", "1.0", "٣"],
        ),
        ("int", ["2147483647"], ["2147483648", "1e3", "-"]),
        (
            "decimal(10,2)",
            ["5", "-5.5", "99999999.99", "0000000001"],
            ["100000000", "1.234", "1.", ".5", "1,5"],
        ),
        (
            "date",
            ["2024-02-29", "0001-01-01"],
            ["2025-02-29", "2025-2-3", "2025-01", "0000-01-01", "2025-01-01 "],
        ),
    ],
)
def test_type_validation_checks_format_and_range(spark, sql_type, good, bad):
    results = evaluate(
        spark, [*good, *bad, None], lambda text: is_valid_for_type(text, sql_type)
    )
    assert results == {
        **dict.fromkeys(good, True),
        **dict.fromkeys(bad, False),
        None: None,
    }

    fast_check_results = evaluate(
        spark, [*bad, None], lambda _: all_pass_fast_type_check({"text": sql_type})
    )
    assert fast_check_results == {**dict.fromkeys(bad, False), None: True}


def test_fast_type_check_rejects_invalid_dates(spark):
    dates = [f"2025-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    results = evaluate(
        spark,
        dates,
        lambda text: struct(
            all_pass_fast_type_check({"text": "date"}), is_valid_for_type(text, "date")
        ),
    )
    assert [
        is_valid
        for passes_fast_check, is_valid in results.values()
        if passes_fast_check
    ] == [True] * 12 * 28
