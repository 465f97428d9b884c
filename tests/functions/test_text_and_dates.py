from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from starmart.functions.dates import month_name, calendar_months_between
from starmart.functions.mapping import case_when, map_values, pivot_measure
from starmart.functions.text import trim_lower_ascii, blank_to_null, normalize_name
from starmart.model.rules import DEFAULT_CALENDAR, Calendar
from starmart.plans.star.dimensions import build_date_members
from starmart.runtime.literals import create_literal_df
from tests.support.spark import collect_rows


def test_normalization_trims_only_spaces_and_preserves_accents(spark):
    texts = create_literal_df(
        spark, [(" Fès ",), ("\tÉTÉ",), ("  ",), (None,)], "text string"
    )
    assert collect_rows(
        texts.select(
            normalize_name("text"), trim_lower_ascii("text"), blank_to_null("text")
        )
    ) == [
        ("FÈS", "fès", "Fès"),
        ("\tÉTÉ", "\tÉtÉ", "\tÉTÉ"),
        ("", "", None),
        (None, None, None),
    ]


def test_mapping_matches_codes_exactly_and_uses_default_for_nulls(spark):
    codes = create_literal_df(
        spark, [("IN", 5), ("in", 6), (None, 7)], "code string, units int"
    )
    mapped = map_values("code", {"IN": "receipt"}, "other")
    first_match = case_when(
        [("large", "units > 6"), ("coded", "code IS NOT NULL"), ("never", "units > 5")]
    )
    pivoted = pivot_measure("code", "units", {"received": "IN"})["received"]
    assert collect_rows(codes.select(mapped, first_match, pivoted)) == [
        ("receipt", "coded", 5),
        ("other", "coded", 0),
        ("other", "large", 0),
    ]


def test_date_dimension_matches_python_datetime(spark):
    days = build_date_members(spark, DEFAULT_CALENDAR).collect()
    assert (len(days), days[0].date_actual, days[-1].date_actual) == (
        1096,
        date(2024, 1, 1),
        date(2026, 12, 31),
    )
    for (
        date_key,
        day,
        year,
        quarter,
        month,
        month_label,
        day_of_month,
        day_name,
        weekday,
        is_weekend,
        season,
    ) in days:
        assert f"{date_key} {month_label} {day_name} {weekday}" == day.strftime(
            "%Y%m%d %B %A %w"
        )
        assert (year, quarter, month, day_of_month) == (
            day.year,
            (day.month + 2) // 3,
            day.month,
            day.day,
        )
        assert is_weekend == (day_name in ("Saturday", "Sunday"))
        assert season == ("Winter", "Spring", "Summer", "Autumn")[day.month % 12 // 3]


def test_calendar_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Calendar(date(2025, 1, 2), date(2025, 1, 1))


def test_months_between_counts_calendar_month_boundaries(spark):
    year_end = lit(date(2024, 12, 31))
    new_year = lit(date(2025, 1, 1))
    actual = spark.range(1).select(
        calendar_months_between(year_end, new_year),
        calendar_months_between(new_year, year_end),
        month_name(lit(9)),
    )
    assert collect_rows(actual) == [(1, -1, "September")]
