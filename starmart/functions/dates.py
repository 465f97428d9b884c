"""Calendar attributes of a date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    make_date,
    month,
    quarter,
    trunc,
    weekday,
    year,
)

from starmart.functions.mapping import case_when

# Month numbers by season.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}


def date_key(day: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def month_name(month_num: Column | str) -> Column:
    """Return the full English name for a month number (1-12)."""
    return date_format(make_date(lit(2000), month_num, lit(1)), "MMMM")


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def season(day: Column | str) -> Column:
    return case_when(
        (name, month(day).isin(*months)) for name, months in SEASONS.items()
    )


# Expressions that derive each date dimension column from the date. Days of the week run from 0 (Sunday) to 6.
DATE_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_key": date_key,
    "date_actual": lambda day: day,
    "year": year,
    "quarter": quarter,
    "month_num": month,
    "month_name": lambda day: date_format(day, "MMMM"),
    "day_num": dayofmonth,
    "day_name": lambda day: date_format(day, "EEEE"),
    "day_of_week": lambda day: dayofweek(day) - 1,
    "is_weekend": lambda day: weekday(day) >= 5,
    "season": season,
}
