"""Money arithmetic. Amounts stay exact decimals; only the final quotients are doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, try_mod, when, zeroifnull

from starmart.functions.mapping import as_column
from starmart.model.tables import LINE_AMOUNT_TYPE

TOTAL_TYPE = "decimal(38,2)"


def extended_amount(price: str = "unit_price") -> Column:
    """Return the line quantity multiplied by ``price``."""
    return expr(f"CAST(quantity * {price} AS {LINE_AMOUNT_TYPE})")


def line_net_amount(price: str = "unit_price") -> Column:
    """Return the line amount net of its discount, which applies per line rather than per unit. Nulls propagate."""
    return expr(f"CAST(quantity * {price} - discount_amount AS {LINE_AMOUNT_TYPE})")


def cast_to_total_type(amount: Column | str) -> Column:
    return as_column(amount).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return cast_to_total_type(F.sum(as_column(amount)))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return cast_to_total_type(zeroifnull(F.sum(as_column(amount))))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio of two amounts or counts, or null if either is null or the denominator is 0.

    Both are scaled to whole cents, which doubles represent exactly, so equivalent fractions give identical results.
    """
    dividend, divisor = (
        (cast_to_total_type(operand) * 100).cast("double")
        for operand in (numerator, denominator)
    )
    return try_divide(dividend, divisor)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole`` rounded half away from zero to one decimal, or null if ``whole`` is null or 0.

    The remainder is subtracted first to make the division exact, because dividing directly would cause double rounding.
    """
    part = cast_to_total_type(part)
    whole = cast_to_total_type(whole)
    dividend = F.abs(part) * 2000 + F.abs(whole)
    divisor = F.abs(whole) * 2
    tenths = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return (when((part < 0) != (whole < 0), -tenths).otherwise(tenths) / 10).cast(
        "double"
    )
