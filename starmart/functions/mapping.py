"""Value mapping and conditional expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    try_element_at,
    when,
)

Condition = Column | str


def as_column(expression: Column | str) -> Column:
    """Convert a Spark SQL expression string to a Column. Columns are returned unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def holds(condition: Condition) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(as_column(condition), lit(False))


def case_when(
    branches: Iterable[tuple[object, Condition]], default: object = None
) -> Column:
    """Return the value of the first ``(value, condition)`` branch whose condition is true."""
    case_expr = None
    for value, condition in branches:
        case_expr = (F if case_expr is None else case_expr).when(
            as_column(condition), value
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_values(
    code: Column | str, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Map codes to values by exact match. Unmapped codes and nulls fall back to ``default``."""
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup_map, as_column(code)), lit(default))


def pivot_measure(
    pivot_col: str, measure: str, targets: Mapping[str, str]
) -> dict[str, Column]:
    """Build one column per target: ``measure`` where ``pivot_col`` equals the target's code, otherwise 0."""
    return {
        name: when(col(pivot_col) == code, col(measure)).otherwise(0)
        for name, code in targets.items()
    }
