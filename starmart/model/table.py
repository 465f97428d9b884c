"""Classes for declaring a table's schema and partitioning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class DerivedColumn:
    """A metadata column, computed from ``expression`` on write if the input does not include it."""

    name: str
    type: str
    expression: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: layer, name, business columns with their SQL types, and metadata columns.

    The first column is the primary key. ``export_name`` is the table's name in the source system, if it
    differs from ``name``. ``formulas`` define computed business columns, which are evaluated at write
    time to keep them out of shuffles.
    """

    layer: str
    name: str
    types: Mapping[str, str]
    derived: tuple[DerivedColumn, ...] = ()
    partition_by: str | None = None
    export_name: str | None = None
    formulas: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def natural_key(self) -> str:
        """The source system's key column. Applies only to tables with a surrogate key."""
        return self.columns[1]

    @property
    def source_name(self) -> str:
        return self.export_name or self.name

    @property
    def ddl(self) -> str:
        """The business columns as a DDL schema string."""
        return as_ddl(self.types.items())

    @property
    def stored_types(self) -> dict[str, str]:
        return {**self.types, **{column.name: column.type for column in self.derived}}

    @property
    def stored_ddl(self) -> str:
        """All columns as a DDL schema string."""
        return as_ddl(self.stored_types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, computing any missing derived columns."""
        return df.selectExpr(*(self._column(name, df) for name in self.stored_types))

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column so that each task writes a reasonably sized file."""
        if self.partition_by not in df.columns:
            df = df.selectExpr("*", self._column(self.partition_by, df))
        return df.hint("rebalance", self.partition_by)

    def _column(self, name: str, df: DataFrame) -> str:
        default_exprs = {
            **self.formulas,
            **{column.name: column.expression for column in self.derived},
        }
        expr = (
            default_exprs[name]
            if name in default_exprs and name not in df.columns
            else f"`{name}`"
        )
        return f"CAST({expr} AS {self.stored_types[name]}) AS `{name}`"

    def __repr__(self) -> str:
        return f"{self.layer}.{self.name}"


def as_ddl(columns: Iterable[tuple[str, str]]) -> str:
    """Format (name, SQL type) pairs as a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {sql_type}" for name, sql_type in columns
    )
