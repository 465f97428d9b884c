"""Strict parsing of CSV records and field values.

Spark's casts are lenient: they accept ``" 7"``, ``"1e3"`` and ``"2025-3"``. Staging must not coerce malformed
input, so each value is first validated against the format for its type.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_NUMBER_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def is_complete_record(line: Column, separator: str = ",", quote: str = '"') -> Column:
    """Check whether a line is a complete record, with every quoted field properly closed."""
    if (separator, quote) != (",", '"'):
        line = translate(line, f'{separator}{quote},"', ',"__')
    return line.rlike(_RECORD_PATTERN)


def split_record(line: Column) -> Column:
    """Split a comma-separated record into fields, or return null if its quoting is malformed.

    A field that starts with a double quote must end with one and escape embedded quotes by doubling them.
    Backslashes are treated as literals. Empty fields, quoted or not, become null.
    """
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = when(~line.contains('"'), split(line, ",", -1)).when(
        is_complete_record(line), raw_fields
    )
    return transform(fields, _parse_field)


def _parse_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_number(text: Column) -> Column:
    """Check whether text is a plain decimal number of any size."""
    return text.rlike(_NUMBER_PATTERN)


def is_valid_for_type(text: Column, sql_type: str) -> Column:
    """Check whether text matches the format and range of ``sql_type``. Return null for null input."""
    if sql_type == "string":
        return when(text.isNotNull(), True)
    matches_format = text.rlike(rf"\A{_get_type_patterns(sql_type).any_value}\z")
    return when(matches_format, text.try_cast(sql_type).isNotNull()).when(
        text.isNotNull(), False
    )


def all_pass_fast_type_check(column_types: Mapping[str, str]) -> Column:
    """Check whether each string column is null or matches a conservative pattern that guarantees a valid value.

    This needs one regex match per row and no casts. Only the few rows that fail need ``is_valid_for_type`` per column.
    """
    pattern = " ".join(
        f"(?:{_get_type_patterns(sql_type).safe_value})?"
        for sql_type in column_types.values()
    )
    return array_join(array(*column_types), " ", null_replacement="").rlike(
        rf"\A{pattern}\z"
    )


class _TypePatterns(NamedTuple):
    """Regex patterns for all well-formed values of a type, and for a subset guaranteed to be in range."""

    any_value: str
    safe_value: str


def _get_type_patterns(sql_type: str) -> _TypePatterns:
    if max_safe_digits := {"int": 9, "bigint": 18}.get(sql_type):
        return _TypePatterns(r"-?\d+", rf"-?\d{{1,{max_safe_digits}}}")
    if sql_type == "date":
        return _TypePatterns(
            r"(?!0000)\d{4}-\d\d-\d\d",
            r"[12]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])",
        )
    if decimal_match := re.fullmatch(r"decimal\((\d+),([1-9]\d*)\)", sql_type):
        precision, scale = map(int, decimal_match.groups())
        fraction = rf"(?:\.\d{{1,{scale}}})?"
        return _TypePatterns(
            rf"-?\d+{fraction}", rf"-?\d{{1,{precision - scale}}}{fraction}"
        )
    raise ValueError(f"No CSV notation is defined for the type {sql_type}.")
