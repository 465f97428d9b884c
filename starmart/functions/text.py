"""Text normalisation. Trimming removes spaces (U+0020) only; tabs and other whitespace are preserved."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, translate, trim, upper


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_to_null(trim(text))


def normalize_name(text: Column | str) -> Column:
    """Trim and uppercase a free-text name for comparison, preserving accents."""
    return upper(trim(text))


def trim_lower_ascii(text: Column | str) -> Column:
    """Trim the text and lowercase A-Z, leaving non-ASCII letters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
