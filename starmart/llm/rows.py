"""Helpers for passing columns through an operator without name collisions, and for filtering and sampling by hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, struct

from starmart.operators.joins import semi_join, find_orphans

_BITMAP_WORDS = 1 << 20


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the packed columns and append ``result_cols``, which replace packed columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def select_one_per_hash(df: DataFrame, hashes: DataFrame, key: str) -> DataFrame:
    """Return one arbitrary row per ``key`` in ``hashes``. Map-side deduplication avoids hot keys in the join."""
    return semi_join(
        _join_bitmap(df, hashes, key, "left_semi").dropDuplicates([key]), hashes, key
    )


def anti_join_by_hash(df: DataFrame, hashes: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is not in ``hashes``. A bitmap prefilter lets most of them skip the shuffle."""
    candidates = _join_bitmap(df, hashes, key, "left_semi")
    return _join_bitmap(df, hashes, key, "left_anti").unionByName(
        find_orphans(candidates, hashes, key)
    )


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` rows with the smallest ``key``, a column of distinct hashes.

    A prefilter limits the sort to about twice that many rows.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(col(key) <= (fraction - 0.5) * 2.0**64)
        .orderBy(key)
        .limit(sample_size)
    )


def _join_bitmap(df: DataFrame, hashes: DataFrame, key: str, how: str) -> DataFrame:
    """Join to a bitmap of ``hashes``. It has at most ``_BITMAP_WORDS`` rows, so it can always be broadcast."""
    word_index = expr(f"pmod(shiftright({key}, 6), {_BITMAP_WORDS})")
    mask = expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = hashes.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        how,
    )
