"""Join helpers that guard against accidental row fan-out and data skew.

Spark broadcasts a side when its runtime size allows, and otherwise shuffles both sides and splits any skewed
partitions. The only explicit broadcast in this module is for bitmaps of bounded size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
)

from starmart.operators.dedup import Ordering, keep_first

_BITMAP_WORDS = 1 << 20


def allow_skew_split(df: DataFrame, key: str) -> DataFrame:
    """Hide the partitioning by ``key`` from the optimizer so skew join optimization can apply to an adjacent join.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step relies on its
    partitioning. Apply this to an aggregate on the key before joining it, or to a join before aggregating it.
    """
    return df.withColumn(key, greatest(key, key))


def aggregate_by_key(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Return one row per non-null key with the given aggregates, ready to be joined."""
    non_null_df = df.filter(col(key).isNotNull())
    return allow_skew_split(
        (
            non_null_df.groupBy(key).agg(*agg_exprs)
            if agg_exprs
            else non_null_df.select(key).distinct()
        ),
        key,
    )


def semi_join(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``parent_df``."""
    return allow_skew_split(
        df.join(aggregate_by_key(parent_df, key), key, "left_semi"), key
    )


def find_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or missing from ``parent_df``."""
    return allow_skew_split(
        df.join(aggregate_by_key(parent_df, key), key, "left_anti"), key
    )


def find_missing_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys missing from ``parent_df``, using a single key-only shuffle."""
    keys_df = df.select(key, lit(False).alias("_parent")).union(
        parent_df.select(key, lit(True))
    )
    return (
        aggregate_by_key(keys_df, key, bool_or("_parent").alias("_found"))
        .filter("NOT _found")
        .select(key)
    )


def flag_matches(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the key exists in ``parent_df``."""
    parent_keys_df = aggregate_by_key(parent_df, key).withColumn(flag_col, lit(True))
    return allow_skew_split(df.join(parent_keys_df, key, "left"), key).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str,
    *,
    tasks: int,
    hot: Mapping[int | None, int],
    by: str,
) -> DataFrame:
    """Run a salted inner or left join in ``tasks`` partitions, regardless of their compressed size.

    ``hot`` maps each hot key to its number of salt buckets. Left rows are assigned a bucket by hashing column ``by``,
    and that key's rows in ``right_df`` are replicated to every bucket.
    """
    join_keys = [key]
    if hot:
        cases = " ".join(
            f"WHEN {key} <=> {'NULL' if value is None else value} THEN {n}"
            for value, n in hot.items()
        )
        num_buckets = expr(f"CASE {cases} ELSE 1 END")
        left_df = left_df.withColumn("_piece", pmod(F.hash(by), num_buckets))
        right_df = right_df.withColumn(
            "_piece", explode(sequence(lit(0), num_buckets - 1))
        )
        join_keys.append("_piece")
    return (
        left_df.repartition(tasks, *join_keys)
        .join(right_df.repartition(tasks, *join_keys), join_keys, how)
        .drop("_piece")
    )


def join_by_range(
    df: DataFrame, num_ranges: int, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Inner-join a parent table on each key, shuffling ``df`` only once, to the partition given by ``_range``.

    Each range receives the parent rows for its distinct keys, so a hot key in ``df`` causes no skew. This costs one
    extra scan of ``df`` per parent. Evaluate the result under ``copartitioned_joins``.
    """
    joined_df = df.repartitionById(num_ranges, "_range")
    for key, parent_df in parents.items():
        lookup_df = df.select(key, "_range").distinct().join(parent_df, key)
        joined_df = joined_df.join(
            lookup_df.repartitionById(num_ranges, "_range").hint("shuffle_hash"),
            [key, "_range"],
        )
    return joined_df


def flag_candidates(
    df: DataFrame, batch_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag rows whose integer key is in ``batch_df``, without shuffling ``df``. False positives are possible.

    A coarse bitmap marks the spans of 1,024 ids that overlap the batch, and a fine bitmap marks individual ids. Each
    has at most 2**20 words regardless of batch size, so both are always safe to broadcast.
    """
    probes = [
        (
            expr(
                f"pmod(shiftright({key}, {shift + 6}), {_BITMAP_WORDS}) + {level * _BITMAP_WORDS}"
            ),
            expr(f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"),
        )
        for level, shift in enumerate((10, 0))
    ]
    bitmap_entries = array(
        *(struct(word.alias("_word"), bit.alias("_bit")) for word, bit in probes)
    )
    bitmaps_df = broadcast(
        batch_df.select(inline(bitmap_entries))
        .groupBy("_word")
        .agg(bit_or("_bit").alias("_bits"))
    )
    flagged_df = df.withColumn(flag_col, lit(True))
    for word, bit in probes:
        is_candidate = col(flag_col) & (bit.bitwiseAND(coalesce("_bits", lit(0))) != 0)
        flagged_df = flagged_df.join(bitmaps_df, word == col("_word"), "left").select(
            *df.columns, is_candidate.alias(flag_col)
        )
    return flagged_df


def semi_join_history(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join a large history table to a much smaller batch of integer ids without shuffling the full history.

    The history is prefiltered with ``flag_candidates`` before the exact join.
    """
    candidates_df = (
        flag_candidates(history_df, batch_df, key, "_candidate")
        .filter("_candidate")
        .drop("_candidate")
    )
    return semi_join(candidates_df, batch_df, key)


def flag_existing(
    batch_df: DataFrame, history_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col`` indicating whether a batch row's keys already exist in a much larger history table.

    The first key is an integer id and never matches when null. The remaining keys use null-safe equality.
    """
    candidates_df = semi_join_history(
        history_df.select(*keys), batch_df, keys[0]
    ).distinct()
    existing_keys_df = allow_skew_split(candidates_df, keys[0]).select(
        *(col(key).alias(f"_known_{key}") for key in keys)
    )
    join_conditions = [col(key).eqNullSafe(col(f"_known_{key}")) for key in keys[1:]]
    existing_id = col(f"_known_{keys[0]}")
    joined_df = batch_df.join(
        existing_keys_df,
        reduce(and_, join_conditions, col(keys[0]) == existing_id),
        "left",
    )
    return joined_df.select(*batch_df.columns, existing_id.isNotNull().alias(flag_col))


def filter_new_rows(
    batch_df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows that ``flag_existing`` does not find in the history."""
    return (
        flag_existing(batch_df, history_df, keys, "_stored")
        .filter("NOT _stored")
        .drop("_stored")
    )


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all updates plus the existing rows with no matching update. Keys use null-safe equality."""
    update_keys_df = updates_df.select(*(col(key).alias(f"_new_{key}") for key in keys))
    join_conditions = [col(key).eqNullSafe(col(f"_new_{key}")) for key in keys]
    return existing_df.join(update_keys_df, join_conditions, "left_anti").unionByName(
        updates_df
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    column_mapping: Mapping[str, str],
    *,
    order_by: Ordering = (),
    defaults: Mapping[str, object] | None = None,
    found: str | None = None,
    drop_misses: bool = False,
    fail_on_multiple: bool = False,
) -> DataFrame:
    """Add columns from at most one matching row of ``lookup_df``, so duplicate lookup keys cause no fan-out.

    ``column_mapping`` maps each new column to its source in ``lookup_df``, which is deduplicated with ``keep_first``.
    Null keys never match. Unmatched rows get ``defaults``, or are dropped with ``drop_misses``; a null value from a
    matched row stays null. ``found`` names an optional flag column that distinguishes matched from unmatched rows.
    With ``fail_on_multiple``, the job fails when a row looks up a key that is duplicated in ``lookup_df``.
    """
    non_null_df = lookup_df.dropna(subset=list(keys))
    deduped_df = keep_first(non_null_df, keys, order_by)
    if fail_on_multiple:
        deduped_df = deduped_df.join(
            non_null_df.groupBy(*keys).agg(count("*").alias("_matches")), list(keys)
        )
    else:
        deduped_df = deduped_df.withColumn("_matches", lit(1))
    values_df = deduped_df.select(
        *keys,
        "_matches",
        *(col(source).alias(target) for target, source in column_mapping.items()),
    )
    joined_df = df.join(
        allow_skew_split(values_df, keys[0]),
        list(keys),
        "inner" if drop_misses else "left",
    )

    is_matched = col("_matches").isNotNull()
    if fail_on_multiple:
        error_message = concat_ws(" ", lit("The lookup found several rows for"), *keys)
        is_matched = when(col("_matches") > 1, raise_error(error_message)).otherwise(
            is_matched
        )
    value_cols = [
        when(is_matched, col(name)).otherwise((defaults or {}).get(name)).alias(name)
        for name in column_mapping
    ]
    return allow_skew_split(joined_df, keys[0]).select(
        *df.columns, *([is_matched.alias(found)] if found else []), *value_cols
    )
