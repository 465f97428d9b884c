"""Assemble multiline CSV records from files that are read in parallel.

A line break inside quotes is part of a value, and whether a line starts inside quotes depends on all preceding lines.
However, a line can only preserve, toggle or set the quote state, and the same holds for any sequence of lines. Each
input split is therefore reduced to one state transition, and the state is then propagated across each file's few splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from starmart.errors import LoadError
from starmart.functions.csv_text import is_complete_record
from starmart.runtime.scratch import spilled

MAX_RECORD_BYTES = 64 << 20

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def assemble_records(lines: DataFrame, separator: str, quote: str) -> DataFrame:
    """Assemble lines (``file``, ``split``, a ``line`` number increasing within the split, ``text``) into records.

    Every line ends up in the ``text`` of exactly one record, and ``opens_file`` marks the first record of a file.
    Raises ``LoadError`` for an unclosed quote or for lines that combine into a malformed record, for example
    when two stray quotes enclose the rows between them.
    """
    lines = spilled(_with_quote_state(lines, separator, quote))
    lines_by_record = _with_record_start(
        lines.filter("starts_inside OR ends_inside")
    ).groupBy("file", "start")
    record_stats = lines_by_record.agg(
        bool_and("ends_inside").alias("unclosed"),
        F.sum(octet_length("text")).alias("bytes"),
        F.max(when(~col("starts_inside"), col("text"))).alias("text"),
    )
    _raise_on_invalid_records(
        record_stats.filter(f"unclosed OR bytes > {MAX_RECORD_BYTES}"),
        "a quote that is never closed, or much too late",
    )

    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))["text"]
    record_text = array_join(sorted_lines, "\n").alias("text")
    multiline_records = spilled(
        lines_by_record.agg(record_text, bool_or("opens_file").alias("opens_file"))
    )
    _raise_on_invalid_records(
        multiline_records.filter(
            ~is_complete_record(strip_carriage_return("text"), separator, quote)
        ),
        "a stray quote that swallows lines",
    )
    single_line_records = lines.filter("NOT (starts_inside OR ends_inside)")
    return single_line_records.select("text", "opens_file").union(
        multiline_records.select("text", "opens_file")
    )


def assemble_single_line_records(lines: DataFrame) -> DataFrame:
    """Return one record per line, with the same schema as ``assemble_records``."""
    return lines.select("text", _is_first_line().alias("opens_file"))


def strip_carriage_return(column: str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(col(column).endswith("\r"), left(column, length(column) - 1)).otherwise(
        col(column)
    )


def _split_window() -> WindowSpec:
    return Window.partitionBy("file", "split").orderBy("line")


def _file_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("split")


def _is_first_line() -> Column:
    return (col("split") == 0) & (row_number().over(_split_window()) == 1)


def _with_quote_state(lines: DataFrame, separator: str, quote: str) -> DataFrame:
    """Add flags for whether each line ``starts_inside`` and ``ends_inside`` a quoted field."""
    text = strip_carriage_return("text")
    quote_lit = lit(quote)
    has_quote = col("text").contains(quote)
    from_outside = has_quote & is_complete_record(
        concat(text, quote_lit), separator, quote
    )
    from_inside = ~has_quote | is_complete_record(
        concat(quote_lit, text, quote_lit), separator, quote
    )
    line_transitions = lines.withColumns(
        {
            "from_outside": from_outside & ~is_complete_record(text, separator, quote),
            "from_inside": from_inside
            & ~(
                has_quote
                & is_complete_record(concat(quote_lit, text), separator, quote)
            ),
        }
    )
    cumulative_df = _accumulate_quote_transitions(line_transitions, _split_window())
    cumulative_df = cumulative_df.withColumns(
        {
            "before_outside": lag("from_outside", default=False).over(_split_window()),
            "before_inside": lag("from_inside", default=True).over(_split_window()),
            "opens_file": _is_first_line(),
        }
    )
    end_states = (
        max_by(column, "line").alias(column)
        for column in ("from_outside", "from_inside")
    )
    splits = _accumulate_quote_transitions(
        cumulative_df.groupBy("file", "split").agg(*end_states), _file_window()
    )
    start_states = splits.select(
        "file",
        "split",
        lag("from_outside", default=False).over(_file_window()).alias("entered"),
    )
    return cumulative_df.join(start_states, ["file", "split"]).selectExpr(
        *lines.columns,
        "opens_file",
        "if(entered, before_inside, before_outside) AS starts_inside",
        "if(entered, from_inside, from_outside) AS ends_inside",
    )


def _accumulate_quote_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose quote state transitions cumulatively over ``window``.

    ``from_outside`` and ``from_inside`` indicate whether a transition ends inside quotes for each starting state.
    """
    sets_state = col("from_outside") == col("from_inside")
    toggle_count = count_if(col("from_outside") & ~sets_state)
    toggles_df = transitions.withColumn(
        "flips", toggle_count.over(window.rowsBetween(*_CUMULATIVE_FRAME))
    )
    parity_offset = last(
        when(sets_state, expr("int(from_outside) + flips")), ignorenulls=True
    )
    return toggles_df.withColumn(
        "anchor", parity_offset.over(window.rowsBetween(*_CUMULATIVE_FRAME))
    ).withColumns(
        {
            "from_outside": expr("(coalesce(anchor, 0) + flips) % 2 = 1"),
            "from_inside": expr("(coalesce(anchor, 1) + flips) % 2 = 1"),
        }
    )


def _with_record_start(lines: DataFrame) -> DataFrame:
    """Add the ``start`` position of each line's record, which may be in an earlier split."""
    record_start = when(~col("starts_inside"), struct("split", "line"))
    last_starts = lines.groupBy("file", "split").agg(F.max(record_start).alias("start"))
    previous_start = (
        F.max("start")
        .over(_file_window().rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried")
    )
    starts_df = lines.withColumn(
        "start",
        F.max(record_start).over(_split_window().rowsBetween(*_CUMULATIVE_FRAME)),
    )
    joined_df = starts_df.join(
        last_starts.select("file", "split", previous_start), ["file", "split"]
    )
    return joined_df.withColumn("start", coalesce("start", "carried"))


def _raise_on_invalid_records(invalid_df: DataFrame, reason: str) -> None:
    if row := invalid_df.select("file", left("text", lit(80))).first():
        raise LoadError(
            f"{row[0]} has {reason}, at {row[1]!r}. Mend it, or turn multiline off to reject that line."
        )
