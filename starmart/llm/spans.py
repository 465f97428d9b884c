"""Column expressions over arrays of spans, each with a ``kind``, a ``start`` and an exclusive ``end``."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    format_string,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)


def of_kinds(spans: str | Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_span_locations(spans: str | Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, without exposing the matched text."""
    locations = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(locations, ",")


def audit_columns(spans: str | Column, rule_kinds: Sequence[str]) -> list[Column]:
    """Return a match count per fixed rule, a model-independent digest of the rule spans, and all span locations."""
    return [
        *(
            size(of_kinds(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_span_locations(of_kinds(spans, rule_kinds)), 256).alias(
            "base_sha256"
        ),
        format_span_locations(spans).alias("spans"),
    ]


def redact_spans(text: str | Column, spans: str | Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans merge into one placeholder with the first span's kind.

    Null text stays null, and a null span array is treated as empty. The text is sliced as fixed-width UTF-32, which
    gives constant-time offset lookups, so the cost is linear regardless of the number of spans.
    """
    spans = coalesce(spans, array())
    # With starts and ends sorted independently, each unredacted segment lies between an end and the next start.
    starts = sort_array(
        arrays_zip(spans["start"].alias("start"), spans["kind"].alias("kind"))
    )
    ends = sort_array(array_append(spans["end"], lit(0).cast("long")))
    utf32_text = encode(make_valid_utf8(text), "UTF-32")

    def redact(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                inputs["wide"],
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = inputs["ends"][index]
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                prev_end <= span["start"],
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        trailing_text = slice_text(
            element_at(inputs["ends"], -1), length(inputs["wide"]) / 4
        )
        return concat(
            array_join(transform(inputs["starts"], render_segment), ""), trailing_text
        )

    precomputed = array(
        struct(utf32_text.alias("wide"), starts.alias("starts"), ends.alias("ends"))
    )
    return transform(precomputed, redact)[0]
