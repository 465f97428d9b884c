"""All addresses and credentials in these tests are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from starmart.llm.personal_data import redact_personal_data
from starmart.llm.secret_scan import (
    find_credentials_by_rule,
    fit_secret_model,
    redact_secrets,
)
from starmart.llm.spans import redact_spans
from tests.llm.samples import make_df_with_conflicting_columns
from tests.support.spark import collect_rows, collect_sorted, get_physical_plan
from tests.support.sql import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

SPANS_SCHEMA = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"


def mask_with_reference(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, offset = [], 0
    for start, kind, end in sorted((start, kind, end) for kind, start, end in spans):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


def test_redaction_matches_reference_implementation(spark):
    rng = Random(1)
    cases = [
        ("", []),
        (
            "é😀 x" * 50_000,
            [("a", start, start + 1) for start in range(0, 200_000, 10)],
        ),
    ]
    for num_spans in list(range(5)) * 60:
        spans = [
            (rng.choice("ab"), *sorted(rng.sample(range(13), 2)))
            for _ in range(num_spans)
        ]
        cases.append(("".join(rng.choices("x é😀\n\ufeff", k=12)), spans))
    rows = [
        (-2, None, []),
        (-1, "clean", None),
        *((doc_id, *case) for doc_id, case in enumerate(cases)),
    ]
    redacted_df = spark.createDataFrame(rows, SPANS_SCHEMA).select(
        "doc_id", redact_spans("text", "spans").alias("text")
    )
    assert [text for _, text in collect_sorted(redacted_df)] == [
        None,
        "clean",
        *(mask_with_reference(*case) for case in cases),
    ]


def test_redacts_personal_data_independently_per_row(spark):
    cases = [
        (1, "to a@b.example!", "to [EMAIL]!"),
        (1, "é 10.0.0.1", "é [IP]"),
        (None, None, None),
        (2, "", ""),
    ]
    docs_df = make_df_with_conflicting_columns(
        spark, [(doc_id, text) for doc_id, text, _ in cases * 2]
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns and "Python" not in get_physical_plan(
        redacted_df
    )
    assert_same_rows(
        collect_rows(redacted_df),
        collect_rows(
            make_df_with_conflicting_columns(
                spark, [(doc_id, text) for doc_id, _, text in cases * 2]
            )
        ),
    )


def test_redacts_secrets(spark):
    docs_df = make_df_with_conflicting_columns(
        spark,
        [(1, f"é token={'0f' * 16} and AKIA{'X' * 16}."), (2, None), (3, "plain")],
    )
    model = fit_secret_model(find_credentials_by_rule(docs_df), docs_df)
    expected_df = make_df_with_conflicting_columns(
        spark, [(1, "é [ASSIGN] and [ACCESS]."), (2, None), (3, "plain")]
    )
    assert_same_rows(
        collect_rows(redact_secrets(docs_df, model)), collect_rows(expected_df)
    )
    assert (
        redact_secrets(make_df_with_conflicting_columns(spark, []), model).collect()
        == []
    )


def test_handles_empty_input(spark):
    assert (
        redact_personal_data(make_df_with_conflicting_columns(spark, [])).collect()
        == []
    )
