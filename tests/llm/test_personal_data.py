"""All addresses, numbers and identifiers in these tests are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from starmart.llm.personal_data import LEARNT_PREFIX, find_personal_data
from tests.llm.samples import make_df_with_conflicting_columns, generate_text
from tests.support.spark import collect_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def scan_with_reference_rules(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    valid_spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def test_rule_spans_match_reference_regexes(spark):
    rng = Random(1)
    parts = [
        *"@@..+ -(_a😀\n",
        "x.y",
        "0",
        "17",
        "256",
        "1.2.3",
        "0000000000007",
        "4242 4242-4242",
        "+1 555",
    ]
    texts = ["".join(rng.choices(parts, k=16)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        "",
        None,
    ]
    texts += texts[:50]
    findings = collect_sorted(
        find_personal_data(
            make_df_with_conflicting_columns(spark, list(enumerate(texts))), passes=1
        ).findings
    )
    rule_spans = [
        [span[:3] for span in spans if not span.kind.startswith(LEARNT_PREFIX)]
        for _, spans in findings
    ]
    assert rule_spans == [scan_with_reference_rules(text or "") for text in texts]
    assert {span[0] for spans in rule_spans for span in spans} == set(REFERENCE_RULES)


def test_scans_long_repetitive_texts_without_truncation(spark):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 100_000,
        "a." * 100_000,
        "+1" * 5_000,
    ]
    rows = [(None, f"{prefix}; é someone@mail.example") for prefix in prefixes]
    findings = collect_rows(
        find_personal_data(
            make_df_with_conflicting_columns(spark, rows), passes=1
        ).findings,
        "spans.value",
    )
    assert findings == [(["someone@mail.example"],)] * len(prefixes)


def test_bootstrapping_discovers_new_identifiers_and_patterns(spark):
    rng = Random(2)
    known_phones = [f"+1 555 010 {n:04}" for n in range(400)]
    local_phones = [f"555/01{n:02}" for n in range(40)]
    mentions = [
        *(f"Call us: {number}" for number in known_phones + local_phones),
        *(f"fax {number}" for number in [*local_phones, "777/0001"]),
        *(f"patient P-{n:05}" for n in range(21)),
        *(f"order {n}" for n in range(100_000, 100_100)),
        *[f"order {known_phones[0]} ka"] * 500,
    ]
    texts = [
        mention if mention.endswith("ka") else f"{mention} {generate_text(rng, 9)}"
        for mention in mentions
    ]
    seeds = make_df_with_conflicting_columns(
        spark,
        [*(("record", f"P-{n:05}") for n in range(20)), (None, None)],
        "kind string, value string",
    )
    result = find_personal_data(
        make_df_with_conflicting_columns(spark, list(enumerate(texts))), seeds
    )
    spans = result.findings.selectExpr("inline(spans)").filter("kind != 'phone'")
    expected = {("likely_phone", number) for number in [*local_phones, "777/0001"]}
    expected |= {("likely_record", f"P-{n:05}") for n in range(21)}
    assert set(collect_rows(spans, "kind", "value")) == expected
    assert {("call us _", "phone"), ("fax _", "phone")} <= set(
        collect_rows(result.patterns, "pattern", "kind")
    )


def test_empty_input(spark):
    assert (
        find_personal_data(
            make_df_with_conflicting_columns(spark, [])
        ).findings.collect()
        == []
    )
