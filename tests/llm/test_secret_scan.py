"""All credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re
import string
from itertools import product
from random import Random

import pytest

from starmart.llm.automata import infer_automaton
from starmart.llm.queries import document_secrets
from starmart.llm.secret_scan import (
    find_credentials_by_rule,
    fit_secret_model,
    scan_secrets,
)
from tests.llm.samples import make_df_with_conflicting_columns, generate_text
from tests.support.spark import collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")

REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]


def scan_with_reference_rules(text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    )
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(REFERENCE_RULES))
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def vendor_key(random: Random) -> str:
    return "zq_live_" + "".join(
        random.choices(string.ascii_letters + string.digits, k=24)
    )


def licence_key(random: Random) -> str:
    return "-".join(
        "".join(random.choices(string.ascii_uppercase + string.digits, k=5))
        for _ in range(5)
    )


def test_rule_spans_match_reference_regexes(spark, tmp_path):
    random = Random(1)
    fragments = [
        "ToKen",
        "toKen",
        "api_key",
        '"',
        " ",
        "=",
        ":",
        "AKIA",
        "ABCD12",
        "0123456789abcdef",
        "x",
        "😀",
        "\n",
    ]
    texts = ["".join(random.choices(fragments, k=25)) for _ in range(600)]
    texts += [None, "", "ab" * 1_500_000 + " passwd:'12345678'", texts[0]]
    make_df_with_conflicting_columns(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted(document_secrets(spark, str(tmp_path)))
    assert [row[1:5] for row in actual] == [
        scan_with_reference_rules(text or "") for text in texts
    ]
    assert all(
        sum(row[column_index] for row in actual) > 5 for column_index in (1, 2, 3)
    )


def test_learned_formats_detect_unseen_credentials_without_false_positives(spark):
    random = Random(2)
    examples = [
        (generate_key.__name__, generate_key(random))
        for generate_key in (vendor_key, licence_key)
        for _ in range(300)
    ]
    examples += [
        (None, "x" * 20),
        ("vendor_key", None),
        ("rare", "y" * 20),
        examples[0],
    ]
    injected_secrets = [
        (generate_key.__name__, generate_key(random))
        for generate_key in (vendor_key, licence_key)
        for _ in range(20)
    ]
    non_secrets = [
        "state-of-the-art-lamp-shades",
        "well-known-out-of-the-box-way",
        "DONAUDAMPFSCHIFFFAHRTSKAPITAN",
    ]
    texts = [
        f"é {secret}, {generate_text(random, 900)}" for _, secret in injected_secrets
    ] + [" ".join(non_secrets), None]
    docs_df = make_df_with_conflicting_columns(spark, [(None, text) for text in texts])
    model = fit_secret_model(
        make_df_with_conflicting_columns(
            spark, examples, "format string, secret string"
        ),
        docs_df,
        examples_per_format=200,
    )
    assert [(fmt.name, fmt.prefix) for fmt in model.formats] == [
        ("licence_key", ""),
        ("vendor_key", "zq_live_"),
    ]
    spans_df = scan_secrets(docs_df, model).selectExpr("inline(spans)")
    assert collect_sorted(spans_df, "format", "secret", "kind", "start") == sorted(
        (*secret, "format", 2) for secret in injected_secrets
    )


@pytest.mark.parametrize(
    ("usual", "rare"), [(range(8, 16), []), ([32], [12, 20, 200, 3000])]
)
def test_detects_credentials_of_every_labelled_length(spark, usual, rare):
    random = Random(4)

    def generate_key(length: int) -> str:
        # Synthetic credential for testing.
        return "Zq7_" + "".join(
            random.choices(string.ascii_letters + string.digits, k=length - 4)
        )

    examples = [
        ("key", generate_key(length))
        for length in (*random.choices(usual, k=2000), *rare)
    ]
    injected_secrets = [
        generate_key(length) for length in (*usual, *rare) for _ in range(3)
    ]
    docs_df = make_df_with_conflicting_columns(
        spark,
        [
            (None, f"{generate_text(random, 900)} {secret}.")
            for secret in injected_secrets
        ],
    )
    model = fit_secret_model(
        make_df_with_conflicting_columns(
            spark, examples, "format string, secret string"
        ),
        docs_df,
        examples_per_format=100,
    )
    detected_secrets = [
        secret
        for (secret,) in collect_sorted(
            scan_secrets(docs_df, model).selectExpr("inline(spans)"), "secret"
        )
    ]
    assert len(detected_secrets) == len(
        injected_secrets
    ) and detected_secrets == sorted(injected_secrets)


def test_handles_empty_input(spark):
    docs_df = make_df_with_conflicting_columns(spark, [])
    model = fit_secret_model(find_credentials_by_rule(docs_df), docs_df)
    assert model.formats == () and scan_secrets(docs_df, model).collect() == []


def test_state_merging_infers_cyclic_automaton():
    random = Random(3)
    automaton = infer_automaton(
        ([1, 2] * int(random.expovariate(0.7)) for _ in range(2000)), symbols=3
    )
    assert len(automaton.successors) == 2
    assert automaton.log_likelihood([1, 2] * 30) > automaton.log_likelihood([2, 2, 2])
    sequences = (
        symbols for length in range(13) for symbols in product((1, 2), repeat=length)
    )
    assert sum(
        2 ** automaton.log_likelihood(symbols) for symbols in sequences
    ) == pytest.approx(1, abs=0.02)
