"""Credential detection using fixed regex rules and formats learnt from labelled examples.

A format is a literal prefix followed by a probabilistic automaton over character classes. Every token at least as long
as the shortest labelled credential is a candidate. Its score is the log-likelihood ratio, in bits, between its best
format and a background model of ordinary text fitted on the whole corpus. The scan itself is a column expression and
requires no shuffle.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_substr,
    row_number,
    struct,
    transform,
    xxhash64,
)

from starmart.llm.automata import END, Automaton, infer_automaton, build_markov_chain
from starmart.llm.batches import iter_chunks, map_texts, sanitize_text
from starmart.llm.spans import redact_spans
from starmart.runtime.scratch import scratch_scope, spilled

# Rule name -> (pattern, minimum secret length). The secret is the pattern's only capture group.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
LEARNT_KIND = "format"
MAX_FORMATS, MAX_TREE_STATES = 1000, 200_000
LONG_TOKEN_LENGTH, LONGEST_EXAMPLE = 16, 2048
# Allowed log-likelihood margin below the least likely example: roughly the cost of one unseen transition.
_SURPRISE_BITS = 12

# The automaton alphabet, with symbols numbered from 1. Any other character ends a token.
_CHARACTER_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    "+/",
    "_",
    "-",
)
_NUM_SYMBOLS = len(_CHARACTER_CLASSES) + 1
_BYTE_TO_SYMBOL = bytes(
    next(
        (
            symbol
            for symbol, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        END,
    )
    for byte in range(256)
)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_LONG_TOKEN_PATTERN = f"{_TOKEN_CHARACTER}{{{LONG_TOKEN_LENGTH},}}"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret": pa.string(),
        "format": pa.string(),
        "score": pa.float64(),
    }
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, secret: string, format: string, score: double>>"


@dataclass(frozen=True)
class CredentialFormat:
    name: str
    prefix: str
    shortest: int
    longest: int
    automaton: Automaton
    least_likelihood: float
    longest_drawn: int

    def admits(self, token: str) -> bool:
        """Check that a token has the prefix, is within the labelled length range and meets the likelihood threshold.

        Length bounds are stored separately from the automaton because state merging turns repetition into loops.
        """
        return (
            self.shortest <= len(token) <= self.longest
            and token.startswith(self.prefix)
            and self.comparable_likelihood(token) >= self.least_likelihood
        )

    def comparable_likelihood(self, token: str) -> float:
        """Return the length-adjusted log-likelihood of the token after its prefix.

        Each character lowers the likelihood, so tokens longer than the longest sampled example are scaled to its length.
        """
        suffix = _to_symbols(token[len(self.prefix) :])
        scale = (self.longest_drawn - len(self.prefix) + 1) / (len(suffix) + 1)
        return self.automaton.log_likelihood(suffix) * min(scale, 1)

    def log_likelihood(self, symbols: bytes) -> float:
        """Return the log-likelihood in bits, adjusted for comparison with the background model.

        Prefix characters have probability 1 here, whereas the background model must choose each one from its class.
        """
        prefix_bits = sum(
            math.log2(len(_CHARACTER_CLASSES[symbol - 1]))
            for symbol in symbols[: len(self.prefix)]
        )
        return prefix_bits + self.automaton.log_likelihood(symbols[len(self.prefix) :])


@dataclass(frozen=True)
class SecretModel:
    formats: tuple[CredentialFormat, ...]
    ordinary_text: Automaton

    def best_format(self, token: str) -> tuple[str | None, float | None]:
        """Return the most likely format and its score in bits, or (None, None) if none matches. Break ties by name."""
        matching_formats = [fmt for fmt in self.formats if fmt.admits(token)]
        if not matching_formats:
            return None, None
        symbols = _to_symbols(token)
        best = max(matching_formats, key=lambda fmt: fmt.log_likelihood(symbols))
        return best.name, best.log_likelihood(
            symbols
        ) - self.ordinary_text.log_likelihood(symbols)


def find_credentials_by_rule(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return secrets matched by the fixed rules as labelled examples: ``format`` (the rule name) and ``secret``."""
    spans = map_texts(
        text,
        lambda texts: pa.array(_find_rule_spans(texts), pa.list_(_SPAN_ARROW_TYPE)),
        _SPANS_SCHEMA,
    )
    return docs.select(inline(spans)).selectExpr("kind AS format", "secret")


def fit_secret_model(
    credentials: DataFrame,
    docs: DataFrame,
    text: str = "text",
    examples_per_format: int = 2000,
    min_examples: int = 5,
) -> SecretModel:
    """Fit formats on ``credentials`` (``format``, ``secret``) and a background model on all of ``docs``.

    Each secret contributes its first token of at least ``LONG_TOKEN_LENGTH`` characters, falling back to its longest.
    Nulls and duplicates are dropped. A format requires ``min_examples`` examples, and its prefix and length range are
    computed over all of them. Each automaton is fitted in its own task on the shortest and longest examples plus a hash
    sample of ``examples_per_format``, limited to what fits in a prefix tree of ``MAX_TREE_STATES`` states. Examples are
    truncated to ``LONGEST_EXAMPLE`` characters. If the model has no formats, scans use only the fixed rules.
    """

    def fit_format(examples: pa.Table) -> pa.Table:
        tokens = list(dict.fromkeys(examples.sort_by("place")["token"].to_pylist()))
        prefix = commonprefix(tokens)
        lengths = [len(token) for token in tokens]
        suffixes = [
            _to_symbols(token[len(prefix) :][:LONGEST_EXAMPLE]) for token in tokens
        ]
        cutoff = np.cumsum([len(suffix) for suffix in suffixes]).searchsorted(
            MAX_TREE_STATES, side="right"
        )
        automaton = infer_automaton(suffixes[:cutoff], _NUM_SYMBOLS)
        max_sampled_length = max(
            map(len, examples.filter(pc.field("place") > 0)["token"].to_pylist())
        )
        name = examples["format"][0].as_py()
        fmt = CredentialFormat(
            name,
            prefix,
            min(lengths),
            max(lengths),
            automaton,
            -math.inf,
            max_sampled_length,
        )
        fmt = replace(
            fmt,
            least_likelihood=min(map(fmt.comparable_likelihood, tokens))
            - _SURPRISE_BITS,
        )
        return pa.table(
            {"examples": [len(tokens)], "fitted": [json.dumps(asdict(fmt))]}
        )

    secret_tokens = regexp_extract_all("secret", lit(f"{_TOKEN_CHARACTER}+"), 0)
    longest_token = array_max(
        transform(secret_tokens, lambda x: struct(length(x), x.alias("run")))
    )["run"]
    token = coalesce(
        regexp_substr("secret", lit(_LONG_TOKEN_PATTERN)), longest_token
    ).alias("token")
    with scratch_scope(credentials.sparkSession):
        deduped = spilled(
            credentials.select(col("format").cast("string"), token).dropna().distinct()
        )
        by_format = (
            _sample_per_format(deduped, examples_per_format)
            .union(_get_boundary_tokens(deduped))
            .groupBy("format")
        )
        fitted = by_format.applyInArrow(fit_format, "examples long, fitted string")
        format_rows = (
            fitted.filter(col("examples") >= min_examples)
            .orderBy("fitted")
            .limit(MAX_FORMATS + 1)
            .collect()
        )
    if len(format_rows) > MAX_FORMATS:
        raise ValueError(f"The credentials have more than {MAX_FORMATS} formats.")
    format_dicts = [json.loads(row.fitted) for row in format_rows]
    formats = [
        CredentialFormat(**fields | {"automaton": Automaton(**fields["automaton"])})
        for fields in format_dicts
    ]
    return SecretModel(
        tuple(formats),
        _fit_background_model(docs.select(sanitize_text(text).alias("text"))),
    )


def secret_spans(
    text: str | Column, model: SecretModel, min_score: float = 20.0
) -> Column:
    """Return the secret spans in the full text: ``kind``, ``start``, ``end``, ``secret``, best ``format``, ``score``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then in ``RULES``
    order. A rule's span covers its full match and is always kept. Candidates not fully covered by those spans are added
    with kind ``format`` if they score at least ``min_score`` bits. Null or empty text has no spans.
    """
    min_length = min((fmt.shortest for fmt in model.formats), default=LONG_TOKEN_LENGTH)
    candidate_regex = re.compile(
        f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}"
    )
    prefilter_pattern = f"{_TOKEN_CHARACTER}{{{min(min_length, 100)}}}"

    def scan_batch(texts: pa.Array) -> pa.Array:
        row_spans = _find_rule_spans(texts)
        best_format = cache(model.best_format)
        for span in (span for spans in row_spans for span in spans):
            span["format"], span["score"] = best_format(span["secret"])
        for row, content in _iter_matching_texts(texts, prefilter_pattern):
            covered = np.zeros(len(content), dtype=bool)
            for span in row_spans[row]:
                covered[span["start"] : span["end"]] = True
            for match in candidate_regex.finditer(content):
                name, score = best_format(match[0])
                if (
                    name is not None
                    and score >= min_score
                    and not covered[match.start() : match.end()].all()
                ):
                    row_spans[row].append(
                        _make_span(LEARNT_KIND, match, match[0])
                        | {"format": name, "score": score}
                    )
        return pa.array(
            [sorted(spans, key=lambda span: span["start"]) for spans in row_spans],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return map_texts(text, scan_batch, _SPANS_SCHEMA)


def scan_secrets(
    docs: DataFrame, model: SecretModel, text: str = "text", min_score: float = 20.0
) -> DataFrame:
    """Add or replace a ``spans`` column with each row's ``secret_spans``. Duplicate rows are preserved."""
    return docs.withColumn("spans", secret_spans(text, model, min_score))


def redact_secrets(
    docs: DataFrame, model: SecretModel, text: str = "text", min_score: float = 20.0
) -> DataFrame:
    """Replace each span found by ``secret_spans`` with ``[KIND]``. Duplicate rows and null text are preserved."""
    return docs.withColumn(
        text, redact_spans(text, secret_spans(text, model, min_score))
    )


def _sample_per_format(tokens: DataFrame, sample_size: int) -> DataFrame:
    """Sample each format's tokens by smallest hash, in two stages so no task sorts all tokens of a common format."""
    hashed = tokens.withColumn("draw", xxhash64("token"))
    for partition_cols in (["format", pmod("draw", lit(256))], ["format"]):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("draw", "token")
        )
        hashed = hashed.withColumn("place", rank).filter(col("place") <= sample_size)
    return hashed.select("format", "token", "place")


def _get_boundary_tokens(tokens: DataFrame) -> DataFrame:
    """Return each format's shortest, longest, and lexicographically first and last tokens.

    The first and last determine the common prefix of all tokens. All four sort before the sampled tokens by ``place``.
    """
    by_length = struct(length("token"), "token")
    bounds = array(
        F.min(by_length)["token"],
        F.max(by_length)["token"],
        F.min("token"),
        F.max("token"),
    )
    exploded = (
        tokens.groupBy("format")
        .agg(bounds.alias("ends"))
        .selectExpr("format", "posexplode(ends) AS (place, token)")
    )
    return exploded.selectExpr("format", "token", "-place AS place")


def _fit_background_model(texts: DataFrame) -> Automaton:
    """Fit a Markov chain over the character classes of ordinary text.

    Long tokens are excluded so undetected secrets are not learnt as normal. Shorter candidates are kept because most
    of them are words.
    """

    def count_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS**2, dtype=np.int64)
        for chunk in iter_chunks(batches):
            background_texts = pc.replace_substring_regex(
                chunk["text"], _LONG_TOKEN_PATTERN, ""
            ).to_pylist()
            symbols = np.frombuffer(
                _to_symbols(" ".join(["", *background_texts, ""])), dtype=np.uint8
            )
            counts += np.bincount(
                symbols[:-1] * _NUM_SYMBOLS + symbols[1:], minlength=len(counts)
            )
        yield pa.record_batch({"transition": np.arange(len(counts)), "times": counts})

    transitions = np.zeros((_NUM_SYMBOLS, _NUM_SYMBOLS))
    partial_counts = texts.mapInArrow(count_transitions, "transition long, times long")
    for transition, count in (
        partial_counts.groupBy("transition").sum("times").collect()
    ):
        transitions.flat[transition] = count
    transitions[END, END] = 0
    return build_markov_chain(transitions)


def _find_rule_spans(texts: pa.Array) -> list[list[dict]]:
    row_spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in RULES.items():
        for row, content in _iter_matching_texts(texts, pattern):
            matches = re.finditer(pattern, content, re.ASCII)
            row_spans[row].extend(
                _make_span(kind, match, match[1])
                for match in matches
                if len(match[1]) >= min_length
            )
    return row_spans


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over the (row index, text) pairs that match ``pattern``. Arrow filters much faster than ``re`` would."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True)


def _make_span(kind: str, match: re.Match, secret: str) -> dict:
    return {"kind": kind, "start": match.start(), "end": match.end(), "secret": secret}


def _to_symbols(token: str) -> bytes:
    return token.encode().translate(_BYTE_TO_SYMBOL)
