"""Personal data (PII) detection with fixed rules and bootstrapped context patterns, using only DataFrame functions.

Rule matches are the seed instances. The words around each mention form lexical patterns, and patterns and instances
form a bipartite graph over the whole corpus. A pattern's confidence for a kind is a lower bound on the fraction of its
distinct instances that are of that kind. A non-seed instance inherits the confidence of its best pattern and
contributes to pattern scores in the next pass. Finally, every identifier-like token that matches a high-confidence
pattern is reported, regardless of its format. Based on Agichtein and Gravano, "Snowball" (2000).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    get,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    sqrt,
    struct,
    try_element_at,
    unhex,
    when,
)

from starmart.llm.rows import pack_columns, unpack_columns
from starmart.llm.spans import redact_spans
from starmart.operators.joins import aggregate_by_key, allow_skew_split
from starmart.runtime.scratch import scratch_scope, spilled


class DetectionRule(NamedTuple):
    """A regex detection rule with a prefilter and a validation condition.

    ``sign`` is a substring of every match, used as a cheap prefilter. ``condition`` is a SQL predicate over ``value``
    and its ``digits``.
    """

    sign: str
    pattern: str
    condition: str


# Luhn checksum. From the right, every second digit is doubled and its digits summed, using translate() as a lookup.
_LUHN_SUM = """aggregate(sequence(1, least(length(digits), 19)), 0, (total, place) -> total + coalesce(try_cast(
    if(place % 2 = 1, substring(digits, -place, 1), translate(substring(digits, -place, 1), '123456789', '246813579'))
    AS int), 0))"""
# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
RULES = {
    "email": DetectionRule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": DetectionRule(
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": DetectionRule(
        "",
        r"[0-9](?:[ -]?[0-9])++",
        f"length(digits) BETWEEN 12 AND 19 AND {_LUHN_SUM} % 10 = 0",
    ),
    "phone": DetectionRule(
        "+", r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 9 AND 15"
    ),
}
LEARNT_PREFIX = "likely_"

# Matches groups of digits, or a token containing a digit, an at sign or an underscore.
_CANDIDATE_RULE = DetectionRule(
    "",
    r"(?<![\w.@/+À-ɏ-])"
    r"(?:[+(]?[0-9]++(?:[ ().-]{1,2}+[0-9]++)++|(?=[A-Za-z./+-]*+[0-9@_])@?\w++(?:[.@/+-]\w++)*+)",
    "length(value) >= 6",
)
_CONTEXT_CHARACTERS = 48
_WILSON_Z_SCORE = 2.0
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value: string, confidence: double>>"


class PersonalDataResult(NamedTuple):
    """``findings`` has each row's key and ``spans``; ``patterns`` has accepted patterns with kind and confidence."""

    findings: DataFrame
    patterns: DataFrame


def find_personal_data(
    df: DataFrame,
    seeds_df: DataFrame | None = None,
    passes: int = 3,
    min_confidence: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
) -> PersonalDataResult:
    """Detect personal data spans in the full text of each row.

    ``seeds_df`` (``kind``, ``value``) optionally supplies known identifiers, including kinds that have no rule.

    A span has a ``kind``, ``start``, exclusive ``end`` (zero-based code point offsets), ``value`` and ``confidence``.
    Spans are sorted by start, then by ``RULES`` order. Rule-based spans are always retained; learnt spans never
    overlap them, and their kinds are prefixed with ``likely_``. A null or empty text has no spans. Rows with null or
    duplicate keys are all returned, duplicate texts count once in the graph, null seeds are skipped, and other columns
    are ignored.
    """
    texts_df = df.select(
        col(key).alias("key"), _digest(text).alias("digest"), col(text).alias("text")
    )
    with scratch_scope(df.sparkSession) as scope:
        mentions_df = spilled(_extract_mentions(texts_df))
        patterns_df = scope.keep(
            _bootstrap_patterns(
                mentions_df,
                _get_known_identifiers(mentions_df, seeds_df),
                passes,
                min_confidence,
            )
        )
        findings_df = texts_df.select("key", "digest").join(
            _build_spans(mentions_df, patterns_df), "digest", "left"
        )
        spans = coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans")
        return PersonalDataResult(
            scope.keep(findings_df.select(col("key").alias(key), spans)), patterns_df
        )


def redact_personal_data(
    df: DataFrame,
    seeds_df: DataFrame | None = None,
    passes: int = 3,
    min_confidence: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a ``[KIND]`` placeholder.

    All rows are returned, including duplicates. Null texts stay null, and other columns are unchanged regardless of
    their names.
    """
    with scratch_scope(df.sparkSession) as scope:
        mentions_df = spilled(
            _extract_mentions(
                df.select(_digest(text).alias("digest"), col(text).alias("text"))
            )
        )
        patterns_df = _bootstrap_patterns(
            mentions_df,
            _get_known_identifiers(mentions_df, seeds_df),
            passes,
            min_confidence,
        )
        spans_df = scope.keep(_build_spans(mentions_df, patterns_df))
    joined_df = pack_columns(df, digest=_digest(text)).join(spans_df, "digest", "left")
    return unpack_columns(
        joined_df.withColumn(
            "row", col("row").withField(text, redact_spans(col("row")[text], "spans"))
        )
    )


def _digest(text: str) -> Column:
    return unhex(md5(text))


def _get_known_identifiers(
    mentions_df: DataFrame, seeds_df: DataFrame | None
) -> DataFrame:
    rule_matches_df = mentions_df.filter("kind IS NOT NULL").select("kind", "value")
    return (
        rule_matches_df
        if seeds_df is None
        else rule_matches_df.union(seeds_df.select("kind", "value").dropna())
    )


def _extract_mentions(texts_df: DataFrame) -> DataFrame:
    """Return valid rule matches and candidates (null ``kind``) not overlapping them, each with its ``patterns``."""
    rules = [*RULES.values(), _CANDIDATE_RULE]
    end_offset = F.sum(expr("skipped + length(value)")).over(
        Window.partitionBy("digest", "rule").orderBy("number")
    )
    matches_df = (
        _find_rule_matches(texts_df, rules)
        .distinct()
        .repartition("digest")
        .withColumn("end", end_offset)
    )
    matches_df = matches_df.selectExpr(
        "*",
        "`end` - length(value) AS start",
        "regexp_replace(value, '[^0-9]', '') AS digits",
    )
    valid_df = matches_df.filter(
        " OR ".join(
            f"(rule = {idx} AND {rule.condition})" for idx, rule in enumerate(rules)
        )
    )

    is_rule_match = col("rule") < len(RULES)
    text_window = Window.partitionBy("digest")
    prev_rule_end = F.max(when(is_rule_match, col("end"))).over(
        text_window.orderBy("start")
    )
    next_rule_start = F.min(when(is_rule_match, col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    overlaps_rule = coalesce(
        (col("start") < prev_rule_end) | (col("end") > next_rule_start), lit(False)
    )
    mentions_df = valid_df.withColumn("covered", overlaps_rule).filter(
        is_rule_match | ~col("covered")
    )
    kind = get(lit(list(RULES)), "rule").alias("kind")
    return mentions_df.select(
        "digest",
        "rule",
        kind,
        "start",
        "end",
        "value",
        _context_patterns().alias("patterns"),
    )


def _find_rule_matches(texts_df: DataFrame, rules: list[DetectionRule]) -> DataFrame:
    """Return each rule's numbered matches, with their context and the count of characters ``skipped`` before each."""
    scans = []
    for rule in rules:
        text = when(col("text").contains(rule.sign), col("text"))
        matches = regexp_extract_all(text, lit(rule.pattern), 0)
        gaps = split(text, rule.pattern)
        scans.append(struct(matches.alias("matched"), gaps.alias("gaps")))
    prefiltered_df = texts_df.filter(col("text").rlike("[0-9@_]"))
    scanned_df = prefiltered_df.select(
        "digest", posexplode(array(*scans)).alias("rule", "scan")
    )
    match_structs_sql = f"""transform(scan.matched, (value, number) -> named_struct(
        'number', number, 'value', value, 'skipped', length(scan.gaps[number]),
        'before', right(scan.gaps[number], {_CONTEXT_CHARACTERS}),
        'after', left(scan.gaps[number + 1], {_CONTEXT_CHARACTERS})))"""
    return scanned_df.selectExpr("digest", "rule", f"inline({match_structs_sql})")


def _context_patterns() -> Column:
    """Build a mention's context patterns, with ``_`` as a placeholder for the mention.

    The patterns are the previous word, the previous two words, the next two words, and one word on each side.
    """
    word_regex = lit(r"[\p{L}\p{N}]+")
    words_before, words_after = (
        regexp_extract_all(lower(side), word_regex, 0) for side in ("before", "after")
    )
    second_prev_word, prev_word = (
        try_element_at(words_before, lit(idx)) for idx in (-2, -1)
    )
    next_word, second_next_word = (
        try_element_at(words_after, lit(idx)) for idx in (1, 2)
    )
    space, placeholder = lit(" "), lit("_")
    return array_compact(
        array(
            concat(prev_word, space, placeholder),
            concat(second_prev_word, space, prev_word, space, placeholder),
            concat(placeholder, space, next_word, space, second_next_word),
            concat(prev_word, space, placeholder, space, next_word),
        )
    )


def _bootstrap_patterns(
    mentions_df: DataFrame, known_df: DataFrame, passes: int, min_confidence: float
) -> DataFrame:
    edges_df = spilled(
        mentions_df.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    seeds_df = known_df.distinct().withColumn("confidence", lit(1.0))
    patterns_df = spilled(_score_patterns(edges_df, seeds_df, min_confidence))
    for _ in range(0 if patterns_df.isEmpty() else passes - 1):
        matched_df = (
            edges_df.join(patterns_df, "pattern").drop("pattern").unionByName(seeds_df)
        )
        instances_df = aggregate_by_key(
            matched_df, "value", _most_confident_kind()
        ).select("value", "best.*")
        patterns_df = spilled(_score_patterns(edges_df, instances_df, min_confidence))
    return patterns_df


def _score_patterns(
    edges_df: DataFrame, instances_df: DataFrame, min_confidence: float
) -> DataFrame:
    """Return patterns whose Wilson lower bound on the precision for their top kind exceeds ``min_confidence``."""
    joined_df = edges_df.join(allow_skew_split(instances_df, "value"), "value", "left")
    kind_stats_df = joined_df.groupBy("pattern", "kind").agg(
        F.count("*").alias("instances"), F.sum("confidence").alias("confidence")
    )
    totals_df = kind_stats_df.groupBy("pattern").agg(
        F.sum("instances").alias("instances"), _most_confident_kind()
    )
    hits = col("best.confidence")
    count = col("instances")
    z = _WILSON_Z_SCORE
    lower_bound = (
        hits + z**2 / 2 - z * sqrt(hits * (count - hits) / count + z**2 / 4)
    ) / (count + z**2)
    scored_df = totals_df.select(
        "pattern", "best.kind", F.round(lower_bound, 6).alias("confidence")
    )
    return scored_df.filter(col("confidence") > min_confidence)


def _most_confident_kind() -> Column:
    """Return an aggregate that selects the highest-confidence kind. Ties go to the last kind by name."""
    return F.max(struct("confidence", "kind")).alias("best")


def _build_spans(mentions_df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    key_cols = ["digest", "rule", "start", "end", "value"]
    candidates_df = mentions_df.filter("kind IS NULL").select(
        *key_cols, explode("patterns").alias("pattern")
    )
    learnt_df = (
        candidates_df.join(patterns_df, "pattern")
        .groupBy(*key_cols)
        .agg(_most_confident_kind())
    )
    learnt_df = learnt_df.select(
        *key_cols,
        concat(lit(LEARNT_PREFIX), "best.kind").alias("kind"),
        "best.confidence",
    )
    spans_df = (
        mentions_df.filter("kind IS NOT NULL")
        .select(*key_cols, "kind", lit(1.0).alias("confidence"))
        .union(learnt_df)
    )
    span = struct("kind", "start", "end", "value", "confidence").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "rule", span)))["span"]
    return aggregate_by_key(spans_df, "digest", sorted_spans.alias("spans"))
