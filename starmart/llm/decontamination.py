"""Detect benchmark contamination in training texts using BM25 retrieval.

Spark builds an inverted index of the benchmark items. Each text is split into overlapping passages, and each passage
queries the index using block-max WAND. Items scoring above a threshold are verified by measuring question and answer
overlap with the text around that passage. A long verbatim match counts as a leak regardless of its score. The index is
sent to the executors, so the corpus is never shuffled.

Matching ignores case and punctuation. Terms are word trigrams, because unigrams match nearly everywhere.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    log1p,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    xxhash64,
)

from starmart.llm.batches import (
    iter_chunks,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
    sorted_distinct,
    sanitize_text,
)
from starmart.llm.rows import pack_columns, unpack_columns
from starmart.llm.wand import InvertedIndex
from starmart.llm.words import ngram_hashes, split_words, normalize_words, word_hashes
from starmart.operators.joins import aggregate_by_key
from starmart.runtime.scratch import scratch_scope, spilled

TERM_WORDS = 3
# Maximum number of terms per indexed section of an item. Passages are twice this length and use it as their stride,
# so every occurrence of a section is fully contained in a passage.
SECTION_TERMS = 64
_K1, _B = 1.2, 0.75
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
_LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a text.

    An item is retrieved if a passage's BM25 score for one of its sections, normalized by that section's self-score, is
    at least ``min_score``. It is a leak if the word overlap of both its question and its answer reaches
    ``min_overlap``. Either one is sufficient if at least ``distinctive_words`` words match in total. Matches of fewer
    than ``min_item_words`` words can occur by chance and are never leaks. A contiguous match of ``distinctive_words``
    words is always a leak, regardless of overlap or score.
    """

    min_score: float = 0.25
    min_overlap: float = 0.5
    distinctive_words: int = 13
    min_item_words: int = 5

    def holds(self, overlaps: list[float], lengths: list[int]) -> bool:
        parts = [
            (overlap, overlap * length)
            for overlap, length in zip(overlaps, lengths, strict=True)
            if length
        ]
        meets_overlap = [overlap >= self.min_overlap for overlap, _ in parts]
        min_words = (
            self.min_item_words if all(meets_overlap) else self.distinctive_words
        )
        return (
            any(meets_overlap)
            and round(sum(matched_words for _, matched_words in parts)) >= min_words
        )


def to_completion_items(benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Convert single-text items to completion tasks by splitting their words into question and answer halves."""
    words = benchmark.select(
        "item_id",
        regexp_extract_all(sanitize_text(text_col), lit(r"\S+"), 0).alias("words"),
    )
    return words.withColumn("half", expr("int(ceil(size(words) / 2))")).selectExpr(
        "item_id",
        "array_join(slice(words, 1, half), ' ') AS question",
        "array_join(slice(words, half + 1, half), ' ') AS answer",
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
    index_words: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``items`` (``item_id``, ``question``, ``answer``) found in each row's text.

    All rows are preserved, including duplicates. ``leaks`` replaces any existing column of that name and contains
    ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``, sorted by item ID. Null texts, questions and
    answers are treated as empty; an empty question or answer has a null overlap and is not required to match. Duplicate
    items count once. A benchmark larger than ``index_words`` words is searched in multiple passes over the corpus, each
    with an index of roughly that size. The number of passes does not affect the result.
    """
    rows = pack_columns(docs, leaks=array().cast(_LEAKS_SCHEMA))
    with scratch_scope(docs.sparkSession) as scope:
        tokenized = spilled(_tokenize_items(items, rule))
        postings = spilled(_bm25_postings(tokenized))
        num_passes = math.ceil(
            (tokenized.agg(F.sum(size("words"))).first()[0] or 0) / index_words
        )
        for pass_idx in range(num_passes):
            in_pass = pmod("item", lit(num_passes)) == pass_idx
            searcher = _BenchmarkSearcher(
                tokenized.filter(in_pass).toArrow(),
                postings.filter(in_pass).toArrow(),
                rule,
            )
            rows = scope.keep(rows) if pass_idx else rows
            rows = rows.withColumn(
                "leaks", concat("leaks", searcher.leaks_in(col("row")[text_col]))
            )
    return unpack_columns(rows.withColumn("leaks", sort_array("leaks")), "leaks")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, leaving the others unchanged."""
    return unpack_columns(
        find_leaks(pack_columns(docs, text=col(text_col)), items, rule).filter(
            "size(leaks) = 0"
        )
    )


class _BenchmarkSearcher:
    """Search index over a size-bounded shard of the benchmark, queried inside Spark tasks."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule):
        self.rule = rule
        self.items = items.sort_by("item").combine_chunks()
        item_rows = (
            self.items["item"].to_numpy().searchsorted(postings["item"].to_numpy())
        )
        entries = item_rows << 32 | postings["section"].to_numpy()
        self.index = InvertedIndex(
            postings["term"].to_numpy().view(np.uint64),
            entries,
            postings["impact"].to_numpy(),
        )
        self.run_words = max(rule.distinctive_words, rule.min_item_words)
        item_hashes = (
            words.values.to_numpy().view(np.uint64) for words in self.items["words"]
        )
        ngrams = [
            sorted_distinct(ngram_hashes(hashes, self.run_words))
            for hashes in item_hashes
        ]
        all_ngrams = np.concatenate([np.zeros(0, dtype=np.uint64), *ngrams])
        order = all_ngrams.argsort()
        self.runs = all_ngrams[order]
        self.run_items = offsets_to_segment_ids(
            lengths_to_offsets(list(map(len, ngrams)))
        )[order]

    def leaks_in(self, text_col: Column) -> Column:
        return map_texts(text_col, self._search, _LEAKS_SCHEMA)

    def _search(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_words(texts)
        best_leaks = [{} for _ in range(len(texts))]
        for start, query, verbatim_items in self._queries(hashes, offsets):
            row = offsets.searchsorted(start, side="right") - 1
            scores = dict(self.index.retrieve(query, self.rule.min_score))
            for item_idx in verbatim_items - {entry >> 32 for entry in scores}:
                scores |= self.index.scores(query, item_idx << 32, (item_idx + 1) << 32)
            for entry, score in scores.items():
                words = hashes[offsets[row] : offsets[row + 1]]
                if leak := self._verify(
                    entry >> 32,
                    score,
                    words,
                    start - offsets[row],
                    entry >> 32 in verbatim_items,
                ):
                    best_leaks[row][entry >> 32] = max(
                        best_leaks[row].get(entry >> 32, leak), leak
                    )
        return pa.array(
            [list(leaks.values()) for leaks in best_leaks], pa.list_(_LEAK_ARROW_TYPE)
        )

    def _queries(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, list[int], set[int]]]:
        """Yield each candidate passage's start offset, distinct indexed terms and verbatim-matched items.

        The first WAND step is vectorized across all passages. A passage whose term upper bounds sum to less than the
        threshold has no pivot, so it is skipped unless it contains a verbatim match.
        """
        positions, terms = self.index.find(ngram_hashes(hashes, TERM_WORDS))
        rows = offsets.searchsorted(positions, side="right") - 1
        in_bounds = positions + TERM_WORDS <= offsets[rows + 1]
        positions = positions[in_bounds]
        terms = terms[in_bounds]
        text_starts = offsets[rows[in_bounds]]
        current_starts = positions - (positions - text_starts) % SECTION_TERMS
        previous_starts = np.maximum(current_starts - SECTION_TERMS, text_starts)
        passage_terms = sorted_distinct(
            np.concatenate(
                [current_starts << 32 | terms, previous_starts << 32 | terms]
            )
        )
        starts, terms = np.divmod(passage_terms, 1 << 32)
        passage_offsets = run_offsets(starts)
        ngram_fits = positions + self.run_words <= offsets[rows[in_bounds] + 1]
        verbatim = self._quoted(
            ngram_hashes(hashes, self.run_words)[positions[ngram_fits]],
            current_starts[ngram_fits],
        )
        has_pivot = (
            segment_sums(self.index.term_max[terms], passage_offsets)
            >= self.rule.min_score
        )
        for i in np.flatnonzero(
            has_pivot | np.isin(starts[passage_offsets[:-1]], list(verbatim))
        ):
            start = int(starts[passage_offsets[i]])
            yield start, terms[
                passage_offsets[i] : passage_offsets[i + 1]
            ].tolist(), verbatim.get(start, set())

    def _quoted(
        self, ngrams: np.ndarray, passage_starts: np.ndarray
    ) -> dict[int, set[int]]:
        """Return the items containing any of the given n-grams, keyed by passage start offset."""
        left = self.runs.searchsorted(ngrams)
        right = self.runs.searchsorted(ngrams, side="right")
        matches = {}
        for i in np.flatnonzero(left < right):
            matches.setdefault(int(passage_starts[i]), set()).update(
                self.run_items[left[i] : right[i]].tolist()
            )
        return matches

    def _verify(
        self,
        item_idx: int,
        score: float,
        words: np.ndarray,
        start: int,
        is_verbatim: bool,
    ) -> tuple | None:
        item_words = self.items["words"][item_idx].values.to_numpy().view(np.uint64)
        context = words[
            max(start - len(item_words), 0) : start
            + 2 * SECTION_TERMS
            + len(item_words)
        ]
        parts = np.split(item_words, [self.items["question_words"][item_idx].as_py()])
        overlaps = [_overlap_ratio(part, context) for part in parts]
        if is_verbatim or self.rule.holds(overlaps, [len(part) for part in parts]):
            return self.items["item_id"][item_idx].as_py(), score, *overlaps
        return None


def _overlap_ratio(part: np.ndarray, context: np.ndarray) -> float | None:
    """Return the fraction of words in ``part`` covered by n-grams that also occur in ``context``."""
    if not len(part):
        return None
    ngram_size = min(TERM_WORDS, len(part))
    matched = np.isin(ngram_hashes(part, ngram_size), ngram_hashes(context, ngram_size))
    return float((np.convolve(matched, np.ones(ngram_size)) > 0).mean())


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    cleaned = [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    words = normalize_words(
        split_words(pa.array(cleaned, pa.binary()).view(pa.string()))
    )
    return word_hashes(words), words.offsets


def _tokenize_items(items: DataFrame, rule: LeakRule) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, offsets = _hash_words(chunk["text"])
            words = pa.ListArray.from_arrays(
                offsets.astype(np.int32), hashes.view(np.int64)
            )
            question_lengths = np.diff(_hash_words(chunk["question"])[1])
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"],
                    "words": words,
                    "question_words": question_lengths,
                }
            )

    question = sanitize_text("question")
    answer = sanitize_text("answer")
    text = concat_ws(" ", question, answer).alias("text")
    texts = items.select(col("item_id").cast("long"), question.alias("question"), text)
    tokenized = texts.mapInArrow(
        tokenize, "item_id long, words array<long>, question_words long"
    ).distinct()
    return tokenized.filter(size("words") >= rule.min_item_words).withColumn(
        "item", xxhash64(*tokenized.columns)
    )


def _bm25_postings(items: DataFrame) -> DataFrame:
    """Compute each term's BM25 weight per section, normalized by the section's total weight."""

    def split_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sections = []
            for item, words in zip(
                batch["item"].to_pylist(), batch["words"], strict=True
            ):
                terms = ngram_hashes(
                    words.values.to_numpy().view(np.uint64), TERM_WORDS
                ).view(np.int64)
                boundaries = (
                    np.linspace(
                        0, len(terms), math.ceil(len(terms) / SECTION_TERMS) + 1
                    )
                    .round()
                    .astype(int)
                )
                for start, end in pairwise(boundaries):
                    sections.append(
                        {"item": item, "section": start, "terms": terms[start:end]}
                    )
            if sections:
                yield pa.RecordBatch.from_pylist(sections)

    sections = spilled(
        items.mapInArrow(split_sections, "item long, section long, terms array<long>")
    )
    num_sections, mean_length = sections.agg(count("*"), avg(size("terms"))).first()
    terms = sections.selectExpr(
        "item", "section", "size(terms) AS length", "explode(terms) AS term"
    )
    postings = terms.groupBy(*terms.columns).agg(count("*").alias("tf"))
    tf, df = col("tf"), col("df")
    idf = log1p((num_sections - df + 0.5) / (df + 0.5))
    weight = (
        idf
        * tf
        * (_K1 + 1)
        / (tf + _K1 * (1 - _B + _B * col("length") / (mean_length or 1)))
    )
    impact = weight / F.sum(weight).over(Window.partitionBy("item", "section"))
    with_doc_freq = postings.join(
        aggregate_by_key(postings, "term", count("*").alias("df")), "term"
    )
    return with_doc_freq.select("item", "section", "term", impact.alias("impact"))
