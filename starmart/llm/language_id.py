"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 bits. For each bit, a binary naive Bayes classifier over hashed character
n-grams separates the positive languages from the negative ones. The predicted language is the one whose codeword
minimizes the loss against the classifier margins, with each bit weighted by its reliability for that language
(Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010). This makes
predictions robust to individual bit errors.

Spark counts the n-grams and estimates the reliabilities. Prediction is a column expression and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, expr

from starmart.llm.batches import (
    iter_chunks,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    struct_array,
    sanitize_text,
)
from starmart.llm.words import HASH_MULTIPLIER, Words, replace_vocabulary, split_words
from starmart.runtime.literals import create_literal_df
from starmart.runtime.scratch import scratch_scope, spilled

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LONGEST_NGRAM = 4
_HASH_BITS = 16
_NO_NGRAM = 1 << _HASH_BITS
_SMOOTHING = 0.02
_LARGEST_EXHAUSTIVE_CODE = 6
# Margins approach _FULL_MARGIN for a long text typical of its language, and reach half of it at _HALF_EVIDENCE n-grams.
_FULL_MARGIN, _HALF_EVIDENCE = 3.0, 40
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codewords`` and ``reliability`` have shape (languages, bits); ``weights`` has shape (n-gram buckets, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin per text: the sign is the predicted bit, the magnitude its confidence."""
        words = _extract_normalized_words(texts)
        buckets, offsets = _ngram_buckets(words.vocabulary)
        word_scores = segment_sums(
            sum(self.weights.take(bucket_ids, axis=0) for bucket_ids in buckets),
            offsets,
        )
        word_ngram_counts = segment_sums((buckets != _NO_NGRAM).sum(axis=0), offsets)
        text_scores = segment_sums(
            word_scores.astype(np.float64).take(words.codes, axis=0), words.offsets
        )
        text_ngram_counts = segment_sums(word_ngram_counts[words.codes], words.offsets)
        return (
            _FULL_MARGIN * text_scores / (text_ngram_counts + _HALF_EVIDENCE)[:, None]
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return normalized language scores, inversely proportional to the squared weighted exponential loss."""
        if len(self.languages) == 1:
            return np.ones((len(margins), 1))
        margins = margins.clip(-_FULL_MARGIN, _FULL_MARGIN)
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        losses = sum(
            np.exp(-sign * margins) @ (bit_weights * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        return losses**-2 / (losses**-2).sum(axis=1, keepdims=True)


def has_letter(text: str | Column) -> Column:
    return sanitize_text(text).rlike(r"\p{L}")


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    examples_per_language: int = 4000,
) -> LanguageModel:
    """Fit a model on a hash-based sample of up to roughly ``examples_per_language`` distinct full texts per language.

    Rows with a null label or no letters are ignored, and duplicate rows count once. Model size depends only on the
    number of languages, which must not exceed ``MAX_LANGUAGES``.
    """
    examples_df = labelled_df.select(
        col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    valid_df = examples_df.filter(col("label").isNotNull() & has_letter("text"))
    with scratch_scope(labelled_df.sparkSession):
        sample_df = spilled(_sample_per_language(valid_df, examples_per_language))
        languages, profiles = _build_ngram_profiles(sample_df)
        codewords = make_codewords(len(languages))
        model = LanguageModel(
            languages,
            codewords,
            _fit_bit_classifiers(profiles, codewords),
            np.ones(codewords.shape),
        )
        return (
            replace(model, reliability=_estimate_reliability(model, sample_df))
            if codewords.size
            else model
        )


def predict_language(
    text: str | Column, model: LanguageModel, min_score_gap: float = 0.1
) -> Column:
    """Return a struct column of ``lang_pred``, its ``score`` (0 to 1), the ``runner_up`` and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties go to the first
    language by name. Null texts and texts without letters yield ``und`` with score 0 and are not ambiguous. The same
    applies to every text if the model has no languages.
    """
    labels = pa.array([*model.languages, None, None], pa.string())

    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(labels)))
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(model.languages)
        if is_scorable.any():
            scores[is_scorable, :-2] = model.decode(model.margins(texts))[is_scorable]
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        top_score, runner_up_score = np.take_along_axis(scores, top_indices, axis=1).T
        return struct_array(
            lang_pred=pc.if_else(
                is_scorable, labels.take(top_indices[:, 0]), UNDETERMINED
            ),
            score=top_score,
            runner_up=labels.take(pa.array(top_indices[:, 1], mask=~is_scorable)),
            ambiguous=is_scorable & (top_score - runner_up_score < min_score_gap),
        )

    return map_texts(text, predict, _PREDICTION_SCHEMA)


def identify_languages(
    df: DataFrame, model: LanguageModel, text: str = "text", min_score_gap: float = 0.1
) -> DataFrame:
    """Add the ``predict_language`` fields to every row, including duplicates, overwriting columns of the same name."""
    prediction = predict_language(text, model, min_score_gap)
    return df.withColumns(
        {
            name: prediction[name]
            for name in ("lang_pred", "score", "runner_up", "ambiguous")
        }
    )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or pick the best-separated random balanced code for more."""
    if num_languages <= _LARGEST_EXHAUSTIVE_CODE:
        splits = [
            (1, *signs)
            for signs in product((1, -1), repeat=max(num_languages - 1, 0))
            if -1 in signs
        ]
        return np.array(splits, dtype=np.int64).reshape(len(splits), num_languages).T
    rng = np.random.default_rng(num_languages)
    balanced_code = np.tile(
        np.resize([1, -1], num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    candidate_codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _sample_per_language(df: DataFrame, examples_per_language: int) -> DataFrame:
    label_counts = (
        df.groupBy("label")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    rates = [
        (label, examples_per_language / max(count, 1)) for label, count in label_counts
    ]
    joined_df = df.join(
        broadcast(
            create_literal_df(df.sparkSession, rates, "label string, rate double")
        ),
        "label",
    )
    return (
        joined_df.filter("shiftrightunsigned(xxhash64(text), 1) < rate * pow(2, 63)")
        .drop("rate")
        .distinct()
    )


def _build_ngram_profiles(sample_df: DataFrame) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the languages and their smoothed probability distributions over n-gram buckets."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_texts_by_label(batches):
            words = _extract_normalized_words(texts)
            buckets, offsets = _ngram_buckets(words.vocabulary)
            frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))[
                offsets_to_segment_ids(offsets)
            ]
            counts = np.bincount(buckets.ravel(), np.tile(frequencies, len(buckets)))[
                :_NO_NGRAM
            ]
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(nonzero)),
                    "bucket": nonzero,
                    "times": counts[nonzero],
                }
            )

    partial_counts_df = sample_df.mapInArrow(
        count_ngrams, "label string, bucket long, times double"
    )
    totals = (
        partial_counts_df.groupBy("label", "bucket")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    languages = totals["label"].unique().sort()
    counts = np.zeros((len(languages), _NO_NGRAM))
    counts[
        pc.index_in(totals["label"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["times"].to_numpy()
    profiles = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / _NO_NGRAM
    return tuple(languages.to_pylist()), profiles


def _fit_bit_classifiers(profiles: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return n-gram log odds per bit, centred between the two classes and scaled to a mean absolute score of one."""
    weights = np.zeros((_NO_NGRAM + 1, codewords.shape[1]), dtype=np.float32)
    for bit, is_positive in enumerate(codewords.T > 0):
        log_odds = np.log(
            profiles[is_positive].mean(axis=0) / profiles[~is_positive].mean(axis=0)
        )
        expected_log_odds = profiles @ log_odds
        boundary = (
            expected_log_odds[is_positive].min() + expected_log_odds[~is_positive].max()
        ) / 2
        weights[:_NO_NGRAM, bit] = (log_odds - boundary) / max(
            np.abs(expected_log_odds - boundary).mean(), 1e-6
        )
    return weights


def _estimate_reliability(model: LanguageModel, sample_df: DataFrame) -> np.ndarray:
    """Return the smoothed accuracy of each bit classifier on each language's examples."""

    def count_correct_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_texts_by_label(batches):
            if label in model.languages:
                language_idx = model.languages.index(label)
                correct_counts = (
                    model.margins(texts) * model.codewords[language_idx] > 0
                ).sum(axis=0)
                yield pa.record_batch(
                    {
                        "language": [language_idx],
                        "texts": [len(texts)],
                        "hits": [correct_counts],
                    }
                )

    counts_df = sample_df.mapInArrow(
        count_correct_bits, "language long, texts long, hits array<long>"
    )
    by_bit = counts_df.selectExpr(
        "language", "texts", "posexplode(hits) AS (bit, hits)"
    ).groupBy("language", "bit")
    reliability = np.ones(model.codewords.shape)
    for language_idx, bit, accuracy in by_bit.agg(
        expr("(sum(hits) + 1) / (sum(texts) + 2)")
    ).collect():
        reliability[language_idx, bit] = accuracy
    return reliability


def _iter_texts_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for chunk in iter_chunks(batches):
        for label in chunk["label"].unique().to_pylist():
            yield label, chunk["text"].filter(pc.equal(chunk["label"], label))


def _extract_normalized_words(texts: pa.Array) -> Words:
    """Return lowercase words without punctuation. ASCII words with a digit or ``@`` are ignored as identifiers."""
    words = split_words(texts)
    noise_pattern = r"^[!-~]*[0-9@][!-~]*$|[^\pL\pM]+"
    return replace_vocabulary(
        words,
        pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), noise_pattern, ""),
    )


def _ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length and position in the space-padded words, and the word offsets."""
    offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 2)
    padded = (
        " "
        + "  ".join(vocabulary.to_numpy(zero_copy_only=False))
        + " " * _LONGEST_NGRAM
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), dtype=np.uint32)
    num_positions = offsets[-1]
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        num_positions
    )
    buckets = np.empty((_LONGEST_NGRAM, num_positions), dtype=np.int64)
    hashes = np.zeros(num_positions, dtype=np.uint64)
    for char_offset in range(_LONGEST_NGRAM):
        hashes += code_points[char_offset : char_offset + num_positions]
        hashes *= HASH_MULTIPLIER
        buckets[char_offset] = hashes >> np.uint64(64 - _HASH_BITS)
        buckets[char_offset, remaining_chars <= char_offset] = _NO_NGRAM
    return buckets, offsets
