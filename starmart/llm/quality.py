"""Text quality scoring using ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features scores each text, and ordered thresholds map the score to grades:
P(grade > k) = sigmoid(score - threshold k). The features cover words, stems, word shapes, text length and lexical
diversity. They are binary indicators, so a single offensive word carries the same weight in a long text as in a short
one.

Spark runs feature extraction and feature selection on a bounded sample, and the reduced problem is solved on the
driver with L-BFGS. Prediction is a column expression and requires no shuffle.
"""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    xxhash64,
)

from starmart.llm.batches import (
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    sorted_distinct,
    struct_array,
)
from starmart.llm.rows import sample_by_hash
from starmart.llm.words import Words, split_words, normalize_words, word_hashes
from starmart.runtime.scratch import scratch_scope, spilled

MAX_GRADES = 32
_HASH_BITS = 24
_STEM_LETTERS = 5
# A text gets one indicator feature for each cutoff that its length or lexical diversity falls below.
_LENGTH_MARKS = 1.5 ** np.arange(2, 14)
_VARIETY_MARKS = np.arange(0.1, 1.3, 0.1)
# Heaps' law exponent: the number of distinct words in prose grows roughly as this power of its length.
_VOCABULARY_GROWTH = 0.9
_LASSO_SMOOTHING = 0.1
_PREDICTION_SCHEMA = "struct<expected_grade: double, tail_probability: double>"


@dataclass(frozen=True)
class OrdinalModel:
    """One weight per feature and one threshold between adjacent grades. ``grades`` and ``features`` are sorted."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        features = text_features(texts)
        indices = (
            pc.index_in(features.flatten(), pa.array(self.features, pa.int32()))
            .fill_null(-1)
            .to_numpy()
        )
        scores = segment_sums(
            np.append(self.weights, 0.0)[indices], features.offsets.to_numpy()
        )
        return -np.diff(
            _sigmoid(scores[:, None] - _pad_with_infinities(self.thresholds)), axis=1
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 20_000,
    max_features: int = 1000,
    min_g_statistic: float = 20.0,
    penalty: float = 0.5,
    max_iterations: int = 500,
) -> OrdinalModel:
    """Fit a model to ``ratings`` (``key`` and an integer ``grade``), sampling at most ``max_examples`` keys by hash.

    Duplicate keys resolve to the lowest rating and the first text in sort order. Null keys and grades are dropped, and
    null text is treated as empty. Feature selection keeps the top ``max_features`` features by G statistic against the
    grade, provided they reach ``min_g_statistic``. ``penalty`` is the strength of the lasso-style regularisation, which
    stops the many weakly correlated features from adding noise to the score.
    """
    valid_ratings = ratings.select(
        col(key).alias("key"), col("grade").cast("long")
    ).dropna()
    min_grades = valid_ratings.groupBy("key").agg(F.min("grade").alias("grade"))
    sampled = sample_by_hash(
        min_grades.withColumn("draw", xxhash64("key")), "draw", max_examples
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text")).join(
        broadcast(sampled), "key"
    )
    deduped = texts.groupBy("draw", "grade").agg(F.min("text").alias("text"))
    with scratch_scope(docs.sparkSession):
        examples = spilled(
            deduped.withColumn(
                "features", map_texts("text", text_features, "array<int>")
            ).drop("text")
        )
        grade_counts = dict(examples.groupBy("grade").count().collect())
        if len(grade_counts) > MAX_GRADES:
            raise ValueError(f"The ratings use more than {MAX_GRADES} grades.")
        grades = np.array(sorted(grade_counts))
        if len(grades) < 2:
            return OrdinalModel(
                grades, np.zeros(0), np.zeros(0, dtype=np.int32), np.zeros(0)
            )
        features = _select_features(
            examples, grade_counts, max_features, min_g_statistic
        )
        filter_expr = f"filter(features, feature -> feature IN ({', '.join(map(str, [-1, *features]))})) AS features"
        table = (
            examples.selectExpr("draw", "grade", filter_expr).toArrow().sort_by("draw")
        )

    feature_ids = table["features"].combine_chunks()
    columns = features.searchsorted(feature_ids.flatten())
    offsets = lengths_to_offsets(feature_ids.value_lengths().to_numpy())
    loss_fn = _OrdinalLoss(
        grades.searchsorted(table["grade"]), columns, offsets, len(features), penalty
    )
    weights, thresholds = loss_fn.unpack(
        _minimise_lbfgs(
            loss_fn, np.zeros(len(features) + len(grades) - 1), max_iterations
        )
    )
    return OrdinalModel(grades, thresholds, features, weights)


def predict_grade(text: str | Column, model: OrdinalModel, min_grade: int) -> Column:
    """Return a struct of the full text's ``expected_grade`` and ``tail_probability``, P(grade >= ``min_grade``).

    Null text is treated as empty. Both fields are null if the model was fitted without any ratings.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        tail_probability = (
            probabilities[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
        )
        return struct_array(
            expected_grade=probabilities @ model.grades,
            tail_probability=tail_probability,
        )

    return (
        map_texts(text, predict_batch, _PREDICTION_SCHEMA)
        if len(model.grades)
        else lit(None).cast(_PREDICTION_SCHEMA)
    )


def select_by_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the ``predict_grade`` fields and a ``keep`` flag, replacing any existing columns with those names.

    All rows are returned, including duplicates. ``keep`` is true unless the tail probability is below
    ``min_probability``.
    """
    prediction = predict_grade(text, model, min_grade)
    keep = coalesce(prediction["tail_probability"] >= min_probability, lit(True))
    return docs.withColumns(
        {name: prediction[name] for name in ("expected_grade", "tail_probability")}
        | {"keep": keep}
    )


def text_features(texts: pa.Array) -> pa.ListArray:
    """Return the sorted, distinct feature IDs of each text."""
    words = split_words(texts)
    normalized = normalize_words(words)
    shapes = words.vocabulary
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    unigrams = _feature_occurrences(normalized, "word", normalized.vocabulary)
    stems = _feature_occurrences(
        normalized,
        "stem",
        pc.utf8_slice_codeunits(normalized.vocabulary, 0, _STEM_LETTERS),
    )
    row_bounds = np.arange(len(texts) + 1) << 32
    lengths = np.diff(words.offsets)
    diversity = (
        np.diff(unigrams.searchsorted(row_bounds))
        / np.maximum(lengths, 1) ** _VOCABULARY_GROWTH
    )
    row_ids, cutoff_ids = np.nonzero(
        np.hstack(
            [lengths[:, None] < _LENGTH_MARKS, diversity[:, None] < _VARIETY_MARKS]
        )
    )
    feature_groups = [
        unigrams,
        stems,
        _feature_occurrences(words, "shape", shapes),
        row_ids << 32 | cutoff_ids,
    ]
    features = sorted_distinct(np.concatenate(feature_groups))
    return pa.ListArray.from_arrays(
        features.searchsorted(row_bounds).astype(np.int32), features.astype(np.int32)
    )


def _feature_occurrences(words: Words, namespace: str, values: pa.Array) -> np.ndarray:
    """Return the distinct (text index, hashed word feature) pairs, each packed into one int64."""
    hashes = word_hashes(
        words._replace(
            vocabulary=pc.binary_join_element_wise(
                namespace, values.cast(pa.string()), " "
            )
        )
    )
    return sorted_distinct(
        offsets_to_segment_ids(words.offsets) << 32
        | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    )


def _select_features(
    examples: DataFrame,
    grade_counts: dict[int, int],
    max_features: int,
    min_g_statistic: float,
) -> np.ndarray:
    g_statistic = lit(0.0)
    for grade, count in grade_counts.items():
        observed = count_if(col("grade") == grade)
        expected = F.count("*") * (count / sum(grade_counts.values()))
        g_statistic += coalesce(2 * observed * log(observed / expected), lit(0.0))
    occurrences = examples.select("grade", explode("features").alias("feature"))
    scored = occurrences.groupBy("feature").agg(g_statistic.alias("evidence"))
    selected = (
        scored.filter(col("evidence") >= min_g_statistic)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.array(sorted(row.feature for row in selected.collect()), dtype=np.int32)


@dataclass(frozen=True)
class _OrdinalLoss:
    """Penalised negative log-likelihood. Thresholds are encoded as a base value plus positive gaps to stay ordered."""

    ranks: np.ndarray
    columns: np.ndarray
    offsets: np.ndarray
    features: int
    penalty: float

    def unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            parameters, [self.features, self.features + 1]
        )
        return weights, np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)]))

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = self.unpack(parameters)
        scores = segment_sums(weights[self.columns], self.offsets)
        cutpoints = _pad_with_infinities(thresholds)
        prob_ge = _sigmoid(scores - cutpoints[self.ranks])
        prob_gt = _sigmoid(scores - cutpoints[self.ranks + 1])
        likelihood = np.maximum(prob_ge - prob_gt, 1e-300)
        lower = prob_ge * (1 - prob_ge) / likelihood
        upper = prob_gt * (1 - prob_gt) / likelihood

        weight_grad = np.bincount(
            self.columns, np.repeat(upper - lower, np.diff(self.offsets)), self.features
        )
        cutpoint_grad = np.bincount(self.ranks, lower, len(cutpoints)) - np.bincount(
            self.ranks + 1, upper, len(cutpoints)
        )
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        smooth_abs = np.hypot(weights, _LASSO_SMOOTHING)
        loss = (
            self.penalty * (smooth_abs - _LASSO_SMOOTHING).sum()
            - np.log(likelihood).sum()
        )
        return loss, np.concatenate(
            [weight_grad + self.penalty * weights / smooth_abs, gap_grad]
        )


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise ``loss_fn`` starting from ``x``, using L-BFGS with a backtracking line search."""
    history = deque(maxlen=20)
    loss, gradient = loss_fn(x)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1.0, np.abs(step).max())
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= 1e-7 * max(loss, 1):
            return x + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    warnings.warn(
        f"The quality model has not converged after {max_iterations} iterations.",
        stacklevel=3,
    )
    return x


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        vector = vector + step * (alpha - grad_diff @ vector / (step @ grad_diff))
    return vector


def _pad_with_infinities(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
