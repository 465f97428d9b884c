"""Compute exact token counts, tokenizing each distinct pre-token in the corpus only once.

A subword tokenizer first splits text into pre-tokens (roughly, words with their leading space) and never merges
across them. A document's token count is therefore the sum of frequency times piece count over its distinct
pre-tokens. Token id sequences are never materialized for whole documents.

Frequencies are joined to piece counts in two stages. A bounded lookup table of the most frequent pre-tokens is sent
to every task, resolving most of each document and all hot keys map-side. The long tail goes through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from starmart.llm.batches import (
    iter_chunks,
    map_texts,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
    struct_array,
    sanitize_text,
)
from starmart.llm.tokenizer_files import PreTokenizeFn, PieceCounter, read_tokenizer
from starmart.operators.joins import aggregate_by_key
from starmart.runtime.scratch import scratch_scope, spilled

_ENCODE_BATCH_SIZE = 2000
_FREQUENCIES_SCHEMA = (
    "common_tokens long, rare array<struct<pre_token: string, times: long>>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    common_pre_tokens: int = 200_000,
) -> DataFrame:
    """Return ``key_col``, ``n_bytes`` (UTF-8 length) and ``n_tokens`` for each row of ``docs``.

    ``tokenizer_file`` is a ``tokenizers`` JSON definition or a SentencePiece ``.model``, and is read only on the
    submitting machine. No special tokens, truncation or padding are applied. A special token that appears in the text
    follows the library's behavior: it is a single token in ``tokenizers`` and ordinary text in SentencePiece.
    Null text is treated as empty and counts as 0. Null and duplicate keys are preserved; other columns are ignored.
    ``common_pre_tokens`` limits the size of the lookup table sent to tasks and does not affect the result.
    """
    pre_tokenize, load_counter = read_tokenizer(tokenizer_file)
    texts = docs.select(
        col(key_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    with scratch_scope(docs.sparkSession) as scope:
        pre_token_counts = _count_pre_tokens(texts, pre_tokenize)
        vocabulary = spilled(
            pre_token_counts.withColumn(
                "pieces", _piece_count("pre_token", load_counter)
            )
        )
        common_lookup = _collect_top_pre_tokens(vocabulary, common_pre_tokens)

        doc_stats = texts.select(
            "key",
            octet_length("text").alias("n_bytes"),
            _pre_token_frequencies(pre_tokenize, common_lookup).alias("tally"),
        )
        indexed_stats = spilled(
            doc_stats.select(
                monotonically_increasing_id().alias("row"), "key", "n_bytes", "tally.*"
            )
        )
        rare_pre_tokens = indexed_stats.select("row", inline("rare")).join(
            vocabulary.drop("times"), "pre_token"
        )
        rare_token_counts = aggregate_by_key(
            rare_pre_tokens, "row", expr("sum(times * pieces) AS rare_tokens")
        )
        counts = indexed_stats.drop("rare").join(rare_token_counts, "row", "left")
        n_tokens = expr("common_tokens + coalesce(rare_tokens, 0) AS n_tokens")
        return scope.keep(
            counts.select(
                col("key").alias(key_col), col("n_bytes").cast("long"), n_tokens
            )
        )


def _count_pre_tokens(texts: DataFrame, pre_tokenize: PreTokenizeFn) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, _ = pre_tokenize(chunk["text"])
            yield pa.record_batch(
                {"pre_token": words.vocabulary, "times": np.bincount(words.codes)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "pre_token string, times long"
    )
    return partial_counts.groupBy("pre_token").agg(F.sum("times").alias("times"))


def _collect_top_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short, frequent pre-tokens, using a histogram cutoff to avoid a global sort."""
    candidates = vocabulary.filter("times > 1 AND octet_length(pre_token) <= 64")
    binned = candidates.withColumn("level", floor(8 * log2("times")))
    histogram = sorted(binned.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    top_levels = [
        level
        for (level, _), total in zip(histogram, cumulative_counts, strict=True)
        if total <= limit
    ]
    return (
        binned.filter(col("level").isin(top_levels))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _piece_count(
    pre_token_col: str, load_counter: Callable[[], PieceCounter]
) -> Column:
    @arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter()
        for batch in batches:
            chunks = (
                batch.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
                for start in range(0, len(batch), _ENCODE_BATCH_SIZE)
            )
            yield pa.array(
                [n_pieces for chunk in chunks for n_pieces in counter(chunk)],
                pa.int64(),
            )

    return count_pieces(pre_token_col)


def _pre_token_frequencies(
    pre_tokenize: PreTokenizeFn, common_lookup: pa.Table
) -> Column:
    """Return each text's token count from common pre-tokens and added tokens, plus its rare pre-token frequencies."""

    def compute_frequencies(texts: pa.Array) -> pa.Array:
        words, added_token_counts = pre_tokenize(texts)
        vocab_indices = (
            pc.index_in(common_lookup["pre_token"], words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        counts_by_code = np.zeros(len(words.vocabulary) + 1, dtype=np.int64)
        counts_by_code[vocab_indices] = common_lookup["pieces"].to_numpy()
        piece_counts = counts_by_code[words.codes]

        rare_keys = np.sort(
            (offsets_to_segment_ids(words.offsets) << 32 | words.codes)[
                piece_counts == 0
            ]
        )
        runs = run_offsets(rare_keys)
        text_indices, codes = np.divmod(rare_keys[runs[:-1]], 1 << 32)
        entries = struct_array(
            pre_token=words.vocabulary.take(codes), times=np.diff(runs)
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        rare_lists = pa.ListArray.from_arrays(offsets, entries)
        return struct_array(
            common_tokens=segment_sums(piece_counts, words.offsets)
            + added_token_counts,
            rare=rare_lists,
        )

    return map_texts("text", compute_frequencies, _FREQUENCIES_SCHEMA)
