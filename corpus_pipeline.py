"""Pipeline that turns raw documents into training shards.

Each stage consumes the previous stage's output. Intermediate results are written to Parquet and read back, so losing
an executor requires recomputing at most part of one stage.

Every stage processes full texts, passes through extra columns regardless of name, and returns empty output for empty
input. Rows with a null or duplicate ``doc_id`` are treated as regular documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.curriculum import word_count
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.jaccard_join import drop_near_duplicates
from starmart.llm.language_id import fit_language_model, has_letter, predict_language
from starmart.llm.queries import (
    NUM_SHARDS,
    read_benchmark_items,
    plan_production_mix,
    read_table,
)
from starmart.llm.sharding import assign_shards, stored_size
from starmart.runtime.scratch import scratch_scope, spilled


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters (including null texts) or whose predicted language is ambiguous.

    The model is trained on documents with a non-null ``lang``. If there are none, no text is flagged as ambiguous.
    """
    is_ambiguous = predict_language("text", fit_language_model(docs))["ambiguous"]
    return docs.filter(has_letter("text") & ~is_ambiguous)


def keep_one_of_each_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Null IDs rank last, and texts with no words never match another document.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty texts never match, as documents or as items."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size and sort the documents in curriculum order.

    Null is treated as a separate source, and texts with no words are dropped. Ties are broken by source, then by hash.
    """
    return plan_production_mix(docs, word_count("text")).training_order(numbered=False)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a size-balanced shard and a slot, preserving curriculum order within each shard.

    Existing ``shard`` and ``slot`` columns are overwritten. A null text has the same size as an empty one.
    """
    return assign_shards(docs, NUM_SHARDS, stored_size("text"), keep_order=True)


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", keep_one_of_each_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("curriculum_mix", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training set from the ``documents`` table in ``sf_dir``, adding ``shard`` and ``slot`` columns."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as scope:
        for _, stage in upstream_stages:
            docs = spilled(stage(spark, docs, sf_dir))
        return scope.keep(final_stage(spark, docs, sf_dir))
