"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from starmart.llm import personal_data, secret_scan
from starmart.llm.curriculum import (
    MixPlan,
    plan_mix,
    assign_schedules_round_robin,
    word_count,
)
from starmart.llm.decontamination import to_completion_items, find_leaks
from starmart.llm.embedding_dedup import cluster_embeddings
from starmart.llm.jaccard_join import SimilarityConfig, cluster_by_jaccard
from starmart.llm.language_id import fit_language_model, identify_languages
from starmart.llm.quality import fit_quality_model, select_by_quality
from starmart.llm.sharding import assign_shards, stored_size
from starmart.llm.spans import audit_columns
from starmart.llm.token_counts import count_tokens
from starmart.runtime.scratch import spilled

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.9)
NUM_SHARDS = 16
CLEAN_GRADE = 2
# Weights at the start, the middle and the end of training. Their means are 5, 2 and 1.
SCHEDULES = ((7.0, 5.0, 3.0), (1.0, 3.0, 1.0), (0.25, 0.5, 2.75))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from training. A null ID yields null, so it is excluded from training too."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, using matches from the fixed rules as labelled training examples."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(
        secret_scan.find_credentials_by_rule(docs), docs
    )
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id", *audit_columns("spans", list(secret_scan.RULES))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of shards balanced by byte size, with a checksum per text. Null text is treated as empty."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    null_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(manifest, NUM_SHARDS, col("size"), group="text_hash")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        null_shard,
    )


def plan_production_mix(docs: DataFrame, size: Column) -> MixPlan:
    """Plan 1.5 epochs of the corpus, capped at 2 epochs per source, with schedules assigned round-robin."""
    return plan_mix(
        docs,
        assign_schedules_round_robin(docs, SCHEDULES),
        size,
        total_epochs=1.5,
        max_epochs=2,
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and its first position in training."""
    sizes = spilled(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    planned = plan_production_mix(sizes, col("size")).documents()
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "first_position",
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_completion_items(read_table(spark, data_dir, "benchmark"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the matched items, and their maximum score and overlaps."""
    return find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(leaks.item_id, ',') AS item_ids",
        *(
            f"zeroifnull(array_max(leaks.{name})) AS {name}"
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def embedding_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and cluster at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be clean prose.

    Labels map to grade 0 for toxic documents, 1 for low-quality ones and 2 otherwise. Ratings of held-out documents
    are excluded from training.
    """
    docs = read_table(spark, data_dir, "documents")
    ratings = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "(1 + quality) * (1 - toxic) AS grade"
    )
    selection = select_by_quality(
        docs, fit_quality_model(docs, ratings.filter(~is_held_out())), CLEAN_GRADE
    )
    return selection.select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "keep",
        is_held_out().alias("held_out"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate personal data (PII) in each document."""
    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).findings
    return findings.select("doc_id", *audit_columns("spans", list(personal_data.RULES)))
