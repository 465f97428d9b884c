"""Helpers for generating test documents in synthetic languages."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.runtime.literals import create_literal_df

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "sen", "na", "yo", "shi"],
    "bb": ["sch", "ung", "ei", "ber", "ü", "keit", "na", "zw"],
    "cc": ["eau", "oi", "é", "ment", "que", "ru", "lle", "ç"],
    "dd": ["ко", "ва", "ли", "ст", "ны", "ря", "ще", "до"],
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key node size score spans shard slot leaks bucket copies keep _word".split()
)


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "bb")
    return " ".join(words)


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that collide with the operators' column names."""
    return (
        create_literal_df(spark, rows, schema)
        .coalesce(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )
