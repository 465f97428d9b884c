from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from starmart.runtime.literals import create_literal_df
from tests.llm.samples import (
    LABELLED_SCHEMA,
    make_df_with_conflicting_columns,
    apply_random_edits,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def run_pipeline(
    spark, input_dir, docs: list[tuple], benchmark_items: list[tuple]
) -> list:
    make_df_with_conflicting_columns(
        spark, docs, f"{LABELLED_SCHEMA}, source string"
    ).write.parquet(f"{input_dir}/documents.parquet")
    create_literal_df(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(input_dir)).collect()


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_text(rng, 30)
    clean_docs = [
        (doc_id, generate_text(rng, 200, language), language, None)
        for doc_id, language in enumerate(["aa", "dd"] * 50)
    ]
    clean_docs += [
        (None, generate_text(rng, 200), None, None),
        (100, generate_text(rng, 5000), "aa", None),
    ]
    texts_to_drop = [
        None,
        "",
        "1 2 3",
        clean_docs[0][1],
        apply_random_edits(rng, clean_docs[2][1], 1),
        f"{generate_text(rng, 90)} {benchmark_text}",
    ]
    docs = [
        *clean_docs,
        clean_docs[4],
        *((doc_id, text, "aa", None) for doc_id, text in enumerate(texts_to_drop, 200)),
    ]
    output_rows = run_pipeline(spark, tmp_path, docs, [(1, benchmark_text), (2, None)])

    copy_counts = Counter(tuple(row)[:4] for row in output_rows)
    assert set(copy_counts) == set(clean_docs) and set(copy_counts.values()) == {1, 2}
    shard_sizes = Counter(row.shard for row in output_rows)
    assert {(row.shard, row.slot) for row in output_rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


def test_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []
