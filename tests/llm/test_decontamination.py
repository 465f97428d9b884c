from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from starmart.llm.decontamination import drop_contaminated, find_leaks
from starmart.llm.queries import document_leaks, read_table
from starmart.llm.wand import InvertedIndex
from tests.llm.samples import (
    make_df_with_conflicting_columns,
    apply_random_edits,
    generate_text,
)
from tests.support.spark import collect_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_retrieval_matches_exhaustive_scoring(block_size):
    rng = np.random.default_rng(block_size)
    impacts = rng.random((30, 200)) ** 4 * (
        rng.random((30, 200)) < rng.uniform(0.05, 0.9, (30, 1))
    )
    terms, entries = np.nonzero(impacts)
    index = InvertedIndex(
        terms.astype(np.uint64), entries, impacts[terms, entries], block_size
    )
    for threshold in np.linspace(0.1, 3, 15):
        query = rng.choice(30, size=8, replace=False)
        scores = impacts[query].sum(axis=0)
        expected = {
            entry: scores[entry] for entry in np.flatnonzero(scores >= threshold)
        }
        assert dict(index.retrieve(query, threshold)) == pytest.approx(expected)


@pytest.mark.parametrize("index_words", [10_000, 600])
def test_detects_benchmark_items_at_any_offset(spark, index_words):
    rng = Random(1)
    items = [
        (item_id, generate_text(rng, 30), generate_text(rng, 8))
        for item_id in range(10)
    ]
    items += [
        (10, generate_text(rng, 400), generate_text(rng, 300)),
        (11, generate_text(rng, 9), None),
        (None, generate_text(rng, 20), ""),
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    cases = [
        (f"{generate_text(rng, offset)} {item_texts[0]} {generate_text(rng, 70)}", [0])
        for offset in range(140)
    ]
    cases += [
        (f"{generate_text(rng, 300_000)}\n{item_texts[1]}", [1]),
        (f"Q:{item_texts[2].upper().replace(' ', ',')}; {item_texts[3]}", [2, 3]),
        (f"{apply_random_edits(rng, items[4][1], 2)} Answer: {items[4][2]}", [4]),
        (f"{items[5][1]} {generate_text(rng, 50)}", [5]),
        (f"{generate_text(rng, 33)} {item_texts[10]}", [10]),
        (item_texts[11], [11]),
        (item_texts[12], [None]),
        (" ".join(item_texts[8].split()[19:]), [8]),
        (f"{generate_text(rng, 50)} {items[6][2]}", []),
        (" ".join(rng.sample(item_texts[7].split(), 38)), []),
        *[(text, []) for text in (None, "", "yes or no", generate_text(rng, 3000))],
    ]
    docs = make_df_with_conflicting_columns(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    benchmark = make_df_with_conflicting_columns(
        spark, [*items, items[0], (20, None, None), (21, "yes or", "no")], ITEMS_SCHEMA
    )
    leaks_by_doc = [
        leaks
        for _, leaks in collect_sorted(
            find_leaks(docs, benchmark, index_words=index_words), "doc_id", "leaks"
        )
    ]
    assert [[leak.item_id for leak in leaks] for leaks in leaks_by_doc] == [
        expected for _, expected in cases
    ]
    assert all(
        leaks[0][1:] == pytest.approx((1, 1, 1))
        for leaks in (*leaks_by_doc[:142], leaks_by_doc[144])
    )
    assert leaks_by_doc[143][0][2:] == (1, 0) and leaks_by_doc[145][0][2:] == (1, None)


def test_distinctive_ngram_match_is_a_leak_regardless_of_item_coverage(spark):
    rng = Random(3)
    items = [
        (0, generate_text(rng, 30), generate_text(rng, 29)),
        (1, generate_text(rng, 400), generate_text(rng, 20)),
    ]
    short_item, long_item = (
        f"{question} {answer}".split() for _, question, answer in items
    )
    cases = [
        (short_item[16:44], [0]),
        (long_item[100:299], [1]),
        (long_item[:12], []),
        ([*long_item[:12], "x", *long_item[12:24]], []),
    ]
    cases += [(long_item[start : start + 13], [1]) for start in range(0, 408, 3)]
    texts = [
        f"{generate_text(rng, offset, 'bb')} {' '.join(words)}"
        for offset, (words, _) in enumerate(cases)
    ]
    # N-gram matches must not cross document boundaries.
    docs = make_df_with_conflicting_columns(
        spark,
        list(enumerate([" ".join(long_item[:7]), " ".join(long_item[7:14]), *texts])),
    )
    leaks_by_doc = [
        leaks
        for _, leaks in collect_sorted(
            find_leaks(
                docs, make_df_with_conflicting_columns(spark, items, ITEMS_SCHEMA)
            ),
            "doc_id",
            "leaks",
        )
    ]
    assert sum(map(len, leaks_by_doc)) == 138
    assert [[leak.item_id for leak in leaks] for leaks in leaks_by_doc] == [
        [],
        [],
        *(expected for _, expected in cases),
    ]
    assert leaks_by_doc[2][0][2:] == pytest.approx((14 / 30, 14 / 29))
    assert all(leak.score > 0 for leaks in leaks_by_doc for leak in leaks)


def test_flags_generated_leaks_without_false_positives(spark, small_exports):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        rows = collect_rows(read_table(spark, small_exports, table_name))
        return {
            key: " ".join(re.findall(r"\w+", text.lower())) for key, text, *_ in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id,)
        for doc_id, text in sorted(read_normalized_texts("documents").items())
        if any(item in text for item in items)
    ]
    assert (
        expected
        and collect_sorted(
            document_leaks(spark, small_exports).filter("contaminated"), "doc_id"
        )
        == expected
    )


def test_empty_inputs_and_duplicate_rows(spark):
    item = (1, generate_text(Random(2), 20), "so")
    docs = make_df_with_conflicting_columns(
        spark, [(None, None), (1, "fine"), (1, "fine"), (2, item[1])]
    )
    assert collect_sorted(
        drop_contaminated(
            docs, make_df_with_conflicting_columns(spark, [], ITEMS_SCHEMA)
        )
    ) == collect_sorted(docs)
    assert collect_sorted(
        drop_contaminated(
            docs, make_df_with_conflicting_columns(spark, [item], ITEMS_SCHEMA)
        )
    ) == collect_sorted(docs.filter("NOT doc_id <=> 2"))
    assert (
        drop_contaminated(
            make_df_with_conflicting_columns(spark, []),
            make_df_with_conflicting_columns(spark, [item], ITEMS_SCHEMA),
        ).collect()
        == []
    )
