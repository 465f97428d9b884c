from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from starmart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
    find_jaccard_links,
)
from tests.llm.samples import (
    make_df_with_conflicting_columns,
    apply_random_edits,
    generate_text,
)
from tests.support.brute_force import find_component_labels
from tests.support.spark import collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")


def generate_near_duplicates() -> list[str | None]:
    """Generate near-duplicate clusters around each threshold, texts dominated by a shared passage, and edge cases."""
    rng, texts = Random(1), []
    for _ in range(25):
        variants = [generate_text(rng, rng.randint(8, 150))]
        for _ in range(9):
            words = apply_random_edits(
                rng, rng.choice(variants), rng.randint(0, 2)
            ).split()
            variants.append(
                " ".join(
                    words[rng.randint(0, 1) :]
                    + generate_text(rng, rng.randint(1, 2)).split()
                )
            )
        texts += variants
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 20_000)
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 12))}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)]
    return [
        *texts,
        None,
        None,
        "",
        " \t",
        "One two",
        "one\vTWO ",
        "É",
        "é",
        "a\xa0b",
        long_text,
        f"{long_text} more",
    ]


def brute_force_join(
    texts: list[str | None], similarity: SimilarityConfig
) -> tuple[list[set], list[tuple]]:
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = (
        (i, j, len(shingle_sets[i] & shingle_sets[j]))
        for i, j in combinations(range(len(shingle_sets)), 2)
    )
    candidates = (
        (i, j, overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
        for i, j, overlap in pairs
        if overlap
    )
    return shingle_sets, [
        link for link in candidates if link[2] >= similarity.threshold * link[3]
    ]


@pytest.mark.parametrize(
    ("similarity", "fragments"),
    [
        (SimilarityConfig(3, 0.9), 8),
        (SimilarityConfig(), 3),
        (SimilarityConfig(2, 0.5), 1),
    ],
)
def test_clusters_match_brute_force(spark, similarity, fragments):
    texts = generate_near_duplicates()
    shingle_sets, links = brute_force_join(texts, similarity)
    expected_labels = find_component_labels(link[:2] for link in links)
    clusters = cluster_by_jaccard(
        make_df_with_conflicting_columns(spark, list(enumerate(texts))),
        similarity,
        fragments=fragments,
    )
    assert collect_sorted(clusters) == [
        (doc_id, len(shingles), expected_labels.get(doc_id, doc_id))
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_links_match_brute_force(spark):
    texts = list(dict.fromkeys(generate_near_duplicates()))
    assert (
        collect_sorted(
            find_jaccard_links(
                make_df_with_conflicting_columns(spark, list(enumerate(texts)))
            )
        )
        == brute_force_join(texts, SimilarityConfig())[1]
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    first, second, third = (generate_text(Random(seed), 60) for seed in range(3))
    expected = [(1, f"{first} more"), (1, second), (7, None), (8, ""), (None, third)]
    docs = make_df_with_conflicting_columns(
        spark, [(2, first), (None, first), expected[0], expected[-1], *expected]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and collect_sorted(
        deduped_df
    ) == collect_sorted(make_df_with_conflicting_columns(spark, expected))


def test_empty_input(spark):
    assert (
        cluster_by_jaccard(make_df_with_conflicting_columns(spark, [])).collect() == []
    )
