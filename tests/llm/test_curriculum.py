from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, floor, isnull, lit

from starmart.llm.curriculum import plan_mix, word_count
from starmart.llm.queries import plan_production_mix
from starmart.runtime.literals import create_literal_df
from tests.llm.samples import make_df_with_conflicting_columns
from tests.support.spark import collect_rows, collect_sorted, get_physical_plan

pytestmark = pytest.mark.usefixtures("side_by_side")

DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def allocate_reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Compute per-source targets by iteratively redistributing the excess budget of capped sources."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (budget - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        shares = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped_weights
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_sources_reach_their_capped_targets(spark):
    rng = Random(1)
    counts = {"": 20, "B": 300, "a": 400, "b": 120, "é": 60, "😀": 0, None: 250}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w x\t" * rng.randint(1, 20), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, None, "😀"),
        (None, " ", "a"),
        (None, "w " * 20, "a"),
        rows[0],
        rows[500],
    ]
    sizes = {
        source: sum(
            (text or "").count("w")
            for _, text, row_source in rows
            if row_source == source
        )
        for source in counts
    }
    targets = allocate_reference_targets(
        sizes, dict(zip(counts, [5, 2, 1] * 3)), 1.5 * sum(sizes.values())
    )

    mix = plan_production_mix(
        make_df_with_conflicting_columns(spark, rows, DOCS_SCHEMA), word_count("text")
    )
    planned = mix.documents().collect()
    assert len(planned) == len(rows) and "Python" not in get_physical_plan(
        mix.documents()
    )
    for row in planned:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert row.taken == row.copies * row.size <= 2 * row.size
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in planned if row.source == source) - target)
            <= 10
        )
    copy_counts = Counter(
        (row.doc_id, row.text) for row in planned for _ in range(row.copies)
    )
    assert Counter(collect_rows(mix.training_order(), "doc_id", "text")) == copy_counts


def test_training_order_follows_schedules(spark):
    rows = [
        (doc_id, None, ("early", "late", "unplanned")[doc_id % 3])
        for doc_id in range(3000)
    ]
    schedules = create_literal_df(
        spark, [("early", [2.0, 1.0, 0.0]), ("late", [0.0, 1.0, 2.0])], SCHEDULES_SCHEMA
    )
    columns = ("source", "position", "doc_id")
    orderings = [
        collect_rows(
            plan_mix(
                make_df_with_conflicting_columns(spark, input_rows, DOCS_SCHEMA),
                schedules,
                lit(10),
            ).training_order(),
            *columns,
        )
        for input_rows in (rows, rows[::-1])
    ]
    sources, positions, _ = zip(*orderings[0])
    assert orderings[0] == orderings[1] and Counter(sources) == {
        "early": 1500,
        "late": 1500,
    }
    assert positions == pytest.approx(np.arange(3000) * 10 + 5, abs=10)
    late_shares = (np.array(sources) == "late").reshape(10, -1).mean(axis=1)
    assert late_shares == pytest.approx(np.arange(0.05, 1, 0.1), abs=0.01)


def test_duplicate_rows_are_distributed_evenly_across_training_order(spark):
    docs = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'only' AS source"
    )
    ordered_df = plan_mix(
        docs, create_literal_df(spark, [("only", [1.0])], SCHEDULES_SCHEMA), lit(1)
    ).training_order()
    deciles = ordered_df.groupBy(floor(col("position") / 15_000)).agg(
        avg(isnull("doc_id").cast("int"))
    )
    assert [share for _, share in deciles.collect()] == pytest.approx(
        [1 / 3] * 10, abs=0.03
    )


def test_word_count_handles_nulls_whitespace_and_long_texts(spark):
    docs = make_df_with_conflicting_columns(
        spark, [(1, None), (2, "\r\n"), (3, "a\vb c"), (4, "word " * 500_000)]
    )
    assert collect_sorted(docs.select("doc_id", word_count("text"))) == [
        (1, 0),
        (2, 0),
        (3, 2),
        (4, 500_000),
    ]


def test_empty_input(spark):
    mix = plan_production_mix(
        make_df_with_conflicting_columns(spark, [], DOCS_SCHEMA), word_count("text")
    )
    assert mix.documents().collect() == mix.training_order().collect() == []


def test_rejects_negative_schedule_weights(spark):
    with pytest.raises(ValueError, match="at least 0"):
        plan_mix(
            make_df_with_conflicting_columns(spark, [], DOCS_SCHEMA),
            create_literal_df(spark, [("a", [1.0, -1.0])], SCHEDULES_SCHEMA),
            lit(1),
        )
