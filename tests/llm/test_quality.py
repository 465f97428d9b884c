from __future__ import annotations

from random import Random

import numpy as np
import pytest

from starmart.llm.quality import _OrdinalLoss, fit_quality_model, select_by_quality
from starmart.llm.queries import document_grades, read_table
from tests.llm.samples import make_df_with_conflicting_columns, generate_text
from tests.support.spark import collect_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")

RATINGS_SCHEMA = "doc_id long, grade int"


def test_selection_matches_labels_on_held_out_documents(spark, large_exports):
    graded_df = document_grades(spark, large_exports).join(
        read_table(spark, large_exports, "labels"), "doc_id"
    )
    outcomes = np.array(
        collect_rows(graded_df.filter("held_out"), "keep", "quality = 1", "toxic = 1")
    )
    is_selected, is_high_quality, is_toxic = outcomes.T
    assert (
        is_selected[is_high_quality & ~is_toxic].mean() >= 0.97
        and is_selected[is_toxic].mean() <= 0.1
        and is_selected[~is_high_quality].mean() <= 0.1
    )


def test_model_preserves_grade_order_and_scores_edge_case_rows(spark):
    rng = Random(1)
    markers_by_grade = {1: "blarg blorg", 3: "blarg", 7: ""}
    grades = {doc_id: rng.choice(list(markers_by_grade)) for doc_id in range(300)}
    train_rows = [
        (doc_id, f"{generate_text(rng, 40)} {markers_by_grade[grade]}")
        for doc_id, grade in grades.items()
    ]
    ratings_df = make_df_with_conflicting_columns(
        spark, [*grades.items(), (0, 7), (None, 1), (1, None), (999, 5)], RATINGS_SCHEMA
    )
    model = fit_quality_model(
        make_df_with_conflicting_columns(
            spark, [*train_rows, train_rows[0], (None, None)]
        ),
        ratings_df,
        max_examples=250,
    )
    assert (
        model.grades.tolist() == [1, 3, 7] and model.thresholds[0] < model.thresholds[1]
    )

    test_rows = [
        (1, "Blorg, BLARG!"),
        (2, f"{generate_text(rng, 300_000)} blarg"),
        (3, generate_text(rng, 40)),
    ]
    test_rows += [(4, ""), (None, None)]
    predictions = collect_sorted(
        select_by_quality(make_df_with_conflicting_columns(spark, test_rows), model, 3),
        "doc_id",
        "expected_grade",
        "keep",
    )
    assert [row[1] for row in predictions[:3]] == pytest.approx([1, 3, 7], abs=0.3)
    assert [row[2] for row in predictions[:3]] == [False, True, True] and predictions[
        3
    ][1:] == predictions[4][1:]


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(1, 2)], (2, 0, False))]
)
def test_model_handles_fewer_than_two_grades(spark, ratings, expected):
    docs_df = make_df_with_conflicting_columns(spark, [(1, "text")])
    model = fit_quality_model(
        docs_df, make_df_with_conflicting_columns(spark, ratings, RATINGS_SCHEMA)
    )
    assert collect_rows(
        select_by_quality(docs_df, model, 3),
        "expected_grade",
        "tail_probability",
        "keep",
    ) == [expected]
    assert (
        select_by_quality(
            make_df_with_conflicting_columns(spark, []), model, 3
        ).collect()
        == []
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    loss = _OrdinalLoss(
        rng.integers(4, size=20), rng.integers(5, size=60), np.arange(0, 61, 3), 5, 0.3
    )
    params = rng.normal(size=8)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-4)
