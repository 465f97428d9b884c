from __future__ import annotations

from random import Random

import numpy as np
import pytest

from starmart.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from starmart.llm.queries import document_languages, read_table
from tests.llm.samples import (
    LABELLED_SCHEMA,
    SYLLABLES,
    make_df_with_conflicting_columns,
    generate_text,
)
from tests.support.spark import collect_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_accuracy_on_held_out_documents(spark, small_exports):
    predictions = document_languages(spark, small_exports).join(
        read_table(spark, small_exports, "documents"), "doc_id"
    )
    outcomes = [
        is_correct
        for (is_correct,) in collect_rows(
            predictions.filter("held_out"), "lang_pred = lang"
        )
    ]
    assert len(outcomes) > 20 and np.mean(outcomes) >= 0.95


def test_edge_case_texts(spark, model):
    rng = Random(2)
    mixed_text = f"{generate_text(rng, 2000, 'aa')} {generate_text(rng, 400_000, 'dd')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 7!"),
        (4, mixed_text),
        *[(None, generate_text(rng, 8, "cc").upper())] * 2,
    ]
    predictions = identify_languages(
        make_df_with_conflicting_columns(spark, rows), model
    )
    assert (
        model.languages == tuple(SYLLABLES) and predictions.columns.count("score") == 1
    )
    assert collect_sorted(
        predictions, "doc_id", "lang_pred", "round(score)", "ambiguous", "node"
    ) == [
        *[(doc_id, "und", 0, False, "extra") for doc_id in (1, 2, 3)],
        (4, "dd", 1, False, "extra"),
        *[(None, "cc", 1, False, "extra")] * 2,
    ]


def test_flags_mixed_language_texts_as_ambiguous(spark, model):
    rng = Random(3)
    bb_words = generate_text(rng, 400, "bb").split()
    dd_words = generate_text(rng, 400, "dd").split()
    mixed_rows = [
        (split_index, " ".join(bb_words[:split_index] + dd_words[split_index:]))
        for split_index in range(401)
    ]
    flagged = (
        identify_languages(make_df_with_conflicting_columns(spark, mixed_rows), model)
        .filter("ambiguous")
        .collect()
    )
    assert flagged and all(
        100 < row.doc_id < 300 and {row.lang_pred, row.runner_up} == {"bb", "dd"}
        for row in flagged
    )


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0)), ([(1, "kato", "aa")], ("aa", 1))]
)
def test_fewer_than_two_languages(spark, examples, expected):
    model = fit_language_model(
        make_df_with_conflicting_columns(spark, examples, LABELLED_SCHEMA)
    )
    assert collect_rows(
        identify_languages(
            make_df_with_conflicting_columns(spark, [(1, "mina")]), model
        ),
        "lang_pred",
        "score",
    ) == [expected]
    assert (
        identify_languages(make_df_with_conflicting_columns(spark, []), model).collect()
        == []
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_single_bit_errors(languages):
    codewords = make_codewords(languages)
    model = LanguageModel(
        ("",) * languages, codewords, np.zeros(0), np.ones(codewords.shape)
    )
    for bit in range(codewords.shape[1]):
        margins = codewords * np.where(np.arange(codewords.shape[1]) == bit, -2.0, 2.0)
        assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = make_codewords(3)
    reliability = np.ones(codewords.shape)
    margins = (codewords[0] * [-1.0, 1.0, 1.0])[None]
    baseline_scores = LanguageModel(
        ("",) * 3, codewords, np.zeros(0), reliability.copy()
    ).decode(margins)
    reliability[0, 0] = 0.1
    assert (
        LanguageModel(("",) * 3, codewords, np.zeros(0), reliability).decode(margins)[
            0, 0
        ]
        > baseline_scores[0, 0]
    )
