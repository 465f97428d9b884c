from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pytest

from starmart.llm.language_id import LanguageModel, fit_language_model
from tests.llm.samples import (
    LABELLED_SCHEMA,
    SYLLABLES,
    make_df_with_conflicting_columns,
    generate_text,
)
from tests.support.threads import start_tests_in_threads


@pytest.fixture(scope="package")
def side_by_side(request, tmp_path_factory):
    """Share one thread pool across the package, since each module has only a few slow tests."""
    yield from start_tests_in_threads(request, tmp_path_factory)


@pytest.fixture(scope="package")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="package")
def model(spark) -> LanguageModel:
    """Return a model trained on the synthetic languages plus some edge-case rows."""
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, 60, language), language)
        for language in SYLLABLES
        for doc_id in range(30)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, "123", "letterless"),
        (3, "kato", None),
        rows[0],
    ]
    return fit_language_model(
        make_df_with_conflicting_columns(spark, rows + edge_cases, LABELLED_SCHEMA),
        examples_per_language=20,
    )
