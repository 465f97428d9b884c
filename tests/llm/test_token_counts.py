from __future__ import annotations

import json
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.pre_tokens import PreTokenizer
from starmart.llm.token_counts import count_tokens
from tests.llm.samples import make_df_with_conflicting_columns, generate_text
from tests.support.spark import collect_rows
from tests.support.sql import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

TEXT_FRAGMENTS = [*"   ''stdA1!\n\t\0\x1c\x85\xa0é中😀½́ \U00011f04", "re", "ll"]


def generate_edge_case_texts(count: int, fragments: list[str]) -> list[str]:
    rng = Random(count)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def test_pre_tokens_match_reference_pre_tokenizer():
    texts = generate_edge_case_texts(5000, TEXT_FRAGMENTS)
    reference = ByteLevel(add_prefix_space=False)
    pre_tokens, _ = PreTokenizer()(pa.array(texts))
    actual = pa.LargeListArray.from_arrays(
        pre_tokens.offsets, pre_tokens.vocabulary.take(pre_tokens.codes)
    ).to_pylist()
    assert actual == [
        [text[start:end] for _, (start, end) in reference.pre_tokenize_str(text)]
        for text in texts
    ]


@pytest.mark.parametrize("common_pre_tokens", [0, 50])
def test_counts_match_reference_tokenizer(spark, tokenizer_file, common_pre_tokens):
    texts = [
        *generate_edge_case_texts(300, [*TEXT_FRAGMENTS, "<|endoftext|>"]),
        None,
        "",
        generate_text(Random(1), 30_000),
        "ab" * 10_000,
    ]
    rows = [*enumerate(texts), (0, "same id"), *[(None, "it's the same row")] * 2]
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    counts_df = count_tokens(
        make_df_with_conflicting_columns(spark, rows),
        str(tokenizer_file),
        common_pre_tokens=common_pre_tokens,
    )
    assert_same_rows(collect_rows(counts_df), expected)


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        count_tokens(
            make_df_with_conflicting_columns(spark, []), str(tokenizer_file)
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_reference_for_normalizing_tokenizers(spark, tokenizer_file, name):
    tokenizer_path = str(tokenizer_file.with_name(name))
    tokenizer = (
        SentencePieceProcessor(model_file=tokenizer_path)
        if name.endswith(".model")
        else Tokenizer.from_file(tokenizer_path)
    )
    texts = [
        *generate_edge_case_texts(
            2000, [*TEXT_FRAGMENTS, *"▁İΣﬁ", "<|endoftext|>", "<s>"]
        ),
        None,
        "",
        generate_text(Random(1), 30_000),
    ]
    expected = [
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in enumerate(texts)
    ]
    counts_df = count_tokens(
        make_df_with_conflicting_columns(spark, list(enumerate(texts))),
        tokenizer_path,
        common_pre_tokens=50,
    )
    assert_same_rows(collect_rows(counts_df, "doc_id", "n_tokens"), expected)


def test_rejects_context_dependent_or_nondeterministic_tokenizer(
    spark, tokenizer_file, tmp_path
):
    config = json.loads(tokenizer_file.read_text())
    for override in (
        {"pre_tokenizer": None},
        {"model": config["model"] | {"dropout": 0.1}},
    ):
        (tmp_path / "changed.json").write_text(json.dumps(config | override))
        with pytest.raises(ValueError, match="alike wherever it stands"):
            count_tokens(
                make_df_with_conflicting_columns(spark, []),
                str(tmp_path / "changed.json"),
            )
