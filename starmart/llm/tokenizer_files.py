"""Load a tokenizer as two separate stages: pre-tokenization and subword piece counting."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.pre_tokens import PreTokenizer, split_on_added_tokens
from starmart.llm.words import Words, encode_words, replace_vocabulary

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

PreTokenizeFn = Callable[[pa.Array], tuple[Words, np.ndarray]]
PieceCounter = Callable[[list[str]], list[int]]


class Tokenization(NamedTuple):
    """``cut`` returns each text's pre-tokens and added-token count. ``load_counter`` is called once per task."""

    cut: PreTokenizeFn
    load_counter: Callable[[], PieceCounter]


def read_tokenizer(path: str) -> Tokenization:
    """Read a SentencePiece ``.model`` or a ``tokenizers`` JSON definition.

    Raises ``ValueError`` if a pre-token's tokenization is context-dependent or non-deterministic.
    """
    if Path(path).suffix == ".model":
        return _build_sentencepiece_tokenization(
            SentencePieceProcessor(model_file=str(path))
        )
    source = Path(path).read_text(encoding="utf-8")
    config = json.loads(source)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_token_configs = config.get("added_tokens") or []
    has_normalizer = bool(config.get("normalizer"))
    if (
        not pre_tokenizer
        or config["model"].get("dropout")
        or any(
            step.get("prepend_scheme") == "first"
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_token_configs
        )
        or any(token["normalized"] and has_normalizer for token in added_token_configs)
    ):
        raise ValueError(
            "Counting by pre-token needs a tokenizer that treats a pre-token alike wherever it stands."
        )
    added_tokens = [token["content"] for token in added_token_configs]
    is_plain_byte_level = (
        pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        _build_byte_level_tokenization
        if is_plain_byte_level and not has_normalizer
        else _build_generic_tokenization
    )(source, added_tokens)


def _build_byte_level_tokenization(
    source: str, added_tokens: list[str]
) -> Tokenization:
    def load_counter() -> PieceCounter:
        tokenizer = _load_task_tokenizer(source)
        return lambda pre_tokens: list(
            map(len, tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False))
        )

    return Tokenization(PreTokenizer(added_tokens), load_counter)


def _build_generic_tokenization(source: str, added_tokens: list[str]) -> Tokenization:
    """Use the library's own normalizer and pre-tokenizer.

    This works for any definition but allocates a Python object per pre-token.
    """
    tokenizer = Tokenizer.from_str(source)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def pre_tokenize_text(text: str) -> list[str]:
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if normalized
            else []
        )

    def pre_tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
        segments, segment_offsets = split_on_added_tokens(texts, added_tokens)
        words = encode_words(
            pa.array(
                map(pre_tokenize_text, segments.to_pylist()), pa.list_(pa.string())
            )
        )
        return (
            words._replace(offsets=words.offsets[segment_offsets]),
            np.diff(segment_offsets) - 1,
        )

    def load_counter() -> PieceCounter:
        model = _load_task_tokenizer(source).model
        return lambda pre_tokens: [
            len(model.tokenize(pre_token)) for pre_token in pre_tokens
        ]

    return Tokenization(pre_tokenize, load_counter)


def _build_sentencepiece_tokenization(model: SentencePieceProcessor) -> Tokenization:
    """Treat each word of the normalized text, including all its leading spaces, as one pre-token."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if model.normalize("a") != _SPACE_MARKER + "a" or any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    ):
        raise ValueError(
            "Counting by pre-token needs a model that starts every word with a space and joins no two."
        )

    def pre_tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
        normalized = pa.array(map(model.normalize, texts.to_pylist()), pa.string())
        delimited = pc.replace_substring_regex(
            normalized, f"([^{_SPACE_MARKER}]){_SPACE_MARKER}", rf"\1 {_SPACE_MARKER}"
        )
        words = encode_words(pc.split_pattern(delimited, " "))
        return replace_vocabulary(words, words.vocabulary), np.zeros(
            len(texts), dtype=np.int64
        )

    def count_pieces(pre_tokens: list[str]) -> list[int]:
        """Count the pieces in each pre-token.

        The first space is stripped because the model re-adds it, except on empty input. A lone space is one piece.
        """
        return [len(model.encode(pre_token[1:])) or 1 for pre_token in pre_tokens]

    return Tokenization(pre_tokenize, lambda: count_pieces)


def _load_task_tokenizer(source: str) -> Tokenizer:
    """Load a tokenizer with parallelism, caching, truncation and padding disabled.

    A task has one core and never sees the same pre-token twice, so threads and caches would only waste memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(source)
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
