"""Vectorized pre-tokenization of text batches for a byte-level tokenizer.

A pre-token is a run of letters, digits or other symbols with an optional leading space; an English contraction; or a
run of whitespace, whose last character is split off when more text follows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.batches import lengths_to_offsets
from starmart.llm.words import Words

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _SIGN, _WHITE = range(5)


def split_on_added_tokens(
    texts: pa.Array, added_tokens: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split on added tokens (e.g. end-of-text) and return the flattened segments and each text's offset into them."""
    token_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    segments = pc.split_pattern_regex(texts, token_pattern or r"\b\B")
    return segments.flatten(), lengths_to_offsets(segments.value_lengths().to_numpy())


class PreTokenizer:
    """Produces the same splits as ``ByteLevel`` from ``tokenizers``, without creating a Python object per pre-token."""

    def __init__(self, added_tokens: Sequence[str] = ()):
        self._added_tokens = added_tokens

    def __call__(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return the pre-tokens and the number of added tokens in each text."""
        segments, text_offsets = split_on_added_tokens(texts, self._added_tokens)
        utf8_bytes = b"".join(segments.cast(pa.large_binary()).to_pylist())
        segment_offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy())
        splits = self._cuts(
            np.frombuffer(utf8_bytes.decode().encode("utf-32-le"), dtype=np.uint32),
            segment_offsets,
        )

        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes + b" ", dtype=np.uint8) & 0xC0 != 0x80
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets[splits].astype(np.int32)),
            pa.py_buffer(utf8_bytes),
        ]
        encoded = pa.Array.from_buffers(
            pa.string(), len(splits) - 1, buffers
        ).dictionary_encode()
        words = Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            splits.searchsorted(segment_offsets[text_offsets]),
        )
        return words, np.diff(text_offsets) - 1

    def _cuts(self, code_points: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each pre-token in the concatenated segments, followed by the final end offset."""
        char_classes = self._kinds_of(code_points)
        is_boundary = np.zeros(len(code_points) + 1, dtype=bool)
        is_boundary[segment_offsets] = True
        is_whitespace_end = (
            (char_classes[:-1] == _WHITE)
            & (char_classes[1:] != _WHITE)
            & ~is_boundary[1:-1]
        )
        is_split = is_boundary.copy()
        is_split[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_split[:-2] |= is_whitespace_end

        apostrophe_positions = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophe_positions
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_split[positions + 1], is_split[positions + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_split)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Uncached code points are classified by probing ``tokenizers``, whose Unicode tables may differ from Python's.
        """
        char_classes = self._known_kinds.take(code_points)
        if char_classes.all():
            return char_classes
        byte_level = ByteLevel(add_prefix_space=False)
        for code_point in np.flatnonzero(
            np.bincount(code_points[char_classes == _UNSEEN])
        ):
            probes = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
            splits = {
                char_class: byte_level.pre_tokenize_str(text + chr(code_point))
                for char_class, text in probes.items()
            }
            matching_classes = (
                char_class for char_class, tokens in splits.items() if len(tokens) == 1
            )
            self._known_kinds[code_point] = next(matching_classes, _WHITE)
        return self._known_kinds.take(code_points)

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.zeros(0x110000, dtype=np.uint8)
