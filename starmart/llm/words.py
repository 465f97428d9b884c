"""Dictionary-encode the words in a chunk of texts so that each distinct word is processed only once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmart.llm.batches import lengths_to_offsets

# 2**64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def encode_words(word_lists: pa.ListArray) -> Words:
    encoded = word_lists.flatten().dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy()),
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    words = encode_words(pc.ascii_split_whitespace(texts))
    return replace_vocabulary(words, words.vocabulary)


def replace_vocabulary(words: Words, vocabulary: pa.Array) -> Words:
    """Replace the vocabulary entries and drop any words that map to an empty string."""
    is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[words.codes]
    return Words(
        vocabulary,
        words.codes[is_nonempty],
        lengths_to_offsets(is_nonempty)[words.offsets],
    )


def normalize_words(words: Words) -> Words:
    return replace_vocabulary(
        words,
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
        ),
    )


def word_hashes(words: Words) -> np.ndarray:
    """Return a 64-bit hash for each word of each text."""
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``ngram_size`` hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, ngram_size):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return combined
