"""Helpers for applying vectorised Python functions to text in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 20


def sanitize_text(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as the operators expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``CHUNK_BYTES`` in their ``text`` column."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_offsets(cumulative_bytes // CHUNK_BYTES)):
            yield batch.slice(start, end - start)


def map_texts(
    text: str | Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives a chunk of non-null texts and must return one value per text."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )

    return apply_in_chunks(sanitize_text(text))


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the number of keys."""
    if not len(keys):
        return np.zeros(1, dtype=np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` by segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=values.dtype)
    is_nonempty = np.diff(offsets) > 0
    if is_nonempty.any():
        sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate values by sorting, which is several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
