"""Threshold retrieval from an inverted index using block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Unlike in top-k retrieval, the
threshold is fixed, so every entry that scores at or above it is returned.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from operator import attrgetter

import numpy as np

from starmart.llm.batches import lengths_to_offsets, offsets_to_segment_ids, run_offsets

_FILTER_BITS = 22


class InvertedIndex:
    """Postings sorted by term and entry, with the maximum impact per term and per block."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 32,
    ):
        order = np.lexsort((entries, terms))
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.block_size = block_size
        self.offsets = run_offsets(terms[order])
        self.terms = terms[order][self.offsets[:-1]]
        self.term_max = np.maximum.reduceat(self.impacts, self.offsets[:-1])
        is_block_start = (
            np.arange(len(order)) - self.offsets[offsets_to_segment_ids(self.offsets)]
        ) % block_size == 0
        self.block_max = np.maximum.reduceat(
            self.impacts, np.flatnonzero(is_block_start)
        )
        self.first_block = lengths_to_offsets(is_block_start)[self.offsets[:-1]]

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up a large array of term hashes and return the input positions and term ids of the matches."""
        shift = np.uint64(64 - _FILTER_BITS)
        prefix_filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        prefix_filter[self.terms >> shift] = True
        positions = np.flatnonzero(prefix_filter[terms >> shift])
        term_ids = self.terms.searchsorted(terms[positions]).clip(
            max=len(self.terms) - 1
        )
        is_match = self.terms[term_ids] == terms[positions]
        return positions[is_match], term_ids[is_match]

    def retrieve(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(entry, score)`` where the impacts for the distinct ``term_ids`` sum to at least ``threshold``."""
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        while True:
            cursors.sort(key=attrgetter("entry"))
            upper_bounds = zip(
                cursors, accumulate(cursor.term_max for cursor in cursors), strict=True
            )
            pivot = next(
                (cursor.entry for cursor, bound in upper_bounds if bound >= threshold),
                math.inf,
            )
            if pivot == math.inf:
                return
            active_cursors = [cursor for cursor in cursors if cursor.entry <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_around(pivot) for cursor in active_cursors), strict=True
            )
            if sum(block_maxima) < threshold:
                target = min(
                    [
                        *block_ends,
                        *(cursor.entry for cursor in cursors[len(active_cursors) :]),
                    ]
                )
            elif active_cursors[0].entry < pivot:
                target = pivot
            else:
                if (
                    score := sum(cursor.impact for cursor in active_cursors)
                ) >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in active_cursors:
                cursor.advance(target)

    def scores(self, term_ids: Iterable[int], start: int, end: int) -> dict[int, float]:
        """Score every entry in ``[start, end)`` that matches any of the terms, without applying a threshold."""
        scores = {}
        for cursor in (_PostingCursor(self, term_id) for term_id in term_ids):
            cursor.advance(start)
            while cursor.entry < end:
                scores[cursor.entry] = scores.get(cursor.entry, 0.0) + cursor.impact
                cursor.advance(cursor.entry + 1)
        return scores


class _PostingCursor:
    """A cursor over one term's posting list. ``entry`` is infinity once the list is exhausted."""

    def __init__(self, index: InvertedIndex, term_id: int):
        self._index = index
        self._first_block = int(index.first_block[term_id])
        self._start, self._end = index.offsets[term_id : term_id + 2].tolist()
        self._place, self.entry = self._start, int(index.entries[self._start])
        self.term_max = float(index.term_max[term_id])

    @property
    def impact(self) -> float:
        return float(self._index.impacts[self._place])

    def advance(self, target: float) -> None:
        self._place = bisect_left(self._index.entries, target, self._place, self._end)
        self.entry = (
            int(self._index.entries[self._place])
            if self._place < self._end
            else math.inf
        )

    def block_around(self, entry: int) -> tuple[float, float]:
        """Return the maximum impact and exclusive end entry of the block that would contain ``entry``."""
        index = self._index
        position = bisect_left(index.entries, entry, self._place, self._end)
        if position == self._end:
            return 0.0, math.inf
        block = (position - self._start) // index.block_size
        last_position = min(self._start + (block + 1) * index.block_size, self._end) - 1
        return (
            float(index.block_max[self._first_block + block]),
            int(index.entries[last_position]) + 1,
        )
