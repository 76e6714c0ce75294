"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from adtally.llm.words import RollingHash


class Tile(NamedTuple):
    """A word sequence shared by an item and a document, with zero-based word positions."""

    item_start: int
    doc_start: int
    length: int


class UnmarkedWords:
    """The hashes and ascending positions of a text's words that are not yet covered by a tile."""

    def __init__(self, words: np.ndarray, positions: np.ndarray) -> None:
        self.words, self.positions = words, positions
        self._rolling = RollingHash(words)

    def windows(self, length: int) -> dict[int, int]:
        """Return the hash of every contiguous window of ``length`` words, keyed by start index."""
        starts = np.arange(max(len(self.words) - length + 1, 0))
        starts = starts[
            self.positions[starts + length - 1] - self.positions[starts] < length
        ]
        hashes = self._rolling.between(starts, starts + length)
        return dict(zip(starts.tolist(), hashes.tolist(), strict=True))

    def without(self, mask: np.ndarray) -> UnmarkedWords:
        """Return a copy without the words selected by ``mask``."""
        return UnmarkedWords(self.words[~mask], self.positions[~mask])


def greedy_string_tiling(
    item: UnmarkedWords, doc: UnmarkedWords, min_match: int
) -> list[Tile]:
    """Tile both texts with non-overlapping common word sequences, longest first.

    Ties are broken by the earliest position in the item, then in the document.
    """
    tiles, max_length = [], len(item.words)
    while length := _longest_match_length(item, doc, min_match, max_length):
        doc_starts_by_hash = defaultdict(deque)
        for start, window_hash in doc.windows(length).items():
            doc_starts_by_hash[window_hash].append(start)
        item_marked = np.zeros(len(item.words), bool)
        doc_marked = np.zeros(len(doc.words), bool)
        for start, window_hash in item.windows(length).items():
            item_slice = slice(start, start + length)
            while doc_starts_by_hash.get(window_hash) and not item_marked[start]:
                doc_start = doc_starts_by_hash[window_hash].popleft()
                doc_slice = slice(doc_start, doc_start + length)
                if not doc_marked[doc_slice].any() and np.array_equal(
                    item.words[item_slice], doc.words[doc_slice]
                ):
                    item_marked[item_slice] = doc_marked[doc_slice] = True
                    tiles.append(
                        Tile(item.positions[start], doc.positions[doc_start], length)
                    )
        item = item.without(item_marked)
        doc = doc.without(doc_marked)
        max_length = length - 1
    return tiles


def _longest_match_length(
    item: UnmarkedWords, doc: UnmarkedWords, min_length: int, max_length: int
) -> int:
    """Return the longest length in the range at which the texts share a window hash, or 0.

    The binary search tries the maximum length first, because most leaked items appear in full.
    """
    longest = 0
    max_length = min(max_length, len(item.words), len(doc.words))
    length = max_length
    while min_length <= max_length:
        if set(item.windows(length).values()).isdisjoint(doc.windows(length).values()):
            max_length = length - 1
        else:
            longest, min_length = length, length + 1
        length = (min_length + max_length) // 2
    return longest
