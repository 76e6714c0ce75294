"""Vectorized byte-pair encoding (BPE) merges over batches of pre-tokenized pieces."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from adtally.llm.words import HASH_BASES

# Sentinel for padding, positions vacated by a merge, and the rank of a pair that has no merge.
NO_TOKEN = np.iinfo(np.int32).max

# Pieces are padded to the smallest width that fits. Vectorized merging is quadratic in the length,
# so longer pieces are merged one at a time with a heap.
BUCKET_WIDTHS = (1, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)


class PairTable:
    """Linear-probing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, merges: Mapping[tuple[int, int], int]) -> None:
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._ranks = np.full(2**self._bits, NO_TOKEN, np.int32)
        keys = self._key(*np.array(list(merges), np.int32).reshape(-1, 2).T)
        ranks = np.array(list(merges.values()), np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, which is also the merged token id, or ``NO_TOKEN`` if absent."""
        keys = self._key(left, right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys >= 0) & (slot_keys != keys[pending])]
            slots[pending] = self._next(slots[pending])
        return self._ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[tuple[int, int], int]:
        """Return the table as a dict for single-pair lookups."""
        occupied = self._keys >= 0
        pairs = (divmod(key, 2**32) for key in self._keys[occupied].tolist())
        return dict(zip(pairs, self._ranks[occupied].tolist(), strict=True))

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(HASH_BASES[0]) >> (64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


def merge_pieces(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pair_table: PairTable
) -> None:
    """Apply BPE merges to each slice of ``ids`` in place, filling the gaps with ``NO_TOKEN``."""
    for prev_width, width in pairwise(BUCKET_WIDTHS):
        in_bucket = (lengths > prev_width) & (lengths <= width)
        token_mask = np.arange(width) < lengths[in_bucket, None]
        indices = (starts[in_bucket, None] + np.arange(width))[token_mask]
        # Pad both sides so that every merged token has two neighbours.
        matrix = np.full((len(token_mask), width + 2), NO_TOKEN, np.int32)
        matrix[:, 1:-1][token_mask] = ids[indices]
        ids[indices] = _merge_rows(matrix, pair_table)[:, 1:-1][token_mask]

    is_long = lengths > BUCKET_WIDTHS[-1]
    merges = pair_table.as_dict() if is_long.any() else {}
    for start, end in zip(starts[is_long], (starts + lengths)[is_long], strict=True):
        ids[start:end] = _merge_long_piece(ids[start:end].tolist(), merges)


def _merge_rows(matrix: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Merge each row's leftmost lowest-rank pair, one per pass, until no merges remain."""
    result, active = np.full_like(matrix, NO_TOKEN), np.arange(len(matrix))
    ranks = pair_table.ranks(matrix[:, :-1], matrix[:, 1:])
    while len(active):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(active)), pos]
        done = merged == NO_TOKEN
        result[active[done], : matrix.shape[1]] = matrix[done]
        active, matrix, ranks, pos, merged = (
            x[~done] for x in (active, matrix, ranks, pos, merged)
        )

        shift_mask = np.arange(matrix.shape[1] - 1) > pos[:, None]
        matrix = np.where(shift_mask, matrix[:, 1:], matrix[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        rows = np.arange(len(active))
        matrix[rows, pos] = merged
        ranks[rows, pos - 1] = pair_table.ranks(matrix[rows, pos - 1], merged)
        ranks[rows, pos] = pair_table.ranks(merged, matrix[rows, pos + 1])
    return result


def _merge_long_piece(
    ids: list[int], merges: Mapping[tuple[int, int], int]
) -> list[int]:
    """Apply merges in the same order as :func:`_merge_rows`, using a heap and a linked list."""
    ids = [NO_TOKEN, *ids, NO_TOKEN]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))
    heap = [
        (merges[pair], pos) for pos, pair in enumerate(pairwise(ids)) if pair in merges
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        if merges.get((ids[pos], ids[next_pos[pos]])) != rank:
            continue
        ids[pos], ids[next_pos[pos]] = rank, NO_TOKEN
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if (pair := (ids[left], ids[next_pos[left]])) in merges:
                heapq.heappush(heap, (merges[pair], left))
    return ids[1:-1]
