"""Vectorized tokenization and hashing of text batches, avoiding a Python object per word."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm import ragged

# Unrelated odd bases for two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class RollingHash:
    """A Karp-Rabin rolling hash over word hashes, with constant-time range queries."""

    def __init__(self, hashes: np.ndarray, base: int = HASH_BASES[0]) -> None:
        count = len(hashes)
        self._sums = np.zeros(count + 1, np.uint64)
        weighted = hashes.view(np.uint64) * np.full(count, base, np.uint64).cumprod()
        np.cumsum(weighted, out=self._sums[1:])
        self._inverse_powers = np.full(count, pow(base, -1, 2**64), np.uint64).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open word range ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


class TokenizedTexts(NamedTuple):
    """A batch of texts tokenized into words.

    ``data`` holds the lowercased, newline-terminated texts at ``text_offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and ``offsets`` delimits each text's range of word indices.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return ragged.to_texts(self.data, boundaries).take(
            np.arange(len(self.starts)) * 2
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mix64(chunks + bytes_left.view(np.uint64) * np.uint64(HASH_BASES[1]))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_counts)
        byte_offsets = ragged.concat_ranges(1, extra_counts) * 8
        extra_hashes = hash_chunks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_word_idx] += ragged.segment_sums(
            extra_hashes, ragged.lengths_to_offsets(extra_counts)
        )
        return hashes

    def follow(self, separators: bytes) -> np.ndarray:
        """Flag each word, and the end of the data, whose preceding gap contains a given separator."""
        follows_separator = np.zeros(len(self.starts) + 1, bool)
        for separator in separators:
            follows_separator[
                np.searchsorted(self.starts, np.flatnonzero(self.data == separator))
            ] = True
        return follows_separator

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct ``size``-word shingle hashes, and their offsets.

        A text with fewer than ``size`` words yields one shingle; a text with no words yields none.
        """
        lengths = np.diff(self.offsets)
        counts = np.maximum(lengths - size + 1, lengths > 0)
        starts = ragged.concat_ranges(self.offsets[:-1], counts)
        offsets = ragged.lengths_to_offsets(counts)
        ends = starts + np.repeat(np.minimum(lengths, size), counts)
        shingles = mix64(RollingHash(self.hashes()).between(starts, ends))
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        return ragged.select(shingles, offsets, is_first_occurrence[:-1])


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, keeping punctuation and lowercasing only ASCII letters."""
    data, text_offsets = _to_newline_terminated_bytes(pc.ascii_lower(texts))
    return _tokenize_by_mask(
        data, text_offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def tokenize_on_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on whitespace and punctuation, lowercasing all letters."""
    data, text_offsets = _to_newline_terminated_bytes(pc.utf8_lower(texts))
    word_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # The non-ASCII ranges treated as separators are U+0080-00BF, U+2000-203F and U+3000-303F.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    word_mask[two_byte_starts[:, None] + np.arange(2)] = False
    word_mask[three_byte_starts[:, None] + np.arange(3)] = False
    return _tokenize_by_mask(data, text_offsets, word_mask)


def _to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return ragged.from_texts(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _tokenize_by_mask(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
