"""Test vectorised tokenization and hashing against a pure Python reference."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import ragged
from adtally.llm.words import tokenize_on_punctuation, tokenize_on_whitespace
from tests.llm.support import ascii_lower, words_of

TEXTS = st.lists(st.text("abAB\x00é😀 \n\r\x1c", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_on_whitespace(pa.array(["sliced off", *texts])[1:])
    actual = ragged.to_lists(words.strings(), words.offsets).to_pylist()
    assert actual == [words_of(ascii_lower(text)) for text in texts]
    word_hash_pairs = set(
        zip(words.strings().to_pylist(), words.hashes().tolist(), strict=True)
    )
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(dict(word_hash_pairs).values()))
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    variants += ["a" * length for length in range(1, 100)]
    assert (
        len(set(tokenize_on_whitespace(pa.array([" ".join(variants)])).hashes())) == 199
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_set_sizes_and_intersections_match_reference(texts, shingle_size):
    def get_shingles(text):
        words = words_of(ascii_lower(text))
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_hashes, offsets = tokenize_on_whitespace(pa.array(texts)).shingle_sets(
        shingle_size
    )
    hashes_per_text = np.split(shingle_hashes, offsets[1:-1])
    assert [len(hashes) for hashes in hashes_per_text] == [
        len(get_shingles(text)) for text in texts
    ]
    for i, j in combinations(range(len(texts)), 2):
        assert len(set(hashes_per_text[i]) & set(hashes_per_text[j])) == len(
            get_shingles(texts[i]) & get_shingles(texts[j])
        )


def test_splits_words_on_unicode_punctuation():
    words = tokenize_on_punctuation(pa.array(["«ÉTÉ»—don’t…\xa0x_1、語。"]))
    assert words.strings().to_pylist() == ["été", "don", "t", "x", "1", "語"]
