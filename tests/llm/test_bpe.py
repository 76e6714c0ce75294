"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import base64
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import bpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_prose,
    table_of,
)
from tests.support import bag

ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return make_encoding(ranks).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(ASSIGNED_CHARACTERS) | st.text("aé's1. \n\x1c\x7f\xa0")))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_pieces_of_varying_length(vocabulary, expected_ids):
    runs = [character * 300 for character in "a =語"]
    runs.append(generate_prose(0, 99).replace(" ", "").replace(".", ""))
    texts = [run[:length] for run in runs for length in range(300)] + ["<|endoftext|>"]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_encodes_batch_split_into_many_slices(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_SPLIT_BYTES", 100)
    texts = ["", *[generate_prose(length, length) for length in range(1, 40)], ""]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging():
    ranks = SINGLE_BYTES | {b"aa": 256, b"xyz": 300}
    texts = ["aaa", "xyz", "xyzz"]
    actual = bpe.Vocabulary(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == [[256, 97], [300], list(b"xyzz")]
    assert actual == make_encoding(ranks).encode_ordinary_batch(texts)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="byte 0"):
        bpe.Vocabulary({b"a": 0})


def test_edge_case_and_long_texts_round_trip_in_spark(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 200_000), "ab" * 20_000]
    encoded = bpe.encode(make_docs_df(spark, enumerate(texts)), vocabulary)
    actual = collect_by_id(bpe.decode(encoded, vocabulary))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].token_ids == expected_ids(text or "")
        assert actual[doc_id].decoded == (text or "").encode()


def test_invalid_token_ids_decode_to_null(spark):
    cases = [
        ([104, 255], b"h\xff"),
        ([], b""),
        (None, None),
        ([1, None], None),
        ([-1, 256], None),
    ]
    df = table_of(spark, cases, "token_ids ARRAY<BIGINT>, expected BINARY")
    decoded = bpe.decode(df, bpe.Vocabulary(SINGLE_BYTES))
    assert decoded.filter("decoded <=> expected").count() == len(cases)


def test_job_matches_tiktoken_on_sample_data(spark, sample_dir, expected_ids):
    def build_expected_row(doc_id, text, **_):
        ids = expected_ids(text)
        joined_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *[sha256(value.encode()).hexdigest() for value in (joined_ids, text)],
        )

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert bag(bpe.run_bpe_round_trip(spark, sample_dir)) == bag(
        build_expected_row(**doc) for doc in docs
    )
