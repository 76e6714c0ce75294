"""Byte-level BPE encoding and decoding, compatible with the tiktoken library."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import ragged
from adtally.llm.batches import make_batch_udf, split_batch
from adtally.llm.columns import document_text
from adtally.llm.corpus import Corpus
from adtally.llm.frames import with_struct_fields
from adtally.llm.merging import NO_TOKEN, PairTable, merge_pieces

# GPT-2 pre-tokenization pattern. It splits text into pieces; merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Each distinct piece is merged once per batch, so larger-than-usual batches save work.
_BATCH_BYTES = 3 * 2**20

# As Python strings, pieces use over 10x the memory of their text, so pre-tokenize in small chunks.
_SPLIT_BYTES = 2**17


class Vocabulary:
    """A mapping from token bytes to ranks (token ids). All 256 single bytes must be tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"The vocabulary has no token for the byte {missing[0]}")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(
            {
                (ranks[token[:split]], ranks[token[split:]]): rank
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            }
        )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local ``.tiktoken`` file, by default the multilingual one in ``TOKENIZER_DIR``."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a file of ranks, or set TOKENIZER_DIR")
        ranks_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        lines = [line.split() for line in ranks_path.read_bytes().splitlines() if line]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. The array must not contain nulls."""
        chunks = [self._split(chunk) for chunk in split_batch(texts, _SPLIT_BYTES)]
        pieces = pa.chunked_array(chunks, pa.list_(pa.binary())).combine_chunks()
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = ragged.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        decoded = pc.binary_join(ragged.to_lists(tokens, offsets), b"")
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def _split(self, texts: pa.Array) -> pa.ListArray:
        matches = [
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.binary()))

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        data, offsets = ragged.from_texts(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        # A piece in the vocabulary maps directly to its id, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        ids[np.repeat(in_vocab, lengths)] = NO_TOKEN
        ids[starts[in_vocab]] = vocab_ids[in_vocab]
        merge_pieces(ids, starts[~in_vocab], lengths[~in_vocab], self._pairs)
        return ragged.to_lists(*ragged.select(ids, offsets, ids != NO_TOKEN))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``token_ids`` of each row's full text; null and empty texts get an empty list.

    No special tokens are used. Rows are encoded independently, in one scan without a shuffle.
    """

    def encode_batch(texts: pa.Array) -> dict:
        return {"token_ids": vocabulary.encode(texts)}

    encode_udf = make_batch_udf(encode_batch, "token_ids ARRAY<INT>", _BATCH_BYTES)
    return with_struct_fields(docs, encode_udf(document_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the list is null or contains a null or unknown id. It may not be valid
    UTF-8, because a token can end in the middle of a character.
    """
    decode_udf = make_batch_udf(
        lambda ids: {"decoded": vocabulary.decode(ids)}, "decoded BINARY"
    )
    return with_struct_fields(df, decode_udf(F.col("token_ids")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the equivalent of :func:`encode` followed by :func:`decode` in a single Python UDF."""

    def round_trip_batch(texts: pa.Array) -> dict:
        ids = vocabulary.encode(texts)
        return {"token_ids": ids, "decoded": vocabulary.decode(ids)}

    round_trip_udf = make_batch_udf(
        round_trip_batch, "token_ids ARRAY<INT>, decoded BINARY", _BATCH_BYTES
    )
    return with_struct_fields(docs, round_trip_udf(document_text()))


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    round_trip_df = round_trip(
        Corpus(spark, data_dir).documents, Vocabulary.load(ranks_file)
    )
    # to_json joins the ids with commas without allocating a string per id.
    joined_ids = F.btrim(F.to_json("token_ids"), F.lit("[]"))
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
