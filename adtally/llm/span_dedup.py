"""Span-level deduplication: remove repeated sentence runs and word windows across a corpus."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm import ragged
from adtally.llm.batches import make_batch_udf
from adtally.llm.columns import document_text
from adtally.llm.corpus import Corpus
from adtally.llm.frames import staged, with_lookup_results
from adtally.llm.words import (
    HASH_BASES,
    RollingHash,
    TokenizedTexts,
    mix64,
    tokenize_on_whitespace,
)
from adtally.operators.joins import skew_safe_join, union_all
from adtally.operators.skew import HotKeys, is_broadcastable
from adtally.sources.scratch import materialize, scratch_scope

_SPAN_HASH = ["hash_high", "hash_low"]
_SPANS = "spans ARRAY<STRUCT<hash_high BIGINT, hash_low BIGINT>>"
_STRETCH_HASH = ["seed", "hash_high"]
_SEEDS = "seeds ARRAY<STRUCT<seed BIGINT, hash_high BIGINT>>"
_RESULTS = (
    "text STRING, n_sentences BIGINT, n_removed_sentences BIGINT, n_removed_words BIGINT, "
    "removed ARRAY<STRUCT<start BIGINT, end BIGINT>>"
)
_IS_FULL_STOP = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSER = np.isin(np.arange(256), list(b"\"')]"))


class SpanThresholds(NamedTuple):
    """Minimum lengths for a repeated span to count as a duplicate rather than a coincidence.

    A run of whole sentences needs either ``sentences`` sentences and ``min_words`` words, or
    ``enough_words`` words. A passage with arbitrary boundaries needs ``passage_words`` words.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 40
    passage_words: int = 51


def dedup_spans(
    docs: DataFrame, length: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Remove duplicate spans from each document, keeping only the first occurrence.

    A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``. A text's spans are
    the shortest sentence runs that satisfy ``length`` and start or end at each sentence, plus all
    sliding windows of ``passage_words`` words. Spans are compared word by word, ignoring whitespace
    and ASCII case. The first occurrence is the earliest position in the lowest ``doc_id``. A
    repeated passage is therefore removed in full if it is at least one window long, or if it
    consists of whole sentences and is at least one run long.

    Replaces ``text`` and adds ``n_sentences``, ``n_removed_sentences`` (fully removed sentences),
    ``n_removed_words`` and ``removed`` (the byte ranges deleted from the original text). Null text
    becomes an empty string. Rows with the same id are not deduplicated against each other, and all
    of them are returned. A row with a null id is only deduplicated within its own text.
    """
    spans_udf = make_batch_udf(partial(_extract_distinct_spans, length), _SPANS)
    remove_spans_udf = make_batch_udf(partial(_remove_repeated_spans, length), _RESULTS)
    texts = docs.select("doc_id", document_text().alias("text"))
    with staged(docs.sparkSession) as persist:
        runs = _find_duplicate_spans(
            texts.select("doc_id", F.inline(spans_udf(F.col("text"))["spans"]))
        )
        segments = _find_shared_segments(texts, length.passage_words)
        copies = segments.filter("is_copy").drop("is_copy")
        originals = segments.filter("NOT is_copy")
        windows = _find_duplicate_spans(
            _find_candidate_windows(texts, originals, length.passage_words)
        )
        duplicate_hashes = persist(
            union_all([runs, copies, windows])
            .groupBy(F.col("doc_id").alias("key"))
            .agg(F.collect_set("hash_high").alias("hashes"))
        )

    def remove_duplicates(lookup_row: Column) -> Column:
        return remove_spans_udf(
            document_text(), F.coalesce(lookup_row["hashes"], F.array())
        )

    return with_lookup_results(
        docs, F.col("doc_id"), duplicate_hashes, remove_duplicates
    )


def _find_duplicate_spans(span_hashes: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``hash_high`` for spans that also occur in an earlier document."""
    with scratch_scope() as persist:
        occurrences = _with_first_id(materialize(span_hashes), _SPAN_HASH)
        return persist(
            occurrences.filter("doc_id > first_id").select("doc_id", "hash_high")
        )


def _with_first_id(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``first_id``, the minimum ``doc_id`` per key, to a materialized DataFrame.

    Non-skewed rows need a single shuffle. Hot keys would overload a task, but there are few of them
    at any scale, so their rows get the id through a join instead.
    """
    first_id = F.min("doc_id")
    regular_df, hot_df = HotKeys.of(df, keys).split(df)
    first_ids = materialize(hot_df.groupBy(*keys).agg(first_id.alias("first_id")))
    hot_df = skew_safe_join(
        hot_df, first_ids, keys, "inner", spread_by="doc_id", keys_like=df
    )
    return regular_df.withColumn(
        "first_id", first_id.over(Window.partitionBy(keys))
    ).unionByName(hot_df)


def _find_shared_segments(texts: DataFrame, size: int) -> DataFrame:
    """Return ``doc_id``, ``hash_high`` and ``is_copy`` for segments that may share a window.

    If a segment is a copy of one in an earlier document, all its windows are duplicates and only
    the original is needed for further comparison. Identical windows have identical seeds, so an
    original needs a window-level check only if another document has an original with the same
    seed. This is assumed to be true for every hot seed.
    """
    seeds_udf = make_batch_udf(partial(_extract_distinct_seeds, size), _SEEDS)
    seeds = texts.select("doc_id", F.inline(seeds_udf(F.col("text"))["seeds"]))
    by_segment = Window.partitionBy(_STRETCH_HASH)
    by_seed = Window.partitionBy("seed")
    is_copy = F.col("doc_id") > F.col("first_id")
    has_shared_seed = F.min("first_id").over(by_seed) < F.max("first_id").over(by_seed)
    with scratch_scope() as persist:
        seeds = materialize(seeds.filter(F.col("doc_id").isNotNull()))
        regular_df, hot_df = HotKeys.of(seeds, ["seed"]).split(seeds)
        # Repartition by seed so that both window specs share a single shuffle.
        shared_segments = (
            regular_df.repartition("seed")
            .withColumn("first_id", F.min("doc_id").over(by_segment))
            .withColumn("has_rival", has_shared_seed)
            .filter(is_copy | F.col("has_rival"))
            .drop("has_rival")
            .unionByName(_with_first_id(hot_df, _STRETCH_HASH))
        )
        return persist(
            shared_segments.select("doc_id", "hash_high", is_copy.alias("is_copy"))
        )


def _find_candidate_windows(
    texts: DataFrame, segments: DataFrame, size: int
) -> DataFrame:
    """Return the ``doc_id`` and hash of each window in the given segments."""
    windows_udf = make_batch_udf(partial(_extract_seeded_windows, size), _SPANS)
    hashes = F.collect_set("hash_high").alias("hashes")
    lookup = materialize(segments.groupBy("doc_id").agg(hashes))
    joined = texts.join(
        lookup.hint("broadcast" if is_broadcastable(lookup) else "shuffle_hash"),
        "doc_id",
    )
    return joined.select(
        "doc_id", F.inline(windows_udf(F.col("text"), F.col("hashes"))["spans"])
    )


class _Windows:
    """All sliding windows of ``size`` words in a batch of texts.

    Window ``i`` covers words ``[starts[i], ends[i])`` and belongs to text ``owners[i]``.
    """

    def __init__(self, word_hashes: np.ndarray, offsets: np.ndarray, size: int) -> None:
        self.word_hashes, self.size = word_hashes, size
        counts = np.maximum(np.diff(offsets) - size + 1, 0)
        self.starts = ragged.concat_ranges(offsets[:-1], counts)
        self.ends = self.starts + size
        self.owners = ragged.owners(ragged.lengths_to_offsets(counts))

    def hashes(self, base: int) -> np.ndarray:
        """Return a 64-bit hash of the words in each window."""
        return RollingHash(self.word_hashes, base).between(self.starts, self.ends)

    def seeds(self) -> np.ndarray:
        """Return each window's minimizer: the minimum hash of its half-window-length n-grams.

        Adjacent windows usually share the same minimizer.
        """
        ngram_size = (self.size + 1) // 2
        positions = np.arange(len(self.word_hashes) - ngram_size + 1)
        min_hashes = mix64(
            RollingHash(self.word_hashes).between(positions, positions + ngram_size)
        )
        covered = ngram_size
        while covered < self.size:
            step = min(covered - ngram_size + 1, self.size - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return min_hashes[self.starts]


class _Segments:
    """Consecutive windows with the same seed, merged into segments.

    Segment ``i`` merges ``counts[i]`` windows with seed ``seeds[i]``. It covers words
    ``[starts[i], ends[i])`` and belongs to text ``owners[i]``.
    """

    def __init__(self, windows: _Windows) -> None:
        self.word_hashes = windows.word_hashes
        seeds = windows.seeds()
        text_indices = windows.owners
        is_segment_start = np.ones(len(seeds), bool)
        is_segment_start[1:] = (seeds[1:] != seeds[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        first_windows = np.flatnonzero(is_segment_start)
        self.counts = np.diff(first_windows, append=len(seeds))
        self.seeds = seeds[first_windows]
        self.owners = text_indices[first_windows]
        self.starts, self.ends = (
            windows.starts[first_windows],
            windows.ends[first_windows + self.counts - 1],
        )

    def hashes(self, base: int) -> np.ndarray:
        """Return a 64-bit hash of the words in each segment."""
        return RollingHash(self.word_hashes, base).between(self.starts, self.ends)


class _Spans:
    """Sentence boundaries and sentence runs for a batch of texts.

    ``bounds`` holds each sentence's word offset, and ``offsets`` holds each text's sentence offset.
    Span ``i`` covers sentences ``[firsts[i], ends[i])`` and belongs to text ``owners[i]``.
    """

    def __init__(self, words: TokenizedTexts, length: SpanThresholds) -> None:
        self.word_hashes = words.hashes()
        self.starts_line = words.follow(b"\n")
        self.starts_line[0] = True
        last_byte = words.data[words.ends - 1]
        prev_byte = words.data[words.ends - 2]
        ends_sentence = (
            _IS_FULL_STOP[last_byte] | _IS_CLOSER[last_byte] & _IS_FULL_STOP[prev_byte]
        )
        self.bounds = np.flatnonzero(self.starts_line | np.append(False, ends_sentence))
        self.offsets = np.searchsorted(self.bounds, words.offsets)

        n_sentences = len(self.bounds) - 1
        forward_ends = _find_run_ends(self.bounds, length)
        backward_starts = n_sentences - _find_run_ends(-self.bounds[::-1], length)[::-1]
        starts = np.concatenate([np.arange(n_sentences), backward_starts])
        ends = np.concatenate([forward_ends, np.arange(n_sentences) + 1])
        text_indices = np.tile(ragged.owners(self.offsets), 2)
        in_bounds = (starts >= self.offsets[text_indices]) & (
            ends <= self.offsets[text_indices + 1]
        )
        _, unique_indices = np.unique(
            (starts * (n_sentences + 1) + ends)[in_bounds], return_index=True
        )
        self.firsts, self.ends, self.owners = (
            x[in_bounds][unique_indices] for x in (starts, ends, text_indices)
        )

    def hashes(self, base: int) -> np.ndarray:
        """Return a 64-bit hash of the words in each span."""
        rolling_hash = RollingHash(self.word_hashes, base)
        return rolling_hash.between(self.bounds[self.firsts], self.bounds[self.ends])


def _find_run_ends(bounds: np.ndarray, length: SpanThresholds) -> np.ndarray:
    """Return the end of the shortest qualifying run from each sentence, ignoring text boundaries."""
    by_sentences = np.arange(len(bounds) - 1) + length.sentences
    by_min_words = np.searchsorted(bounds, bounds[:-1] + length.min_words)
    by_enough_words = np.searchsorted(bounds, bounds[:-1] + length.enough_words)
    return np.minimum(np.maximum(by_sentences, by_min_words), by_enough_words)


def _salt_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they only match within the same text."""
    return hashes.view(np.uint64) + mix64(text_indices.astype(np.uint64))


def _is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(keys), bool)
    is_first[np.unique(keys, return_index=True)[1]] = True
    return is_first


def _is_in_text_list(keys: np.ndarray, hash_lists: pa.ListArray) -> np.ndarray:
    """Return whether each key from :func:`_salt_by_text` matches a hash in its text's list."""
    text_indices = ragged.owners(
        ragged.lengths_to_offsets(hash_lists.value_lengths().to_numpy())
    )
    salted_hashes = pa.array(
        _salt_by_text(hash_lists.flatten().to_numpy(), text_indices)
    )
    return pc.is_in(keys, salted_hashes).to_numpy(zero_copy_only=False)


def _build_span_lists(
    hash_parts: list[np.ndarray], text_indices: np.ndarray, text_count: int
) -> pa.ListArray:
    is_first = _is_first_occurrence(_salt_by_text(hash_parts[0], text_indices))
    distinct = [part[is_first].view(np.int64) for part in hash_parts]
    offsets = np.searchsorted(text_indices[is_first], np.arange(text_count + 1))
    return ragged.to_lists(pa.StructArray.from_arrays(distinct, _SPAN_HASH), offsets)


def _extract_distinct_spans(length: SpanThresholds, texts: pa.Array) -> dict:
    spans = _Spans(tokenize_on_whitespace(texts), length)
    return {
        "spans": _build_span_lists(
            [spans.hashes(base) for base in HASH_BASES], spans.owners, len(texts)
        )
    }


def _extract_distinct_seeds(size: int, texts: pa.Array) -> dict:
    words = tokenize_on_whitespace(texts)
    segments = _Segments(_Windows(words.hashes(), words.offsets, size))
    hashes = segments.hashes(HASH_BASES[0])
    is_first = _is_first_occurrence(_salt_by_text(hashes, segments.owners))
    distinct = [part[is_first].view(np.int64) for part in (segments.seeds, hashes)]
    offsets = np.searchsorted(segments.owners[is_first], np.arange(len(texts) + 1))
    return {
        "seeds": ragged.to_lists(
            pa.StructArray.from_arrays(distinct, _STRETCH_HASH), offsets
        )
    }


def _extract_seeded_windows(size: int, texts: pa.Array, wanted: pa.ListArray) -> dict:
    words = tokenize_on_whitespace(texts)
    windows = _Windows(words.hashes(), words.offsets, size)
    segments = _Segments(windows)
    segment_mask = _is_in_text_list(
        _salt_by_text(segments.hashes(HASH_BASES[0]), segments.owners), wanted
    )
    window_mask = np.repeat(segment_mask, segments.counts)
    hash_parts = [windows.hashes(base)[window_mask] for base in HASH_BASES]
    return {
        "spans": _build_span_lists(hash_parts, windows.owners[window_mask], len(texts))
    }


def _mark_repeated_words(
    spans: _Spans, windows: _Windows, seen_before: pa.ListArray
) -> np.ndarray:
    """Return a mask of the words in spans that already occurred in the same or an earlier text."""

    def is_duplicate(candidates: _Spans | _Windows | _Segments) -> np.ndarray:
        keys = _salt_by_text(candidates.hashes(HASH_BASES[0]), candidates.owners)
        return ~_is_first_occurrence(keys) | _is_in_text_list(keys, seen_before)

    segments = _Segments(windows)
    run_mask = is_duplicate(spans)
    window_mask = is_duplicate(windows) | np.repeat(
        is_duplicate(segments), segments.counts
    )
    starts = np.append(
        spans.bounds[spans.firsts[run_mask]], windows.starts[window_mask]
    )
    ends = np.append(spans.bounds[spans.ends[run_mask]], windows.ends[window_mask])
    count_per_word = partial(np.bincount, minlength=len(spans.word_hashes) + 1)
    return np.cumsum(count_per_word(starts) - count_per_word(ends))[:-1] > 0


def _remove_repeated_spans(
    length: SpanThresholds, texts: pa.Array, seen_before: pa.ListArray
) -> dict:
    words = tokenize_on_whitespace(texts)
    spans = _Spans(words, length)
    windows = _Windows(spans.word_hashes, words.offsets, length.passage_words)
    is_removed = _mark_repeated_words(spans, windows, seen_before)
    removed_word_counts = ragged.segment_sums(is_removed.astype(np.int64), spans.bounds)
    is_sentence_removed = removed_word_counts == np.diff(spans.bounds)

    starts, ends = _removed_byte_ranges(words, spans, is_removed)
    text_indices = np.searchsorted(words.text_offsets, starts, "right") - 1
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    starts = starts - words.text_offsets[text_indices]
    ends = ends - words.text_offsets[text_indices]
    data, text_offsets = ragged.from_texts(texts)
    deduped_data = np.delete(
        data, ragged.concat_ranges(text_offsets[text_indices] + starts, ends - starts)
    )
    removed_ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "text": ragged.to_texts(
            deduped_data,
            text_offsets - ragged.lengths_to_offsets(ends - starts)[offsets],
        ),
        "n_sentences": np.diff(spans.offsets),
        "n_removed_sentences": ragged.segment_sums(
            is_sentence_removed.astype(np.int64), spans.offsets
        ),
        "n_removed_words": ragged.segment_sums(removed_word_counts, spans.offsets),
        "removed": ragged.to_lists(removed_ranges, offsets),
    }


def _removed_byte_ranges(
    words: TokenizedTexts, spans: _Spans, is_removed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets in ``words.data`` of each run of removed words.

    A range includes its trailing whitespace. It includes the leading whitespace instead if it ends
    the text, or if it ends a line whose beginning is retained.
    """
    continues_run = np.append(False, is_removed) & np.append(is_removed, False)
    continues_run[words.offsets] = False
    first_words = np.flatnonzero(is_removed & ~continues_run[:-1])
    next_words = np.flatnonzero(is_removed & ~continues_run[1:]) + 1
    strip_leading = np.isin(next_words, words.offsets)
    strip_leading |= spans.starts_line[next_words] & ~spans.starts_line[first_words]
    starts = words.starts[first_words]
    ends = words.ends[next_words - 1]
    ends[~strip_leading] = words.starts[next_words[~strip_leading]]
    strip_leading &= ~np.isin(first_words, words.offsets)
    starts[strip_leading] = words.ends[first_words[strip_leading] - 1]
    return starts, ends


def run_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already occurred in the same document or an earlier one."""
    return dedup_spans(Corpus(spark, data_dir).documents.select("doc_id", "text"))
