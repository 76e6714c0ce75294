"""Tests for span-level deduplication. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from adtally.llm import span_dedup
from adtally.llm.span_dedup import SpanThresholds, dedup_spans
from adtally.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_docs_df,
    edited,
    generate_prose,
    words_of,
)
from tests.support import bag


def sentences_of(text):
    sentences = []
    for line in ascii_lower(text).split("\n"):
        sentences.append([])
        for word in words_of(line):
            sentences[-1].append(word)
            if re.search(r"""[.!?]["')\]]?\Z""", word):
                sentences.append([])
    return [sentence for sentence in sentences if sentence]


def brute_force_span_dedup(texts, thresholds):
    """Yield the words left in each text after brute-force deduplication of sentence spans."""
    seen = set()
    for sentences in map(sentences_of, texts):
        words_by_span = {
            (start, end): sum(sentences[start:end], [])
            for end in range(len(sentences) + 1)
            for start in range(end)
        }
        eligible_spans = {
            (start, end)
            for (start, end), words in words_by_span.items()
            if len(words) >= thresholds.enough_words
            or (
                end - start >= thresholds.sentences
                and len(words) >= thresholds.min_words
            )
        }
        removed_indices = set()
        for start, end in sorted(eligible_spans):
            if {(start + 1, end), (start, end - 1)} - eligible_spans:
                if tuple(words_by_span[start, end]) in seen:
                    removed_indices.update(range(start, end))
                seen.add(tuple(words_by_span[start, end]))
        yield [
            word
            for i, words in enumerate(sentences)
            if i not in removed_indices
            for word in words
        ]


def test_random_texts_match_brute_force(spark, at_scale):
    rng = random.Random(0)
    thresholds = SpanThresholds(sentences=3, min_words=5, enough_words=8)
    fragments = ["a. ", "B! ", "c d.\n", "é e f\n", 'g h i j k l?" ', "m  ", "\r\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    rows_by_id = collect_by_id(
        dedup_spans(make_docs_df(spark, enumerate(texts)), thresholds)
    )
    for doc_id, expected in enumerate(brute_force_span_dedup(texts, thresholds)):
        row, remaining_bytes = rows_by_id[doc_id], bytearray(
            (texts[doc_id] or "").encode()
        )
        assert words_of(ascii_lower(row.text)) == expected
        assert row.n_removed_words == len(words_of(texts[doc_id])) - len(expected)
        assert row.n_sentences == len(sentences_of(texts[doc_id]))
        for start, end in reversed(row.removed):
            del remaining_bytes[start:end]
        assert remaining_bytes.decode() == row.text
    assert 50 < sum(bool(row.removed) for row in rows_by_id.values()) < 190


def test_removes_later_occurrences_of_a_passage(spark):
    passage = generate_prose(1, 55)
    long_text = generate_prose(2, 150_000)
    footer = "All rights reserved. Do. Not."
    cases = [
        (1, f"First.\n{passage}\n{footer}", f"First.\n{passage}\n{footer}"),
        (1, passage, passage),
        (None, passage, passage),
        (2, f"Before. {passage.upper()} After.\n{footer}", f"Before. After.\n{footer}"),
        (3, f"Left. {passage}\nRight.", "Left.\nRight."),
        (4, f"Above.\n{passage}\nBelow.", "Above.\nBelow."),
        *[(5, passage, "")] * 2,
        (6, f"{long_text} {passage}", long_text),
        (
            None,
            f"{generate_prose(3, 60)}\nBetween.\n{generate_prose(3, 60)}",
            f"{generate_prose(3, 60)}\nBetween.",
        ),
    ]
    deduped_df = dedup_spans(make_docs_df(spark, [case[:2] for case in cases]))
    assert bag(deduped_df.select("doc_id", "text")) == bag(case[::2] for case in cases)


def test_removes_mid_sentence_duplicates_of_at_least_51_words(spark):
    short_span, long_span = (
        generate_prose(length, length).replace(".", "") for length in (50, 51)
    )
    texts = [
        f"a {short_span} b {long_span} c.",
        f"d {short_span} e.",
        f"f {long_span} g.",
        f"h {long_span}\ni.",
        long_span,
    ]
    rows_by_id = collect_by_id(dedup_spans(make_docs_df(spark, enumerate(texts))))
    assert [rows_by_id[i].text for i in range(5)] == [*texts[:2], "f g.", "h\ni.", ""]
    assert [rows_by_id[i].n_removed_words for i in range(5)] == [0, 0, 51, 51, 51]
    assert [rows_by_id[i].n_removed_sentences for i in range(5)] == [0, 0, 0, 0, 1]


def test_near_duplicates_without_sentence_boundaries_match_brute_force(spark, at_scale):
    texts = [
        edited(generate_prose(seed % 5, 300), 6, seed).replace(".", "")
        for seed in range(60)
    ]
    texts.append(
        f"{generate_prose(9, 70)} between {generate_prose(9, 70)} after".replace(
            ".", ""
        )
    )
    texts.append("on and " * 60 + "on")
    rows_by_id = collect_by_id(dedup_spans(make_docs_df(spark, enumerate(texts))))
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_indices = set()
        for start in range(len(words) - 50):
            if (window := tuple(words[start : start + 51])) in seen:
                removed_indices.update(range(start, start + 51))
            seen.add(window)
        assert rows_by_id[doc_id].text == " ".join(
            w for i, w in enumerate(words) if i not in removed_indices
        )
    assert sum(bool(row.removed) for row in rows_by_id.values()) > 50


def test_duplicates_do_not_materialize_one_row_per_word(spark, monkeypatch):
    row_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(span_dedup, "materialize", spy_materialize)
    texts = [
        f"head{i} {generate_prose(1, 1000)} tail{i}".replace(".", "") for i in range(20)
    ]
    rows_by_id = collect_by_id(dedup_spans(make_docs_df(spark, enumerate(texts))))
    assert [rows_by_id[i].n_removed_words for i in range(20)] == [0] + [1000] * 19
    assert sum(row_counts) < 20 * 1000 / 4


@pytest.mark.parametrize("has_hot_keys", [False, True])
def test_window_dedup_with_null_and_duplicate_ids_matches_brute_force(
    request, spark, has_hot_keys
):
    if has_hot_keys:
        request.getfixturevalue("at_scale")
    rng = random.Random(0)
    thresholds = SpanThresholds(enough_words=1000, passage_words=9)
    texts = [edited(generate_prose(seed % 4, 40), seed % 3, seed) for seed in range(60)]
    texts += [
        f"{generate_prose(seed, seed % 3 + 1)} {generate_prose(99, 14)}"
        for seed in range(200)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(40)]
    texts = [text.replace(".", "") for text in texts] + EDGE_CASE_TEXTS
    docs = [(rng.choice([None, *range(30)]), text) for text in texts]
    docs += docs[::9]

    def get_windows(text):
        words = words_of(text)
        return [tuple(words[start : start + 9]) for start in range(len(words) - 8)]

    def get_remaining_words(doc_id, text):
        earlier_texts = [
            other for i, other in docs if None not in (i, doc_id) and i < doc_id
        ]
        seen = {window for other in earlier_texts for window in get_windows(other)}
        removed_indices = set()
        for start, window in enumerate(get_windows(text)):
            if window in seen:
                removed_indices.update(range(start, start + 9))
            seen.add(window)
        return tuple(
            word for i, word in enumerate(words_of(text)) if i not in removed_indices
        )

    result_rows = dedup_spans(make_docs_df(spark, docs), thresholds).collect()
    expected = bag((doc_id, get_remaining_words(doc_id, text)) for doc_id, text in docs)
    assert (
        bag((row.doc_id, tuple(words_of(row.text))) for row in result_rows) == expected
    )
