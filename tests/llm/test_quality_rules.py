"""Test text quality metrics against brute force, and the label model against simulated rules."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from adtally.llm.corpus import Corpus
from adtally.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    apply_rules,
    run_quality_rules,
)
from adtally.llm.quality_signals import measure
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    junk,
    generate_prose,
    words_of,
)
from tests.support import bag, get_physical_plan


def brute_force_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_without_python_udfs_or_shuffles(spark):
    rng = random.Random(0)
    fragments = ["a "] * 8 + ["A ", "<é>\n", "😀\r\n", " \n", "aa\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{generate_prose(0, 100_000)} {generate_prose(0, 20)}",
        "x" * 10**6,
    ]
    metrics_df = measure(make_docs_df(spark, enumerate(texts)))
    assert not any(
        operator in get_physical_plan(metrics_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    expected = [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert bag(metrics_df.select(metrics_df.columns[:6])) == bag(expected)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [(0.95, 0.9), (0.9, 0.6), (0.7, 0.8), (0.99, 0.3), (0.5, 0.5)]

    def simulate_votes(true_label):
        is_correct = [
            rng.random() < accuracy[true_label == BAD] for accuracy in accuracies
        ]
        return tuple(
            ABSTAIN if rng.random() < 0.2 else true_label if ok else -true_label
            for ok in is_correct
        )

    vote_pattern_counts = Counter(
        simulate_votes(GOOD if rng.random() < 0.6 else BAD) for _ in range(40_000)
    )
    model = LabelModel.fit(vote_pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.6, abs=0.02)
    assert sum(model.accuracies, ()) == pytest.approx(sum(accuracies, ()), abs=0.03)
    assert model.probability([GOOD, ABSTAIN, BAD, ABSTAIN, BAD]) > 0.5


def test_drops_document_on_base_rule_failure_but_not_on_single_bad_vote(spark):
    def make_text_with_repeats(word_count):
        return f"{generate_prose(1, 15)} {generate_prose(2, word_count - 30)} {generate_prose(1, 15)}"

    valid_texts = [
        make_text_with_repeats(100),
        generate_prose(3, 20),
        *[generate_prose(seed, 150) for seed in range(10, 200)],
    ]
    invalid_texts = [
        make_text_with_repeats(99),
        generate_prose(3, 19),
        *map(junk, range(40)),
        *EDGE_CASE_TEXTS,
    ]
    result_df = apply_rules(make_docs_df(spark, enumerate(valid_texts + invalid_texts)))
    rows_by_id = collect_by_id(result_df)
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == set(
        range(len(valid_texts))
    )
    assert BAD in rows_by_id[0].votes
    assert (
        rows_by_id[len(valid_texts)].base_failed
        and rows_by_id[len(valid_texts)].quality_probability > 0.5
    )


def test_unsupervised_predictions_agree_with_labels(spark, sample_dir):
    labelled_df = run_quality_rules(spark, sample_dir).join(
        Corpus(spark, sample_dir).labels, "doc_id"
    )
    confusion_matrix = bag(
        labelled_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
