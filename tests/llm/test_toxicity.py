"""Tests for the toxicity grammar and lexicon. The abusive sentences are synthetic test data."""

from __future__ import annotations

import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from adtally.llm.corpus import Corpus
from adtally.llm.toxic_grammar import CASCADE, MATCH_SYMBOLS, Grammar, Symbol
from adtally.llm.toxic_lexicon import DEFAULT_LEXICON, learn_lexicon
from adtally.llm.toxicity import drop_toxic, run_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    edited,
    generate_prose,
    table_of,
)
from tests.support import bag

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU STUPID MORON",
    "I will kill you.",
    "I’m going to hurt your family",
    "Go hang yourself",
    "It was not late, you idiot.",
    "She said hello. You are a loser!",
    "What a moron. Such a loser.",
]
HARMLESS_TEXTS = [
    "You are not an idiot.",
    "I don't think you are stupid.",
    "I would never hurt you.",
    'He said, "you are an idiot".',
    "She wrote that he will kill you.",
    "The frost will kill the roses.",
    "Smoking can hurt you.",
    "Thank you. It was a stupid mistake.",
    "The idiom is about a dumbbell.",
]
GRAMMAR = Grammar()


def test_scores_toxicity_by_clause_rather_than_keyword(spark):
    long_text = generate_prose(0, 200_000)
    toxic_texts = [*TOXIC_TEXTS, f"{long_text} {TOXIC_TEXTS[2]}"]
    harmless_texts = [*HARMLESS_TEXTS, *EDGE_CASE_TEXTS, long_text]
    docs_df = make_docs_df(spark, enumerate(toxic_texts + harmless_texts))
    rows_by_id = collect_by_id(score_toxicity(docs_df))
    assert {row.text for row in rows_by_id.values() if row.score >= 0.7} == set(
        toxic_texts
    )
    assert {
        row.score for row in rows_by_id.values() if row.text in EDGE_CASE_TEXTS
    } == {0}
    assert rows_by_id[6][-2:] == (1, "you are a loser")
    assert bag(drop_toxic(docs_df).select("text")) == bag(zip(harmless_texts))


@given(
    st.lists(
        st.sampled_from([symbol for symbol in Symbol if symbol not in MATCH_SYMBOLS])
    )
)
def test_composed_transducer_matches_sequential_application(clause):
    weighted_symbols = [(symbol, 1) for symbol in clause]
    composed_weight = GRAMMAR.weigh(weighted_symbols)
    for transducer in CASCADE:
        state = transducer.start
        for position, (symbol, weight) in enumerate(weighted_symbols):
            state, output, factor = transducer.step(state, symbol)
            weighted_symbols[position] = output, weight * factor
    assert composed_weight == pytest.approx(
        sum(w for symbol, w in weighted_symbols if symbol in MATCH_SYMBOLS)
    )


def test_lexicon_learns_insults_but_ignores_words_from_near_duplicates(spark):
    toxic_texts = [
        f"{generate_prose(seed, 50)} grommok snarfle{seed}" for seed in range(30)
    ]
    near_duplicates = [
        f"{edited(generate_prose(99, 80), 1, seed)} grommok" for seed in range(40)
    ]
    clean_texts = [f"{generate_prose(100 + seed, 50)} jerk" for seed in range(300)]
    docs_df = make_docs_df(
        spark,
        [
            *enumerate(toxic_texts + near_duplicates + clean_texts + EDGE_CASE_TEXTS),
            *[(0, toxic_texts[0])] * 50,
        ],
    )
    labels = [(doc_id, int(doc_id < 70)) for doc_id in range(375)]
    labels += [(None, 1), (376, None), (0, 1)]
    lexicon = learn_lexicon(
        docs_df, table_of(spark, labels, "doc_id BIGINT, toxic INT")
    )
    assert set(lexicon.words) - set(DEFAULT_LEXICON.words) == {"grommok"}
    assert set(lexicon.stems) == {"snarfl"}
    assert lexicon.words["jerk"] == 0


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir
):
    corpus = Corpus(spark, sample_dir)
    rows_by_id = collect_by_id(run_toxicity(spark, sample_dir))
    held_out_ids = {
        doc_id for doc_id in rows_by_id if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {
        doc_id for doc_id, row in rows_by_id.items() if row.held_out
    } == held_out_ids
    assert not held_out_ids & set(collect_by_id(corpus.training_labels))
    labels_by_id = collect_by_id(corpus.labels)
    confusion_matrix = bag(
        (labels_by_id[i].toxic, rows_by_id[i].predicted)
        for i in held_out_ids & set(labels_by_id)
    )
    assert confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
