"""Tests for greedy string tiling against brute force, and for detecting synthetic benchmark leaks."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import decontamination
from adtally.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from adtally.llm.tiling import UnmarkedWords, greedy_string_tiling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    edited,
    generate_prose,
    table_of,
)
from tests.support import bag

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_tiles(item, doc, min_match):
    item = [*item, "end of item"]
    doc = [*doc, "end of document"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for i, j in product(range(len(item)), range(len(doc))):
            length = 0
            while item[i + length] == doc[j + length]:
                length += 1
            if length > longest_match[2]:
                longest_match = (i, j, length)
        i, j, length = longest_match
        if length < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = ["marked"] * length, [
            "used"
        ] * length
        tiles.append(longest_match)


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_tiling_matches_brute_force(item, doc, min_match):
    texts = [
        UnmarkedWords(np.array(words, np.int64), np.arange(len(words)))
        for words in (item, doc)
    ]
    assert greedy_string_tiling(*texts, min_match) == brute_force_tiles(
        item, doc, min_match
    )


def test_candidate_filtering_has_no_false_negatives(spark, at_scale, monkeypatch):
    monkeypatch.setattr(decontamination, "TEMPLATE_USES", 4)
    rng = random.Random(0)
    items = [list("abc") + rng.choices("abcde", k=rng.randrange(14)) for _ in range(25)]
    docs = [rng.choices("abcdef", k=rng.randrange(50)) for _ in range(60)]
    expected = [
        (doc_id, item_id, tuple(tiles))
        for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items))
        if 2 * sum(tile[2] for tile in brute_force_tiles(item, doc, 3)) >= len(item)
        for tiles in [brute_force_tiles(item, doc, 3)]
    ]
    benchmark = table_of(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    leaks = find_leaks(
        make_docs_df(spark, enumerate(map(" ".join, docs))), benchmark, min_match=3
    )
    actual = [
        (row.doc_id, row.item_id, tuple(map(tuple, row.tiles)))
        for row in leaks.collect()
    ]
    assert len(expected) > 50
    assert bag(actual) == bag(expected)


def test_detects_verbatim_edited_and_reordered_items(spark):
    item = generate_prose(0, 40)
    other_item = generate_prose(1, 30)
    words = item.split()
    items = [
        (7, item),
        (7, item),
        (8, item),
        (None, other_item),
        (9, None),
        (10, "one"),
        (11, ""),
    ]
    cases = [
        (1, f"{generate_prose(2, 150_000)} {item}", True, 2, 7, 1.0),
        (2, ",\n".join(words).upper(), True, 2, 7, 1.0),
        (
            3,
            " ".join(words[30:] + ["then"] + words[12:30] + words[:12]),
            True,
            2,
            7,
            1.0,
        ),
        *[(4, " ".join(words[:20]), True, 2, 7, 0.5)] * 2,
        (4, " ".join(words[:19] * 3), False, 0, None, 0.0),
        (5, edited(item, 1, 0), True, 2, 7, 39 / 40),
        (6, " ".join(reversed(words)), False, 0, None, 0.0),
        (None, other_item, True, 1, None, 1.0),
        *[(None, text, False, 0, None, 0.0) for text in EDGE_CASE_TEXTS],
    ]
    docs = make_docs_df(spark, [case[:2] for case in cases])
    benchmark = table_of(spark, items, ITEMS_SCHEMA)
    assert bag(flag_contaminated(docs, benchmark)) == bag(cases)
    assert bag(drop_contaminated(docs, benchmark)) == bag(
        case[:2] for case in cases if not case[2]
    )
