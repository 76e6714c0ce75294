"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from adtally.llm import group_join, token_groups
from adtally.llm.frames import staged
from adtally.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    run_jaccard_join,
)
from adtally.session import execute_in_parallel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs_df,
    edited,
    generate_prose,
    words_of,
)
from tests.support import bag


def brute_force_jaccard_join(texts, shingle_size, threshold):
    shingles = {}
    neighbors = {doc_id: [] for doc_id in texts}
    for doc_id, text in texts.items():
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        } - {""}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    components = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in texts
    ]


def patch_group_size(monkeypatch, max_members):
    """Cap the group size, and resolve any cluster that fills a group without pairing its groups."""
    for module in (token_groups, group_join):
        monkeypatch.setattr(module, "MAX_MEMBERS", max_members)
    monkeypatch.setattr(group_join, "MIN_SETTLED_GROUPS", 1)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"], strict=True))
    assert bag(run_jaccard_join(spark, sample_dir)) == bag(
        brute_force_jaccard_join(texts, 4, Fraction(85, 100))
    )


@pytest.mark.parametrize("size, threshold", [(5, "0.8"), (1, "0.5")])
def test_clusters_and_chains_match_brute_force_with_small_groups(
    spark, at_scale, monkeypatch, size, threshold
):
    patch_group_size(monkeypatch, 7)
    chain_words = generate_prose(1, 400).split()
    long_text = generate_prose(2, 20_000)
    texts = [
        *[edited(generate_prose(0, 100), seed % 5, seed) for seed in range(120)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)],
        *[
            f"{generate_prose(3, 30)} {generate_prose(10 + length, length)}"
            for length in range(1, 30)
        ],
        *[
            long_text,
            edited(long_text, 100, 0),
            f"{long_text[:60_000]} {generate_prose(4, 15_000)}",
        ],
        # With five-word shingles, the first pair's similarity is exactly 0.8 and the second's just below.
        *["a b c d e f g h", "A B C D E F G H I", "k l m n o p q", "k l m n o p q r"],
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    docs = make_docs_df(spark, texts.items())
    expected = brute_force_jaccard_join(texts, size, Fraction(threshold))
    run_join = partial(jaccard_components, docs, size, float(threshold))
    with staged(spark):
        with_counts, without_counts = execute_in_parallel(
            spark, run_join, partial(run_join, count_links=False)
        )
        assert bag(with_counts) == bag(expected)
        assert bag(without_counts) == bag(row[:3] for row in expected)


@pytest.fixture
def opened(monkeypatch):
    """Record the number of group pairs expanded in each pass of the join."""
    counts, original_open = [], group_join._open

    def counting_open(pairs, groups, ratio):
        counts.append(pairs.count())
        return original_open(pairs, groups, ratio)

    monkeypatch.setattr(group_join, "_open", counting_open)
    return counts


def test_counts_links_in_dense_cluster_without_expanding_all_group_pairs(
    spark, opened, monkeypatch
):
    patch_group_size(monkeypatch, 10)
    cluster = [
        f"{edited(generate_prose(0, 200), 1, seed)} visit{seed}" for seed in range(2000)
    ]
    actual = jaccard_components(make_docs_df(spark, enumerate(cluster + cluster[:100])))
    assert bag(actual.select("component_id", "n_links")) == {(0, 2099): 2100}
    # The cluster's 200 groups form about 20,000 possible pairs.
    assert sum(opened) < 1000


def test_connects_loose_cluster_without_expanding_all_group_pairs(
    spark, opened, monkeypatch
):
    patch_group_size(monkeypatch, 10)
    cluster = [
        f"{edited(generate_prose(0, 300), 1 + seed % 4, seed)} visit{seed}"
        for seed in range(2000)
    ]
    deduplicated = drop_near_duplicates(make_docs_df(spark, enumerate(cluster)))
    assert bag(deduplicated) == {(0, cluster[0]): 1}
    assert sum(opened) < 1000


def test_large_cluster_and_shared_boilerplate_expand_few_group_pairs(spark, opened):
    cluster = [edited(generate_prose(0, 200), seed % 3, seed) for seed in range(1500)]
    non_duplicates = [
        f"{generate_prose(1, 60)} {generate_prose(10 + seed, 40)}"
        for seed in range(1500)
    ]
    actual = jaccard_components(
        make_docs_df(spark, enumerate(cluster + non_duplicates))
    )
    assert actual.select("component_id").distinct().count() == 1501
    assert sum(opened) < 200


def test_keeps_one_row_per_cluster(spark):
    text = generate_prose(0, 200)
    other_text = generate_prose(1, 200)
    expected = [
        (1, edited(text, 1, 0)),
        (4, other_text),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    docs = make_docs_df(spark, [*expected, (2, text), (3, text), (4, other_text)])
    assert bag(drop_near_duplicates(docs)) == bag(expected)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(spark.range(0), threshold=0)
