"""Tests for the generic operators: correctness against brute force and handling of key skew."""

from __future__ import annotations

import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from adtally.operators import graph, overlap, skew
from adtally.operators.joins import skew_safe_join, filter_new_rows
from adtally.operators.skew import HotKeys
from adtally.operators.timeline import (
    Following,
    Previous,
    RowNumber,
    Timeline,
    as_of_join,
)
from adtally.session import settings
from adtally.sources.scratch import materialize, create_small_dataframe
from tests.support import parse_timestamp, bag, get_physical_plan, to_tuples

NUM_ROWS = 300_000
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 5000 END AS key"
    return spark.range(NUM_ROWS).selectExpr("id AS event_id", key_expr)


def get_largest_group_share(df, *group_cols):
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] / NUM_ROWS


def test_only_frequent_keys_are_hot(skewed):
    _, hot_df = HotKeys.of(skewed, ["key"]).split(skewed)
    assert bag(hot_df.select("key").distinct()) == bag([(0,), (None,)])
    assert not HotKeys.of(skewed, ["event_id"])


def test_hot_key_detection_is_cached_per_table_and_key(skewed):
    table = materialize(skewed)
    initial_misses = skew._count_top_key_hashes.cache_info().misses
    for df in (table, table.select("key"), table.withColumn("more", F.lit(1))):
        assert HotKeys.of(df, ["key"])
    assert skew._count_top_key_hashes.cache_info().misses == initial_misses + 1


def test_skew_safe_join_spreads_hot_keys_across_partitions(spark, skewed):
    dimension = spark.range(5000).selectExpr("id AS key", "id * 2 AS value")
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_safe_join(skewed, dimension, "key")
    )
    with settings(
        spark, SHUFFLE_JOIN_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        partition_id = F.spark_partition_id()
        assert (
            get_largest_group_share(skewed.join(dimension, "key", "left"), partition_id)
            > 0.33
        )
        assert (
            get_largest_group_share(
                skew_safe_join(skewed, dimension, "key"), partition_id
            )
            < 0.1
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, at_scale, how):
    rng = random.Random(0)
    keys = rng.choices([1, 1, 1, 2, 2, None, None, *range(3, 9)], k=400) + list(
        range(10, 30)
    )
    facts = create_small_dataframe(
        spark, enumerate(keys), "event_id BIGINT, key BIGINT"
    )
    dimension_rows = [(1, "a"), (1, "b"), (3, None), (None, "c"), (11, "d"), (99, "e")]
    dimension = create_small_dataframe(spark, dimension_rows, "key INT, value STRING")
    result = skew_safe_join(facts, dimension, "key", how)
    assert "_salt" in get_physical_plan(result)
    assert bag(result) == bag(facts.join(dimension, "key", how).select(*result.columns))


def test_skew_safe_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_safe_join(skewed, skewed, "key", "full")


def test_filter_new_rows_drops_existing_and_duplicate_rows(spark):
    incoming_df = create_small_dataframe(spark, zip([5, 9, 10, 10, -1]), "id BIGINT")
    assert bag(filter_new_rows(incoming_df, spark.range(10), "id")) == bag(
        zip([10, -1])
    )


def test_timeline_splits_hot_key_into_balanced_chunks(spark, skewed):
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        non_hot_df, chunked_df = Timeline.of(
            skewed.dropna(), ["key"], ["event_id"]
        ).parts
        assert get_largest_group_share(non_hot_df, "key") < 0.01
        assert get_largest_group_share(chunked_df, "key", "_chunk") < 0.07


def test_timeline_propagates_values_across_chunks(spark, at_scale):
    rng = random.Random(0)
    keys = rng.choices("aaaabb", k=300) + list("cdefgg")
    rows = [
        (key, position, position if rng.random() < 0.04 else None)
        for position, key in enumerate(keys)
    ]
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "key STRING, turn INT, value INT"
    )
    timeline = Timeline.of(df, ["key"], ["turn"])
    assert timeline.parts[1].select("_chunk").distinct().count() > 4

    def build_expected_row(key, position, value):
        preceding = [v for k, pos, v in rows if k == key and pos < position]
        following = [v for k, pos, v in rows if k == key and pos > position]
        nearest_non_null = [
            next((v for v in values if v is not None), None)
            for values in (preceding[::-1], following)
        ]
        return (key, position, value, *nearest_non_null, len(preceding) + 1)

    value_col = F.col("value")
    result = timeline.measure(
        before=Previous(value_col), after=Following(value_col), number=RowNumber()
    )
    assert bag(result.rows) == bag(build_expected_row(*row) for row in rows)


@pytest.mark.parametrize("tolerance", [None, timedelta(seconds=2)])
def test_as_of_join_matches_latest_candidate(spark, at_scale, tolerance):
    rng = random.Random(0)
    times = [
        None,
        *[
            parse_timestamp("2026-01-01") + timedelta(seconds=second)
            for second in range(40)
        ],
    ]
    left_rows, right_rows = (
        [
            (event_id, rng.choice([*"aaaabc", None]), rng.choice(times))
            for event_id in range(count)
        ]
        for count in (200, 40)
    )

    def find_latest_match(key, time):
        candidates = [
            (right_time, event_id)
            for event_id, right_key, right_time in right_rows
            if key and time and right_time and right_key == key
            if timedelta(0) <= time - right_time <= (tolerance or timedelta.max)
        ]
        return max(candidates)[1] if candidates else None

    schema = "event_id BIGINT, key STRING, timestamp TIMESTAMP_NTZ"
    dfs = [
        create_small_dataframe(spark, rows, schema) for rows in (left_rows, right_rows)
    ]
    result = as_of_join(*dfs, ["key"], tolerance=tolerance)
    assert bag(
        result.select("event_id", F.col("match.event_id").alias("offer"))
    ) == bag(
        (event_id, find_latest_match(key, time)) for event_id, key, time in left_rows
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrames that the graph operators materialize."""
    materialized = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    return materialized


def test_find_terminal_nodes_resolves_long_paths_in_few_passes(spark, passes):
    successors = {node: node + 1 for node in range(200)} | {200: None, 201: None}
    successors |= {node: 150 for node in range(300, 400)}

    def traverse(node):
        current, steps = node, 0
        while successors[current] is not None:
            current, steps = successors[current], steps + 1
        return node, current, steps

    result = graph.find_terminal_nodes(
        create_small_dataframe(spark, successors.items(), "node BIGINT, next BIGINT")
    )
    assert bag(result) == bag(map(traverse, successors))
    assert len(passes) < 12


def test_connected_components_of_chain_star_and_cycle(spark, passes):
    chain = random.Random(0).sample(range(1000, 1200), 200)
    components = [chain, list(range(-50, 50)), [2**40, 2**41, 2**42]]
    edges = [
        *pairwise(chain),
        *[(0, node) for node in components[1]],
        *combinations(components[2], 2),
    ]
    result = graph.connected_components(
        create_small_dataframe(spark, edges, "a BIGINT, b BIGINT")
    )
    assert bag(result) == bag(
        (node, min(nodes)) for nodes in components for node in nodes
    )
    assert len(passes) < 20


@pytest.fixture
def sets():
    """Return 50 sets in five clusters; members -1 and -2 appear in nearly all of them."""
    rng = random.Random(0)
    return {
        set_id: set(
            rng.sample(range(set_id % 5 * 25, set_id % 5 * 25 + 40), rng.randint(1, 25))
        )
        | set(rng.choices([-1, -2], k=3))
        for set_id in range(50)
    }


def make_memberships_df(spark, sets):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return materialize(
        create_small_dataframe(spark, rows, "set_id BIGINT, member BIGINT")
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_intersection_sizes_are_independent_of_block_size(spark, sets, block_size):
    result = overlap.compute_intersection_sizes(
        make_memberships_df(spark, sets), block_size
    )
    intersection_sizes = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)
    ]
    assert bag(result) == bag(row for row in intersection_sizes if row[2])


@pytest.mark.parametrize(
    "min_shared, min_jaccard", [(5, Fraction(1, 5)), (1, Fraction(1, 3))]
)
def test_find_similar_sets_returns_exactly_the_pairs_meeting_thresholds(
    spark, sets, min_shared, min_jaccard
):
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b])
        >= max(min_shared, min_jaccard * len(sets[a] | sets[b]))
    ]
    result = overlap.find_similar_sets(
        make_memberships_df(spark, sets), min_shared, min_jaccard
    )
    assert len(expected) > 20
    assert bag(result) == bag(expected)


def test_members_common_to_all_sets_generate_no_candidate_pairs(spark):
    sets = {n: {*range(-5, 0), *range(15 * n, 15 * n + 15)} for n in range(1000)}
    memberships = make_memberships_df(spark, sets | {1000: sets[7]})
    assert to_tuples(
        overlap.generate_candidate_pairs(memberships, 5, Fraction(1, 5))
    ) == [(7, 1000, 7)]
