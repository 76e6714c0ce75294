"""Boundary tests for audience jobs, and accuracy tests for those without a reference query."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from adtally.audience import activity, attribution, competition, estimates, reach, sql
from adtally.functions.sql import VALID_USER_EVENTS, NORMALIZED_EVENT_TYPE, label
from adtally.sources.scratch import create_small_dataframe
from tests.support import (
    query_duckdb,
    parse_timestamp,
    make_events,
    to_tuples,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def test_session_continues_after_thirty_minute_gap_across_midnight(spark, tmp_path):
    times = [
        "2026-01-01 23:45",
        "2026-01-02 00:15",
        "2026-01-02 00:15",
        "2026-01-02 00:45:01",
    ]
    ad_ids = [1, 1, None, 2]
    events = make_events(
        *[(ad, "u", time, None) for ad, time in zip(ad_ids, times, strict=True)]
    )
    sessions = activity.run_user_sessions(
        spark, write_tables(tmp_path, ad_events=events)
    )
    assert sorted(to_tuples(sessions)) == [
        ("u", parse_timestamp(times[0]), parse_timestamp(times[1]), 3, 1, 0, 0),
        ("u", parse_timestamp(times[3]), parse_timestamp(times[3]), 1, 1, 0, 0),
    ]


def test_click_burst_window_spans_hour_boundary(spark, tmp_path):
    times = [
        "09:59:29",
        "09:59:30",
        "09:59:30",
        "09:59:59",
        "10:00:30",
        "10:00:30",
        "10:00:31",
    ]
    events = make_events(*[(1, "u", f"2026-01-01 {time}", "Click") for time in times])
    bursts = activity.run_click_burst_users(
        spark, write_tables(tmp_path, ad_events=events)
    )
    assert to_tuples(bursts) == [("u", 7, 2, 5, parse_timestamp("2026-01-01 10:00:30"))]


def test_funnel_steps_count_only_in_order(spark, tmp_path):
    journeys = {
        "in order": ["Impression", "Click", "Conversion"],
        "clicked too early": ["Click", "Impression", "Conversion"],
        "converted too early": ["Click", "Impression", "Conversion", "Click"],
        "never saw it": ["Click", "Conversion"],
    }
    events = [
        (1, user, f"2026-01-0{day}", step)
        for user, steps in journeys.items()
        for day, step in enumerate(steps, start=1)
    ]
    ads = [{"ad_id": 1, "campaign_id": 1}]
    data_dir = write_tables(
        tmp_path, campaigns=ads, ads=ads, ad_events=make_events(*events)
    )
    assert to_tuples(reach.run_campaign_funnel(spark, data_dir)) == [(1, 3, 2, 1)]


def test_last_click_attribution_window_is_exactly_seven_days(spark, tmp_path):
    events = make_events(
        (1, "u", "2026-01-01", "Click"),
        (1, "u", "2026-01-01", "Click"),
        (9, "u", "2026-01-02", "Click"),
        (9, "u", "2026-01-08", "Conversion"),
        (1, "u", "2026-01-08 00:00:00.5", "Conversion"),
    )
    data_dir = write_tables(
        tmp_path, ads=[{"ad_id": 1, "campaign_id": 5}], ad_events=events
    )
    assert sorted(
        to_tuples(attribution.run_last_click_attribution(spark, data_dir))
    ) == [
        (4, 2, 1, 5, 7 * 86400),
        (5, None, None, None, None),
    ]


def test_clustering_requires_five_shared_users_and_twenty_percent_overlap(
    spark, tmp_path
):
    audiences = {
        1: range(0, 15),
        2: range(10, 25),
        3: range(20, 35),
        4: range(30, 46),
        5: range(50, 54),
        6: range(50, 54),
    }
    ads = [{"ad_id": ad_id, "campaign_id": ad_id} for ad_id in audiences]
    events = [
        (ad, str(user), None, None) for ad, users in audiences.items() for user in users
    ]
    data_dir = write_tables(
        tmp_path, campaigns=ads, ads=ads, ad_events=make_events(*events)
    )
    clusters = sorted(to_tuples(competition.run_audience_clusters(spark, data_dir)))
    assert clusters == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def build_expected_journeys(data_dir):
    query = f"""
        SELECT user_id, timestamp, {NORMALIZED_EVENT_TYPE}, {label("ad_platform")}
        FROM {VALID_USER_EVENTS} LEFT JOIN ads USING (ad_id) ORDER BY timestamp, event_id"""
    touchpoints, converted_at = defaultdict(list), {}
    for user, time, event_type, platform in to_tuples(query_duckdb(data_dir, query)):
        if event_type == "conversion":
            converted_at.setdefault(user, time)
        is_touchpoint = event_type in ("impression", "click") and platform is not None
        if is_touchpoint and time <= converted_at.get(user, time):
            touchpoints[user].append(platform)
    return [
        ["START", *path, "WON" if user in converted_at else "LOST"]
        for user, path in touchpoints.items()
    ]


def compute_conversion_probability(journeys, removed_platform=None):
    transitions = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    visits = Counter(state for journey in journeys for state in journey)
    probabilities = Counter(WON=1.0)
    for _ in range(3000):
        previous = probabilities
        probabilities = Counter(WON=1.0)
        for (source, target), count in transitions.items():
            if source != removed_platform:
                probabilities[source] += count / visits[source] * previous[target]
    return probabilities["START"]


def test_removal_effects_match_brute_force_platform_removal(spark, data_dir):
    journeys = build_expected_journeys(data_dir)
    platforms = {platform for journey in journeys for platform in journey[1:-1]}
    effects = {
        name: 1
        - compute_conversion_probability(journeys, name)
        / compute_conversion_probability(journeys)
        for name in platforms
    }
    scale_factor = sum(journey[-1] == "WON" for journey in journeys) / sum(
        effects.values()
    )
    actual = to_tuples(attribution.run_markov_platform_attribution(spark, data_dir))
    assert sorted(actual) == [
        (name, pytest.approx(effect), pytest.approx(effect * scale_factor))
        for name, effect in sorted(effects.items())
    ]


def test_markov_attribution_is_exact_for_many_platforms(spark):
    """Use 750 journeys with the path a, b, a. Half convert, and no two share a platform."""
    transitions = [
        (previous_platform, platform, journey_id % 2 == 0, 1)
        for journey_id in range(750)
        for previous_platform, platform in pairwise(
            [None, f"a{journey_id}", f"b{journey_id}", f"a{journey_id}"]
        )
    ]
    schema = "came_from STRING, ad_platform STRING, won BOOLEAN, steps BIGINT"
    actual = to_tuples(
        attribution.markov_attribution(
            create_small_dataframe(spark, transitions, schema)
        )
    )
    assert {platform: effect for platform, effect, _ in actual} == pytest.approx(
        {
            f"{prefix}{journey_id}": share / 375 * (journey_id % 2 == 0)
            for journey_id in range(750)
            for prefix, share in (("a", 1), ("b", 0.5))
        }
    )


def test_removal_effects_are_null_without_converting_journeys(spark, tmp_path):
    events = make_events(
        (1, "u", "2026-01-02", "Click"), (1, "other", "2026-01-01", "Conversion")
    )
    data_dir = write_tables(
        tmp_path, ads=[{"ad_id": 1, "ad_platform": "Oak"}], ad_events=events
    )
    result = attribution.run_markov_platform_attribution(spark, data_dir)
    assert to_tuples(result) == [("oak", None, None)]


@pytest.mark.parametrize(
    "job, statement",
    [
        (estimates.run_approx_campaign_reach, sql.EXACT_CAMPAIGN_REACH),
        (estimates.run_approx_reach_rollup, sql.EXACT_REACH_ROLLUP),
    ],
    ids=["campaigns", "periods"],
)
def test_reach_estimates_are_within_tolerance(spark, data_dir, job, statement):
    expected = {
        row[:-1]: row[-1] for row in to_tuples(query_duckdb(data_dir, statement))
    }
    actual = {row[:-1]: row[-1] for row in to_tuples(job(spark, data_dir))}
    assert actual == pytest.approx(expected, rel=0.05)


def test_sketch_size_and_error_are_bounded_for_large_audience(spark):
    audience_size = 400_000
    events = spark.range(2 * audience_size).selectExpr(
        "1L AS ad_id",
        "string(id DIV 2) AS user_id",
        "TIMESTAMP_NTZ '2026-03-02' + make_dt_interval(int(id % 2)) AS timestamp",
        "'Impression' AS event_type",
    )
    ads = spark.range(1, 2).selectExpr("id AS ad_id", "'Oak' AS ad_platform")
    sketches = estimates.daily_audience_sketches(ads, events)
    assert all(len(row.audience) < 9000 for row in sketches.collect())
    actual = [row.reach for row in estimates.reach_rollup(sketches).collect()]
    assert actual == pytest.approx([audience_size] * 4, rel=0.05)


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    delays_by_group = {
        row[:3]: np.array(row[3])
        for row in to_tuples(query_duckdb(data_dir, sql.FEED_DELAYS))
    }
    actual = to_tuples(estimates.run_approx_feed_delay_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(delays_by_group)
    for row in actual:
        delays = delays_by_group[row[:3]]
        for quantile, value in zip([0.5, 0.95, 0.99], row[3:], strict=True):
            assert (delays <= value).mean() >= quantile - 0.005
            assert (delays < value).mean() <= quantile + 0.005
