"""Test jobs against hand-computed results on small synthetic inputs, including boundary cases."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from adtally.reports import money, trends
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import create_small_dataframe
from tests.support import parse_timestamp, bag, make_events, to_tuples, write_tables
from tests.test_jobs import JOBS

SINGLE_AD = [{"ad_id": 1, "campaign_id": 1, "ad_platform": "Oak", "ad_type": "Clip"}]
NOON = "2026-01-01 12:00"


def day(day_of_year: int) -> date:
    """Return the date for the given day of 2026. Day 1 is a Thursday."""
    return date(2026, 1, 1) + timedelta(days=day_of_year - 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given events and tables, defaulting to one campaign with one ad."""

    def run_job(name, *events, **tables):
        input_tables = {
            "campaigns": SINGLE_AD,
            "ads": SINGLE_AD,
            "ad_events": make_events(*events),
        } | tables
        return JOBS[name](spark, write_tables(tmp_path, **input_tables))

    return run_job


@pytest.fixture
def daily(spark):
    """Build a daily summary from ``(campaign_id, day_of_year, impressions, clicks)`` tuples."""
    schema = "campaign_id BIGINT, event_date DATE, impressions BIGINT, clicks BIGINT"
    return lambda *rows: create_small_dataframe(
        spark, [(c, day(n), *rest) for c, n, *rest in rows], schema
    )


def test_pacing_spreads_budget_evenly_and_stops_at_cutoff_date(spark, tmp_path, daily):
    campaign = {
        "campaign_id": 1,
        "start_date": day(2),
        "end_date": day(5),
        "total_budget": 100,
    }
    campaigns = Dataset(spark, write_tables(tmp_path, campaigns=[campaign])).campaigns
    daily_summary = daily((1, 1, 9, 9), (1, 3, 10, 2), (1, 5, 9, 9))
    assert sorted(
        to_tuples(trends.compute_budget_pacing(campaigns, daily_summary, day(4)))
    ) == [
        (1, day(2), 0, 0, 0, 25.0, None),
        (1, day(3), 10, 2, 2, 50.0, 25.0),
        (1, day(4), 0, 0, 2, 75.0, 37.5),
    ]


def test_rolling_ctr_uses_seven_day_window(daily):
    daily_summary = daily((1, 1, 100, 1), (1, 7, 100, 3), (1, 8, 200, 3), (1, 15, 0, 0))
    assert sorted(to_tuples(trends.compute_rolling_campaign_ctr(daily_summary))) == [
        (1, day(1), 100, 1, 1.0, None),
        (1, day(7), 200, 4, 2.0, None),
        (1, day(8), 300, 6, 2.0, 1.0),
        (1, day(15), 0, 0, None, 2.0),
    ]


def test_risk_history_uses_cumulative_ctr(daily):
    daily_summary = daily(
        (1, 1, 100, 1), (1, 3, 100, 1), (1, 4, 200, 0), (1, 9, 1, 0), (1, 10, 0, 3)
    )
    assert sorted(to_tuples(trends.build_campaign_risk_history(daily_summary))) == [
        (1, day(1), day(4), "Low", 2),
        (1, day(4), day(9), "Medium", 1),
        (1, day(9), day(10), "High", 1),
        (1, day(10), None, "Low", 1),
    ]


def test_anomalies_include_drops_outages_and_spikes_but_not_new_or_ended_campaigns(
    spark, daily
):
    no_clicks, no_events, volume_spike, ctr_drop, steady, ended, new = range(7)
    history = [(campaign, n, 1000, 50) for campaign in range(6) for n in range(1, 29)]
    recent_days = [
        (no_clicks, 29, 1000, 0),
        (volume_spike, 29, 10_000, 500),
        (ctr_drop, 29, 9000, 50),
    ]
    recent_days += [(steady, 29, 1000, 60), (new, 28, 1, 0), (new, 29, 1000, 40)]
    schedules = [
        (campaign, None, day(28 if campaign == ended else 29)) for campaign in range(7)
    ]
    campaigns = create_small_dataframe(
        spark, schedules, "campaign_id BIGINT, start_date DATE, end_date DATE"
    )
    result = trends.detect_campaign_click_anomalies(
        campaigns, daily(*history, *recent_days), day(29)
    )
    assert sorted(
        to_tuples(result.select("campaign_id", "measure", "expected_clicks"))
    ) == [
        (no_clicks, "rate", 50),
        (no_clicks, "volume", 50),
        (no_events, "volume", 50),
        (volume_spike, "volume", 50),
        (ctr_drop, "rate", 450),
    ]


def test_cohort_weeks_start_on_monday(run):
    visits = {"a": [4, 5], "b": [1, 1], "c": [11, 19], "unknown": [1]}
    events = [
        (1, user, str(day(n)), None) for user, days in visits.items() for n in days
    ]
    result = run(
        "cohort_retention", *events, users=[{"user_id": user} for user in "abc"]
    )
    assert sorted(to_tuples(result)) == [
        (day(-2), 0, 2, 2, 1.0),
        (day(-2), 1, 2, 1, 0.5),
        (day(5), 0, 1, 1, 1.0),
        (day(5), 2, 1, 1, 1.0),
    ]


def test_active_user_windows_are_exactly_seven_and_thirty_days(run):
    visits = [("a", 1), ("b", 7), ("b", 8), ("c", 30), ("c", 31), (None, 31)]
    result = run(
        "rolling_active_users", *[(1, user, str(day(n)), None) for user, n in visits]
    )
    assert sorted(to_tuples(result)) == [
        (day(1), 1, 1, 1, 1),
        (day(7), 1, 1, 2, 2),
        (day(8), 0, 1, 1, 2),
        (day(30), 1, 1, 1, 3),
        (day(31), 0, 1, 1, 2),
    ]


def test_cube_counts_distinct_users_per_subtotal(run):
    ads = [*SINGLE_AD, {"ad_id": 2, "ad_platform": "Elm"}]
    events = [
        (1, "a", None, "Impression"),
        (2, "a", None, "Click"),
        (1, None, None, "Impression"),
    ]
    cube = run(
        "segment_cube", *events, ads=ads, users=[{"user_id": "a", "country": "DE"}]
    )
    subtotals = cube.filter("rolled_up IN (7, 13, 15)").drop("ad_type", "age_group")
    assert bag(subtotals) == bag(
        [
            (7, "oak", None, 2, 1, 2, 0, 0.0),
            (7, "elm", None, 1, 1, 0, 1, None),
            (13, None, "de", 2, 1, 1, 1, 100.0),
            (13, None, None, 1, 0, 1, 0, 0.0),
            (15, None, None, 3, 1, 2, 1, 50.0),
        ]
    )


def test_frequency_counts_impressions_per_non_null_user(run):
    events = [(1, user, None, "Impression") for user in [*"abbcccdddddd", None]]
    result = run("campaign_reach_frequency", *events, (1, "e", None, "Click"))
    assert to_tuples(result) == [(1, 4, 2, 3.0, 2.5, 6)]


def test_null_user_attribute_matches_only_unrestricted_target(run):
    targets = {
        "target_gender": "Female",
        "target_age_group": "All",
        "target_interests": "art,Jazz",
    }
    users = [
        {"user_id": "a", "user_gender": " F", "interests": "jazz"},
        {"user_id": "b", "user_gender": "Female", "interests": "martial arts"},
        {"user_id": "c"},
    ]
    events = [(1, user, None, "Impression") for user in "aabcx"]
    result = run(
        "targeting_accuracy", *events, users=users, ads=[{"ad_id": 1, **targets}]
    )
    assert to_tuples(result) == [(1, 4, 3, 4, 2, 2)]


def test_ad_fatigue_buckets_exposures_and_counts_clicks_within_thirty_minutes(run):
    impressions = [
        (1, "u", f"2026-01-01 {hour}:00", "Impression") for hour in range(10, 14)
    ]
    clicks = [
        (1, "u", f"2026-01-01 {time}", "Click") for time in ("11:30:00", "13:30:01")
    ]
    assert sorted(to_tuples(run("ad_fatigue", *impressions, *clicks))) == [
        ("clip", 1, 1, 0, 0.0),
        ("clip", 2, 2, 1, 50.0),
        ("clip", 4, 1, 0, 0.0),
    ]


def test_as_of_join_is_inclusive_and_breaks_ties_by_highest_update_id(run):
    updates = [
        {
            "update_id": update_id,
            "ad_id": 1,
            "ad_platform": platform,
            "changed_at": parse_timestamp(NOON),
        }
        for update_id, platform in enumerate(["Pine", "Elm"])
    ]
    events = [
        (1, "u", time, "Impression")
        for time in ("2026-01-01 11:59:59", NOON, "2026-02-01")
    ]
    result = run("platform_engagement_as_of", *events, ad_updates=updates)
    assert bag(result.select("ad_platform", "impressions")) == bag(
        [("oak", 1), ("elm", 2)]
    )


def test_top_five_ads_per_segment_are_ranked_by_clicks_then_id(run):
    clicks = [(ad, "u", None, "Click") for ad in (7, 7, 6, 5, 4, 3, 2, 9, 9, 9)]
    tables = {"ads": [{"ad_id": ad} for ad in range(8)], "users": [{"user_id": "u"}]}
    result = run("top_ads_per_segment", (1, "u", None, "Impression"), *clicks, **tables)
    assert dict(to_tuples(result.select("place", "ad_id"))) == {
        1: 7,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }


def test_derived_field_mismatches_are_detected_at_boundaries(run):
    times = ["2026-01-01 05:59:59", "2026-01-01 06:00:00", "2026-01-02 00:00:00"]
    derived_fields = {"day_of_week": " thursday", "time_of_day": "Night"}
    period = {"start_date": day(1), "end_date": day(3)}
    result = run(
        "derived_field_mismatches",
        ad_events=[
            event | derived_fields
            for event in make_events(*[(1, "u", t, None) for t in times])
        ],
        campaigns=[
            {"campaign_id": days, "duration_days": days, **period} for days in (2, 3)
        ],
        users=[
            {"user_id": str(n), "user_age": n, "age_group": "20-29"}
            for n in (19, 20, 29, 30)
        ],
    )
    assert sorted(to_tuples(result)) == [
        ("ad_events", "2", "time_of_day"),
        ("ad_events", "3", "day_of_week"),
        ("campaigns", "3", "duration_days"),
        ("users", "19", "age_group"),
        ("users", "30", "age_group"),
    ]


def test_double_fired_events_require_non_null_keys_and_equal_timestamps(run):
    duplicates = [
        (1, "u", NOON, event_type) for event_type in ("Click", " click", "CLICK")
    ]
    non_duplicates = [(1, "u", f"{NOON}:01", "Click"), *[(1, None, NOON, "Click")] * 2]
    result = run(
        "double_fired_events",
        *duplicates,
        *non_duplicates,
        *[(2, "u", NOON, "Click")] * 2,
    )
    assert sorted(to_tuples(result)) == [(2, 1, 3), (3, 1, 3), (8, 7, 2)]


def test_age_groups_are_ordered_by_rate_not_volume(run):
    events = [(1, user, None, "Impression") for user in "bbbc"]
    events += [(1, user, None, "Click") for user in "bc"]
    users = [{"user_id": name, "age_group": name} for name in "abc"]
    result = run("age_group_engagement", *events, users=users)
    assert [row.age_group for row in result.collect()] == ["c", "b", "a"]


def test_top_campaigns_are_ordered_by_impressions_then_id(run):
    ads = [{"ad_id": ad_id, "campaign_id": ad_id} for ad_id in range(7)]
    events = [(ad, None, None, "Impression") for ad in (6, 6, 6, 5, 5, 2, 2, 4)]
    result = run("top_campaigns_by_impressions", *events, ads=ads, campaigns=ads)
    assert [row.campaign_id for row in result.collect()] == [6, 2, 5, 4, 0]


def make_spend_reports(*rows):
    """Build spend reports with equal ``reported_at`` from ``(campaign_id, day_of_year, amount)``."""
    return [
        {
            "report_id": report_id,
            "campaign_id": campaign_id,
            "spend_date": day(n),
            "amount": amount,
        }
        | {"reported_at": parse_timestamp(NOON)}
        for report_id, (campaign_id, n, amount) in enumerate(rows)
    ]


def test_return_on_spend_counts_corrections_and_refunds_once(run):
    reports = make_spend_reports((1, 1, 99), (1, 1, 30), (1, 1, None), (1, 2, -10))
    amounts = [(1, 20), (1, 20), (1, -10), (2, None), (3, 500)]
    entries = [
        {"entry_id": n, "event_id": e, "amount": a} for n, (e, a) in enumerate(amounts)
    ]
    events = [
        (1, None, None, event_type)
        for event_type in ("Conversion", "Conversion", "Click")
    ]
    tables = {"campaign_spend": reports * 2, "conversion_values": entries * 2}
    result = run("campaign_return_on_spend", *events, **tables)
    assert to_tuples(result) == [(1, None, 20, 2, 1, 30, 10, 1.5, 10.0)]


def test_spend_delivery_check_assigns_first_matching_status_per_day(run):
    campaigns = [{"campaign_id": 1, "start_date": day(1), "end_date": day(3)}]
    reports = make_spend_reports((1, 1, 5), (1, 3, 5), (1, 4, 5), (1, 5, 0), (2, 6, 5))
    events = [(1, None, str(day(n)), "Impression") for n in (1, 2)]
    result = run(
        "spend_delivery_check", *events, campaigns=campaigns, campaign_spend=reports
    )
    statuses = [
        "ok",
        "unreported",
        "no_delivery",
        "outside_campaign",
        "ok",
        "no_campaign",
    ]
    assert [row.status for row in result.orderBy("day").collect()] == statuses


def test_one_cent_overspend_is_recorded_despite_later_credit(spark, tmp_path):
    reports = make_spend_reports(
        (1, 1, 100), (1, 2, Decimal("0.01")), (1, 3, Decimal("-0.01"))
    )
    campaigns = [
        {"campaign_id": 1, "total_budget": 100},
        {"campaign_id": 2, "total_budget": -5},
    ]
    dataset = Dataset(
        spark, write_tables(tmp_path, campaigns=campaigns, campaign_spend=reports)
    )
    result = money.compute_budget_status(
        dataset.campaigns, money.get_latest_daily_spend(dataset.campaign_spend)
    )
    assert sorted(to_tuples(result)) == [
        (1, 100, 100, 0, False, day(2)),
        (2, 0, 0, 0, False, None),
    ]
