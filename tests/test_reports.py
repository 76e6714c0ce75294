"""Tests for reports on a small, hand-verifiable dataset, and for their output files and views."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally.plans.kpi_report import run_kpi_report
from adtally.quality.checks import run_events_outside_campaign
from adtally.reports import (
    churn,
    kpis,
    performance,
    segments,
    sql,
    star_schema,
    summaries,
)
from adtally.session import settings
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    make_events,
    get_physical_plan,
    to_tuples,
    write_tables,
)

BUDGETS = {1: 1000, 2: 500, 3: 100, 4: 300, 5: 50, 6: None}
PLATFORMS = {10: "Pine", 11: "Oak", 20: "Pine", 30: "Oak", 40: "Oak", 60: "Elm"}
COUNTRIES = {"u1": "US", "u2": " us", "u3": "DE", "007": None}
EVENT_COUNTS = {
    (10, "u1", "2025-01-10 12:00:00", "Impression"): 160,
    (10, "u1", "2025-01-31 23:59:59", "Click"): 22,
    (10, "u1", "2025-02-01 00:00:00", "click"): 1,
    (20, "u2", "2025-01-10 12:00:00", "Impression"): 200,
    (20, "u2", "2025-01-31 23:59:59", "Click"): 1,
    (30, None, "2025-01-10 12:00:00", "Impression"): 201,
    (30, None, "2025-01-10 12:00:00", "Click"): 1,
    (40, "007", "2025-01-01 00:00:00", "Impression"): 100,
    (40, "007", "2025-01-01 00:00:00", "Click"): 1,
    (60, "u2", "2025-01-15 08:00:00", "Click"): 2,
    (60, "u2", "2025-01-16 08:00:00", "Comment"): 1,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    campaign_dates = {"start_date": date(2025, 1, 1), "end_date": date(2025, 1, 31)}
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        users=[
            {"user_id": user_id, "country": country}
            for user_id, country in COUNTRIES.items()
        ],
        campaigns=[
            {
                "campaign_id": campaign_id,
                "total_budget": budget and Decimal(budget),
                **campaign_dates,
            }
            for campaign_id, budget in BUDGETS.items()
        ],
        ads=[
            {"ad_id": ad_id, "campaign_id": ad_id // 10, "ad_platform": platform}
            for ad_id, platform in PLATFORMS.items()
        ],
        ad_events=make_events(
            *[event for event, n in EVENT_COUNTS.items() for _ in range(n)]
        ),
    )


def test_cost_metrics_are_rounded_half_up_and_sorted_with_nulls_last(spark, data_dir):
    result = kpis.run_campaign_cost_metrics(spark, data_dir).drop(
        "campaign_name", "total_budget"
    )
    assert to_tuples(result) == [
        (1, 160, 23, 14.38, 43.4783, 6.25),
        (4, 100, 1, 1.0, 300.0, 3.0),
        (2, 200, 1, 0.5, 500.0, 2.5),
        (3, 201, 1, 0.5, 100.0, 0.497512),
        (5, 0, 0, None, None, None),
        (6, 0, 2, None, 0.0, None),
    ]


def test_risk_level_uses_unrounded_ctr(spark, data_dir):
    as_of = parse_timestamp("2025-03-03 04:05:06")
    assert sorted(
        to_tuples(summaries.run_refresh_campaign_risk(spark, data_dir, as_of=as_of))
    ) == [
        (1, "Low", "Healthy performance", as_of),
        (2, "Medium", "Low CTR (<1%)", as_of),
        (3, "High", "Very low CTR (<0.5%)", as_of),
        (4, "Low", "Healthy performance", as_of),
        (5, "High", "No impressions", as_of),
        (6, "High", "No impressions", as_of),
    ]


def test_engagement_reports_include_inactive_groups_and_are_sorted(spark, data_dir):
    assert to_tuples(kpis.run_overall_ctr(spark, data_dir)) == [(661, 28, 4.24)]
    assert to_tuples(kpis.run_event_mix(spark, data_dir)) == [
        ("impression", 661),
        ("click", 28),
        ("comment", 1),
    ]
    assert to_tuples(
        kpis.run_platform_engagement(spark, data_dir).drop("likes", "shares")
    ) == [
        ("pine", 360, 24, 6.67),
        ("oak", 301, 2, 0.66),
        ("elm", 0, 2, None),
    ]
    assert to_tuples(segments.run_country_engagement(spark, data_dir)) == [
        ("us", 2, 360, 26, 7.22),
        (None, 1, 100, 1, 1.0),
        ("de", 1, 0, 0, None),
    ]


def test_top_campaigns_break_ties_by_lowest_id(spark, data_dir):
    top_campaigns = kpis.run_top_campaigns_by_clicks(spark, data_dir, count=4)
    assert [row.campaign_id for row in top_campaigns.collect()] == [1, 6, 2, 3]


def test_user_last_active_exactly_at_cutoff_is_not_churned(spark, data_dir):
    churned = churn.run_churned_users(
        spark, data_dir, as_of=parse_timestamp("2025-03-03")
    )
    assert [row.user_id for row in churned.collect()] == ["u3", "007", "u2"]


def test_campaign_start_and_end_dates_are_inclusive(spark, data_dir):
    out_of_range_events = run_events_outside_campaign(spark, data_dir)
    assert to_tuples(out_of_range_events.select("timestamp")) == [
        (parse_timestamp("2025-02-01"),)
    ]


def test_csv_export_quotes_all_fields_and_overwrites_on_rerun(spark, data_dir, store):
    for _ in range(2):
        summaries.run_export_daily_csv(spark, data_dir, store.location)
    (export_dir,) = store.table("daily_campaign_export").current_folders()
    content = b"".join(
        part_file.read_bytes() for part_file in Path(export_dir).glob("*.csv")
    )
    assert content.count(b"\n") == 9 and b"\r" not in content
    assert b'"6","2025-01-16","0","0","0","0","0"\n' in content


def test_date_filter_prunes_other_partitions(spark, data_dir, store):
    star_schema.run_write_events_by_date(spark, data_dir, store.location)
    (table_dir,) = store.table("events_by_date").current_folders()
    for part_file in Path(table_dir).glob("event_date=2025-01-10/*.parquet"):
        part_file.write_text("Made unreadable on purpose.")
    filtered_events = (
        store.table("events_by_date")
        .read()
        .filter(F.col("event_date") == date(2025, 1, 15))
    )
    assert to_tuples(filtered_events.select("event_type")) == [("Click",), ("Click",)]


def test_date_partition_files_are_sorted_by_event_type(spark, awkward_dir, store):
    star_schema.run_write_events_by_date(spark, awkward_dir, store.location)
    part_files = list(Path(store.location).rglob("*.parquet"))
    assert len(part_files) > 5
    for part_file in part_files:
        event_types = (
            pq.ParquetFile(part_file).read()["event_type"].drop_null().to_pylist()
        )
        assert event_types == sorted(event_types)


def test_republishing_replaces_views_in_all_sessions(
    spark, data_dir, awkward_dir, store
):
    for input_dir in (data_dir, awkward_dir):
        star_schema.run_publish_bi_views(
            spark, input_dir, store.location, database="bi"
        )
    views = ["dim_user", "dim_campaign", "dim_ad", "fact_ad_event"]
    for view in [*views, "campaign_performance", "ad_performance", "user_engagement"]:
        for df in (
            spark.table(f"vw_{view}"),
            spark.newSession().table(f"bi.vw_{view}"),
        ):
            assert_matches_sql(df, awkward_dir, getattr(sql, view.upper()))


def test_kpi_job_output_matches_individual_reports(spark, awkward_dir, store):
    run_kpi_report(spark, awkward_dir, store.location)
    report_names = [report_dir.name for report_dir in Path(store.location).iterdir()]
    assert len(report_names) == 10
    for name in report_names:
        assert_matches_sql(
            store.table(name).read(), awkward_dir, getattr(sql, name.upper())
        )


@pytest.mark.parametrize(
    "job, event_columns",
    [
        (performance.run_campaign_performance, "ad_id:bigint,event_type:string"),
        (performance.run_ad_performance, "ad_id:bigint,event_type:string"),
        (
            performance.run_user_engagement,
            "ad_id:bigint,user_id:string,event_type:string",
        ),
        (kpis.run_platform_engagement, "ad_id:bigint,event_type:string"),
        (segments.run_country_engagement, "user_id:string,event_type:string"),
        (churn.run_churned_users, "user_id:string,timestamp:timestamp_ntz"),
    ],
)
def test_events_are_column_pruned_and_partially_aggregated_before_shuffle(
    spark, data_dir, job, event_columns
):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf):
        plan_lines = get_physical_plan(job(spark, data_dir)).splitlines()
    (scan_index,) = [
        i
        for i, line in enumerate(plan_lines)
        if f"ReadSchema: struct<{event_columns}>" in line
    ]
    parent_node = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if "Filter" not in line and "Project" not in line
    )
    assert "HashAggregate" in parent_node and "partial_" in parent_node
