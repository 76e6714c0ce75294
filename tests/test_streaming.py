"""Streaming results match batch results regardless of batching, arrival order and restarts."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from adtally.defaults import AS_OF, FEED_AS_OF
from adtally.reports.summaries import DAILY_SUMMARY, get_daily_summary_table
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import create_small_dataframe
from adtally.streaming import ingest, monitors, sql, summaries
from adtally.streaming.ad_moves import AdReassignmentJob
from adtally.streaming.budgets import BudgetOverrunJob
from adtally.streaming.job import ID_BLOCK_SIZE
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    parse_timestamp,
    make_events,
    expire_old_versions,
    corrupt_files,
    to_tuples,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_to_inbox(job, inbox, rows):
    """Write a Parquet file to the inbox atomically, using a hidden name until it is complete."""
    file_name = f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(job.schema)), inbox / f".{file_name}"
    )
    (inbox / f".{file_name}").rename(inbox / file_name)


def make_feed_rows(*rows):
    """Build feed rows for one user and ad from ``(time, delay_minutes, event_type)`` tuples."""
    events = make_events(*[(1, "u", time, event_type) for time, _, event_type in rows])
    return [
        event | {"received_at": event["timestamp"] + timedelta(minutes=delay)}
        for event, (_, delay, _) in zip(events, rows, strict=True)
    ]


@pytest.fixture
def one_ad(spark, tmp_path) -> Dataset:
    ads = [{"ad_id": 1, "campaign_id": 1, "ad_platform": "Pine"}]
    events = [
        event | {"event_id": 0} for event in make_events((1, "u", "2026-01-01", "Like"))
    ]
    tables = {"campaigns": [{"campaign_id": 1}], "ads": ads, "ad_events": events}
    return Dataset(spark, write_tables(tmp_path / "data", **tables))


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, store, inbox, stop_at):
    """Run a job on three files, simulating a crash in the second just after ``table`` is written.

    The input rows are shuffled. Before the restart, all tables are compacted and their old
    versions are expired.
    """

    def run(job_class, table):
        def create_job():
            return job_class(Dataset(spark, awkward_dir), store)

        rows = create_job().archive().toArrow().to_pylist()
        random.Random(0).shuffle(rows)
        size = len(rows) // 3
        for index, batch in enumerate([rows[:size], rows[size:-size], rows[-size:]]):
            write_to_inbox(create_job(), inbox, batch)
            if index == 1:
                stop_at(table, after=True)
                with pytest.raises(StreamingQueryException, match="SimulatedStop"):
                    create_job().catch_up(str(inbox))
                expire_old_versions(store, compact=True)
            else:
                create_job().catch_up(str(inbox))
        return create_job()

    return run


@pytest.mark.parametrize(
    "table", ["streams/daily_refresh/admitted_events", DAILY_SUMMARY]
)
def test_daily_summary_matches_full_rebuild(run_with_a_stop, awkward_dir, table):
    job = run_with_a_stop(summaries.DailyRefresh, table)
    assert_matches_sql(job.result(), awkward_dir, sql.INCREMENTAL_DAILY_REFRESH)


def test_risk_flags_match_full_rebuild(run_with_a_stop, awkward_dir):
    job = run_with_a_stop(summaries.CampaignRisk, "live_campaign_risk")
    assert_matches_sql(job.result(), awkward_dir, sql.STREAM_CAMPAIGN_RISK)


def test_user_activity_matches_full_rebuild(run_with_a_stop, awkward_dir):
    job = run_with_a_stop(summaries.UserActivity, "user_activity")
    statuses_df = summaries.classify_user_activity(job.result(), FEED_AS_OF, AS_OF)
    assert_matches_sql(statuses_df, awkward_dir, sql.STREAM_USER_ACTIVITY)


def test_user_status_changes_at_thirty_day_boundary(spark):
    cases = {
        "churned": ("2026-04-14 23:59:59", None),
        "new": ("2026-04-15", None),
        "returned": ("2026-04-15", "2026-03-31 23:59:59"),
        "active": ("2026-04-15", "2026-04-01"),
    }
    rows = [
        (user, parse_timestamp(last), stored and parse_timestamp(stored))
        for user, (last, stored) in cases.items()
    ]
    schema = (
        "user_id STRING, last_event_time TIMESTAMP_NTZ, last_stored_time TIMESTAMP_NTZ"
    )
    statuses_df = summaries.classify_user_activity(
        create_small_dataframe(spark, rows, schema), FEED_AS_OF, AS_OF
    )
    assert to_tuples(statuses_df.select("user_id", "status")) == [
        (user, user) for user in cases
    ]


def test_csv_ingest_keeps_first_line_per_id_in_any_arrival_order(
    run_with_a_stop, awkward_dir
):
    job = run_with_a_stop(ingest.CsvIngestJob, "ingested_events")
    assert_matches_sql(job.result(), awkward_dir, sql.STREAM_CSV_INGEST)
    invalid_sql = f"""
        SELECT DISTINCT file_name, line_no FROM ({sql.PARSED_EVENT_LINES})
        WHERE NOT well_formed OR event_id IS NULL OR ad_id IS NULL"""
    assert_matches_sql(
        job.quarantine.read().select("file_name", "line_no"), awkward_dir, invalid_sql
    )


@pytest.mark.parametrize("table", ["feed_outcomes", "ad_events"])
def test_accepted_events_are_appended_exactly_once(run_with_a_stop, awkward_dir, table):
    job = run_with_a_stop(ingest.AppendEventsJob, table)
    assert_matches_sql(job.result(), awkward_dir, sql.STREAM_APPEND_EVENTS)
    outcomes_sql = f"({sql.STREAM_APPEND_EVENTS})"
    all_events_sql = f"""
        FROM ad_events UNION
        SELECT * EXCLUDE (received_at) FROM event_feed
        WHERE event_id IN (SELECT event_id FROM {outcomes_sql} WHERE outcome = 'appended')"""
    rejected_sql = f"SELECT event_id, outcome AS reason FROM {outcomes_sql} WHERE outcome LIKE 'no%'"
    assert_matches_sql(job.events.read(), awkward_dir, all_events_sql)
    assert_matches_sql(
        job.quarantine.read().select("event_id", "reason"), awkward_dir, rejected_sql
    )


@pytest.mark.parametrize(
    "job_class, table, statement",
    [
        (monitors.ClickMatching, "touches", sql.STREAM_CLICK_MATCHING),
        (monitors.FrequencyAlerts, "tallies", sql.STREAM_FREQUENCY_ALERTS),
        (AdReassignmentJob, "placements", sql.STREAM_AD_UPDATES),
        (BudgetOverrunJob, "latest_reports", sql.STREAM_BUDGET_OVERRUNS),
    ],
    ids=["clicks", "alerts", "moves", "budgets"],
)
def test_jobs_resume_from_saved_state(
    run_with_a_stop, awkward_dir, job_class, table, statement
):
    job = run_with_a_stop(job_class, f"streams/{job_class.name}/{table}")
    assert_matches_sql(job.result(), awkward_dir, statement)


def test_windows_are_complete_and_off_time_events_are_quarantined(
    run_with_a_stop, awkward_dir
):
    job = run_with_a_stop(monitors.PlatformWindows, "platform_windows")
    assert_matches_sql(job.result(), awkward_dir, sql.STREAM_PLATFORM_WINDOWS)
    off_time_sql = """
        SELECT DISTINCT * FROM event_feed
        WHERE (received_at BETWEEN timestamp AND timestamp + INTERVAL 2 HOUR) IS NOT TRUE"""
    assert_matches_sql(
        job.off_time_events.read().drop("reason"), awkward_dir, off_time_sql
    )


def test_impression_arriving_after_its_click_is_matched(one_ad, store, inbox):
    job = monitors.ClickMatching(one_ad, store)
    click, impression = make_feed_rows(
        ("2026-05-01 10:30", 0, "Click"), ("2026-05-01 10:00", 120, "Impression")
    )
    for event, expected in [(click, (1, None, None)), (impression, (1, 2, 1800))]:
        write_to_inbox(job, inbox, [event])
        assert to_tuples(job.run(str(inbox))) == [expected]


def test_late_impression_moves_alert_time_earlier(one_ad, store, inbox):
    job = monitors.FrequencyAlerts(one_ad, store)
    *on_time_events, late_event = make_feed_rows(
        *[(f"2026-05-01 23:5{minute}", 0, "Impression") for minute in range(1, 8)],
        ("2026-05-01 23:50", 120, "Impression"),
    )
    for batch, expected in [
        ([on_time_events[0] | {"event_id": 99, "ad_id": None}], []),
        (on_time_events[:5], []),
        (on_time_events[4:], [(7, parse_timestamp("2026-05-01 23:56"))]),
        ([late_event], [(8, parse_timestamp("2026-05-01 23:55"))]),
    ]:
        write_to_inbox(job, inbox, batch)
        assert (
            to_tuples(job.run(str(inbox)).select("impressions", "exceeded_at"))
            == expected
        )


def test_running_monitor_processes_file_arriving_a_day_late(one_ad, store, inbox):
    job = monitors.ClickMatching(one_ad, store)
    query = job.start(str(inbox), every="100 milliseconds")
    try:
        for event in make_feed_rows(
            ("2026-05-02 00:10", 0, "Click"),
            ("2026-05-03 10:00", 0, "Click"),
            ("2026-05-01 23:50", 0, "Impression"),
        ):
            write_to_inbox(job, inbox, [event])
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(to_tuples(job.result())) == [(1, 3, 1200), (2, None, None)]


def test_batch_reads_only_affected_date_and_id_partitions(one_ad, store, inbox):
    job = summaries.DailyRefresh(one_ad, store)
    first, second = make_feed_rows(
        ("2026-02-01 10:00", 0, "Click"), ("2026-02-01 11:00", 0, "Click")
    )
    write_to_inbox(job, inbox, [first])
    job.catch_up(str(inbox))
    for unaffected_partition in ("part=2026-01-01", "part=0"):
        corrupt_files(store.location, f"{unaffected_partition}/*.parquet")
    write_to_inbox(job, inbox, [second | {"event_id": ID_BLOCK_SIZE}])
    job.catch_up(str(inbox))
    assert job.summary.read("2026-02-01".__eq__).first().clicks == 2


def test_ad_reassignment_moves_history_to_new_campaign(spark, tmp_path, store, inbox):
    data_dir = write_tables(
        tmp_path / "data",
        campaigns=[{"campaign_id": 1}, {"campaign_id": 2}],
        ads=[{"ad_id": 1, "campaign_id": 1}],
        ad_events=make_events((1, "u", "2026-01-01", "Comment")),
    )
    job = AdReassignmentJob(Dataset(spark, data_dir), store)
    for update_id, campaign_id, expected in [
        (5, 2, [(2,)]),
        (4, 1, [(2,)]),
        (6, None, []),
    ]:
        update = {
            "update_id": update_id,
            "campaign_id": campaign_id,
            "changed_at": parse_timestamp("2026-02-01"),
        }
        write_to_inbox(job, inbox, [{"ad_id": 1, **update}])
        assert to_tuples(job.run(str(inbox)).select("campaign_id")) == expected


def test_run_writes_only_date_partitions_with_new_events(spark, one_ad, store, inbox):
    job = summaries.DailyRefresh(one_ad, store)
    write_to_inbox(job, inbox, make_feed_rows(("2026-02-01 10:00", 99_999, "Click")))
    for _ in range(2):
        job.catch_up(str(inbox))
    written_dfs = [
        spark.read.parquet(folder)
        for folder in get_daily_summary_table(store).current_folders()
    ]
    assert [[str(row.event_date) for row in df.collect()] for df in written_dfs] == [
        ["2026-01-01"],
        ["2026-02-01"],
    ]


def test_second_replay_processes_only_new_archive_rows(
    spark, awkward_dir, tmp_path, store
):
    base_tables = {
        name: query_duckdb(awkward_dir, f"FROM {name}").to_pylist()
        for name in ("campaigns", "ads", "ad_events")
    }
    early_feed = query_duckdb(
        awkward_dir, "FROM event_feed WHERE received_at < '2026-05-03'"
    )
    earlier_dir = write_tables(
        tmp_path / "earlier", **base_tables, event_feed=early_feed.to_pylist()
    )
    for data_dir, num_batches in [(earlier_dir, 3), (awkward_dir, 1)]:
        job = summaries.CampaignRisk(Dataset(spark, data_dir), store)
        job.replay(num_batches)
        assert_matches_sql(job.result(), data_dir, sql.STREAM_CAMPAIGN_RISK)
    assert job.state.table("replayed").read().count() == job.archive().count()
