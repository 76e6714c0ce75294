"""Tests for the multi-step pipelines: persisted outputs and recovery from interrupted runs."""

from __future__ import annotations

import pytest

from adtally.plans import sql
from adtally.plans.delivery import run_load_further_delivery
from adtally.plans.nightly import run_refresh_daily_campaign_performance
from adtally.plans.quality_report import run_data_quality_report
from adtally.plans.warehouse import run_build_warehouse, run_refresh_published_warehouse
from adtally.quality import sql as quality_sql
from adtally.reports.performance import campaign_performance, run_campaign_performance
from adtally.reports.sql import DAILY_CAMPAIGN_PERFORMANCE
from adtally.reports.summaries import (
    DAILY_SUMMARY,
    RISK_FLAGS,
    get_daily_summary_table,
    run_daily_campaign_performance,
    run_refresh_campaign_risk,
)
from adtally.sources.dataset import Dataset
from tests.support import (
    SimulatedStop,
    assert_matches_sql,
    parse_timestamp,
    bag,
    make_events,
    expire_old_versions,
    corrupt_files,
    find_queries_scanning,
    to_tuples,
    write_tables,
)

# A synthetic batch with a duplicate row, a key conflict, a malformed line and orphaned rows.
INITIAL_CSV_BATCH = {
    "users": ["007,m,30,,,,", "007, Male ,30,,,,", "8,f,20,,,,", "8,f,21,,,,"],
    "campaigns": ['1," Big, sale",1-3-2026,31-03-2026,30,-5', "2,Late,31-02-2026,,,"],
    "ads": ['10,1,Pine,Clip,All,All,"art, food"', "20,2,Oak,Clip,All,All,"],
    "ad_events": [
        "1,10,007,2026-03-02 10:00:00,,,Impression",
        "2,10,,2026-03-03 10:00:00,,,click",
        "3,10,8,2026-03-04 10:00:00,,,Impression",
        "4,20,007,,,,Impression",
    ],
}
INCREMENTAL_CSV_BATCH = {
    "users": ["007,male,30,,,,", "9,x,,,,,"],
    "campaigns": ["3,New,,,,"],
    "ads": ['10,3,Pine,Clip,All,All,"art, food"', "30,4,Oak,Clip,All,All,"],
    "ad_events": [
        "1,10,,,,,Like",
        "5,10,007,2026-03-09 10:00:00,,,Impression",
        "6,30,,,,,Like",
    ],
}


def write_csv_batch(directory, batch) -> str:
    directory.mkdir(exist_ok=True)
    for table, lines in batch.items():
        (directory / f"{table}.csv").write_bytes(
            "\r\n".join(["header", *lines, ""]).encode()
        )
    return str(directory)


def test_incremental_load_is_idempotent_and_visible_in_catalog(
    spark, tmp_path, store, stop_at
):
    warehouse_dir = store.location
    batch_dir = write_csv_batch(tmp_path / "further", INCREMENTAL_CSV_BATCH)
    run_build_warehouse(
        spark,
        write_csv_batch(tmp_path, INITIAL_CSV_BATCH),
        warehouse_dir,
        database="live",
    )
    stop_at("campaigns", after=True)
    with pytest.raises(SimulatedStop):
        run_load_further_delivery(spark, batch_dir, warehouse_dir)
    assert sorted(
        to_tuples(run_load_further_delivery(spark, batch_dir, warehouse_dir))
    ) == [
        ("ad_events", "1", "unchanged", 10),
        ("ad_events", "5", "inserted", 10),
        ("ad_events", "6", "no_parent", None),
        ("ads", "10", "updated", 3),
        ("ads", "30", "no_parent", None),
        ("campaigns", "3", "unchanged", None),
        ("users", "007", "unchanged", None),
        ("users", "9", "bad_enum", None),
    ]
    snapshot = list(map(bag, Dataset(spark, warehouse_dir).core))
    run_load_further_delivery(spark, batch_dir, warehouse_dir)
    assert list(map(bag, Dataset(spark, warehouse_dir).core)) == snapshot
    assert to_tuples(store.table("rejected/ads").read().select("ad_id")) == [(30,)]

    def select_from_catalog(query: str) -> list[tuple]:
        expire_old_versions(store)
        return sorted(to_tuples(spark.newSession().sql(f"SELECT {query}")))

    run_refresh_daily_campaign_performance(spark, warehouse_dir, warehouse_dir)
    run_refresh_campaign_risk(spark, warehouse_dir, warehouse_dir)
    assert select_from_catalog(f"campaign_id FROM live.{DAILY_SUMMARY}") == [(3,)] * 3
    assert select_from_catalog(f"campaign_id, risk_level FROM live.{RISK_FLAGS}") == [
        (1, "High"),
        (3, "Low"),
    ]
    run_refresh_published_warehouse(spark, warehouse_dir, warehouse_dir)
    assert select_from_catalog("event_id FROM live.vw_fact_ad_event") == [
        (1,),
        (2,),
        (5,),
    ]
    assert select_from_catalog(
        "total_impressions FROM live.vw_campaign_performance"
    ) == [(0,), (2,)]

    corrupt_files(warehouse_dir, "part=2026-03-02/*.parquet")
    events_in_range = Dataset(spark, warehouse_dir).events_between(
        parse_timestamp("2026-03-03"), parse_timestamp("2026-03-09 10:00")
    )
    assert to_tuples(events_in_range.select("event_id")) == [(2,)]


def test_warehouse_builds_from_csv_after_interrupted_run(
    spark, tmp_path, store, stop_at
):
    write_csv_batch(tmp_path, INITIAL_CSV_BATCH)
    stop_at("ads", after=True)
    with pytest.raises(SimulatedStop):
        run_build_warehouse(spark, str(tmp_path), store.location)

    overview = run_build_warehouse(
        spark, str(tmp_path), store.location, database="warehouse"
    )
    assert to_tuples(overview) == [(1, "Big, sale", 0, 1, 1, 1, 2, "Low")]
    reconciliation = store.table("line_accounting").read()
    assert reconciliation.columns[1:] == [
        "data_lines",
        "malformed",
        "rejected",
        "stored",
        "copies",
    ]
    assert sorted(to_tuples(reconciliation)) == [
        ("ad_events", 4, 0, 2, 2, 0),
        ("ads", 2, 0, 1, 1, 0),
        ("campaigns", 2, 1, 0, 1, 0),
        ("users", 4, 0, 2, 1, 1),
    ]
    assert store.table("data_quality_report").read().count() == 15
    assert spark.newSession().table(f"warehouse.{DAILY_SUMMARY}").count() == 2
    expected = run_campaign_performance(spark, store.location)
    assert to_tuples(spark.table("vw_campaign_performance")) == to_tuples(expected)


def test_refresh_scans_events_once(spark, awkward_dir, store, written):
    result = run_refresh_published_warehouse(spark, awkward_dir, store.location)
    assert (
        len(find_queries_scanning(f"{store.location}/ad_events/", [*written, result]))
        == 1
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_refreshed_totals_include_null_timestamps_and_duplicate_ids(
    request, spark, tmp_path, store, is_large
):
    if is_large:
        request.getfixturevalue("at_scale")
    ads = [(10, 1), (10, 1), (10, 2), (20, 2), (30, 3), (40, None), (50, 9), (None, 1)]
    data_dir = write_tables(
        tmp_path,
        campaigns=[
            {"campaign_id": campaign_id} for campaign_id in (1, 2, 2, 3, 4, None)
        ],
        ads=[
            {"ad_id": ad_id, "campaign_id": campaign_id} for ad_id, campaign_id in ads
        ],
        ad_events=make_events(
            *[
                (ad_id, None, "2026-03-02", "Impression")
                for ad_id in (10, 20, 40, 50, 60, None)
            ],
            *[(ad_id, None, None, "Click") for ad_id in (10, 30, 40, 50, 60, None)],
            (10, None, "2026-03-03", "Click"),
            (20, None, "2026-03-04", None),
        ),
    )
    run_refresh_published_warehouse(spark, data_dir, store.location)
    totals = spark.table("vw_campaign_performance")
    recomputed = campaign_performance(*Dataset(spark, store.location).core[1:])
    assert (totals.dtypes, bag(totals)) == (recomputed.dtypes, bag(recomputed))
    assert bag(
        totals.select("campaign_id", "total_impressions", "total_clicks")
    ) == bag([(1, 2, 4), (2, 2, 2), (2, 2, 2), (3, 0, 1), (4, 0, 0), (None, 0, 0)])


def test_failed_nightly_refresh_preserves_previous_summary(
    spark, awkward_dir, store, stop_at
):
    run_daily_campaign_performance(spark, awkward_dir, store.location)
    stop_at(DAILY_SUMMARY)
    with pytest.raises(SimulatedStop):
        run_refresh_daily_campaign_performance(spark, awkward_dir, store.location)
    assert_matches_sql(
        get_daily_summary_table(store).read(), awkward_dir, DAILY_CAMPAIGN_PERFORMANCE
    )

    for _ in range(2):
        run_refresh_daily_campaign_performance(spark, awkward_dir, store.location)
        refreshed = get_daily_summary_table(store).read()
        assert_matches_sql(
            refreshed, awkward_dir, sql.REFRESH_DAILY_CAMPAIGN_PERFORMANCE
        )


def test_quality_report_persists_violating_rows(spark, awkward_dir, store):
    run_data_quality_report(spark, awkward_dir, store.location)
    for source, check in [
        ("stored", "events_outside_campaign"),
        ("stored", "orphan_ads"),
        ("import", "duplicate_users"),
    ]:
        violations = store.table(f"offenders/{source}/{check}").read()
        assert_matches_sql(violations, awkward_dir, getattr(quality_sql, check.upper()))
