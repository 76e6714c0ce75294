"""Tests for the outputs and idempotency of ingestion jobs. All malformed lines are synthetic."""

from __future__ import annotations

import pytest

from adtally.ingest.loaders import run_load_users
from adtally.ingest.strict import run_strict_event_import
from adtally.ingest.upsert import run_upsert_imported_users
from adtally.quality.cleaning import run_clean_ad_events
from tests.support import SimulatedStop, bag, make_csv_lines, to_tuples, write_tables


def make_event_csv(file_name, *event_ids):
    return make_csv_lines(
        file_name, *[f"{event_id},1,,,,,Click" for event_id in event_ids]
    )


def test_malformed_lines_are_quarantined_with_file_and_line_number(
    spark, tmp_path, store
):
    lines = make_csv_lines("users.csv", "007,m,30,,,,", "a,m,thirty,,,,", "b,m")
    users = run_load_users(
        spark, write_tables(tmp_path, users_csv=lines), store.location
    )
    assert to_tuples(users.select("user_id", "user_age")) == [("007", 30)]
    assert sorted(to_tuples(store.table("malformed/users").read())) == [
        ("users.csv", 3, "a,m,thirty,,,,", "bad_user_age"),
        ("users.csv", 4, "b,m", "wrong_field_count"),
    ]


def test_strict_import_loads_each_file_once_after_interruption(
    spark, tmp_path, store, stop_at
):
    duplicated_lines = make_event_csv("good.csv", 1, 2) * 2
    lines = (
        duplicated_lines
        + make_event_csv("bad.csv", 3, "x")
        + make_event_csv("none.csv")
    )
    data_dir = write_tables(tmp_path, ad_events_csv=lines)
    stop_at("ad_events", after=True)
    with pytest.raises(SimulatedStop):
        run_strict_event_import(spark, data_dir, store.location)

    assert sorted(
        to_tuples(run_strict_event_import(spark, data_dir, store.location))
    ) == [
        ("bad.csv", 2, 1, 0, 0, "refused", 0),
        ("good.csv", 2, 0, 0, 0, "loaded", 2),
        ("none.csv", 0, 0, 0, 0, "loaded", 0),
    ]
    assert bag(store.table("ad_events").read().select("event_id")) == bag(zip([1, 2]))


def test_strict_import_rejects_file_with_previously_loaded_id(spark, tmp_path, store):
    first_batch = make_event_csv("a.csv", 1) + make_event_csv("b.csv", 2, "x")
    second_batch = make_event_csv("b.csv", 2, 3) + make_event_csv("c.csv", 1, 4)
    for name, lines in {"first": first_batch, "second": second_batch}.items():
        data_dir = write_tables(tmp_path / name, ad_events_csv=lines)
        manifest = run_strict_event_import(spark, data_dir, store.location)
    assert sorted(
        to_tuples(manifest.select("file_name", "repeated_rows", "loaded_rows"))
    ) == [
        ("a.csv", 0, 1),
        ("b.csv", 0, 2),
        ("c.csv", 1, 0),
    ]


def test_strict_import_appends_to_events_written_by_another_job(spark, tmp_path, store):
    lines = make_event_csv("clash.csv", 1) + make_event_csv("new.csv", 2)
    data_dir = write_tables(tmp_path, ad_events=[{"event_id": 1}], ad_events_csv=lines)
    run_clean_ad_events(spark, data_dir, store.location)
    manifest = run_strict_event_import(spark, data_dir, store.location)
    statuses = dict(to_tuples(manifest.select("file_name", "status")))
    assert statuses == {"clash.csv": "refused", "new.csv": "loaded"}
    assert bag(store.table("ad_events").read().select("event_id")) == bag(zip([1, 2]))


def test_user_upsert_is_idempotent(spark, tmp_path, store):
    existing_users = [
        {"user_id": user, "user_age": 30}
        for user in ("same", "edited", "torn", "absent")
    ]
    rows = ["same,,30", "edited,,", "new,,1", "new,,1", "torn,,1", "torn,,2", ",,5"]
    lines = [f"{row},,,," for row in rows]
    data_dir = write_tables(
        tmp_path / "output",
        users=existing_users,
        users_csv=make_csv_lines("u.csv", *lines),
    )

    def run_upsert():
        merged = run_upsert_imported_users(spark, data_dir, data_dir)
        return sorted(to_tuples(merged.select("user_id", "user_age", "action")))

    first_result = run_upsert()
    assert first_result == [
        ("absent", 30, "unchanged"),
        ("edited", None, "updated"),
        ("new", 1, "inserted"),
        ("same", 30, "unchanged"),
        ("torn", 30, "unchanged"),
    ]
    assert run_upsert() == [(user, age, "unchanged") for user, age, _ in first_result]
    assert bag(store.table("rejected/users").read().select("user_id", "reason")) == bag(
        [(None, "null_id"), ("torn", "repeated_id"), ("torn", "repeated_id")]
    )
