"""Tests for updates, deletions and ID changes: idempotency, recovery and sequential replay."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtally.maintenance import ad_edits, deletion, id_changes, sql
from adtally.sources.dataset import Dataset
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    SimulatedStop,
    assert_matches_sql,
    parse_timestamp,
    bag,
    to_tuples,
    write_tables,
)


@pytest.fixture
def own_folder(tmp_path):
    """Write edge-case data to a directory used as both the job's input and output."""
    return write_tables(tmp_path / "output", **generate_edge_case_tables(seed=2))


@pytest.mark.parametrize(
    "job, statement, last_written",
    [
        (deletion.run_cascade_delete, sql.CASCADE_DELETE, "ad_events"),
        (deletion.run_cascade_delete, sql.CASCADE_DELETE, "ads"),
        (deletion.run_cascade_delete, sql.CASCADE_DELETE, "campaigns"),
        (deletion.run_delete_users, sql.DELETE_USERS, "ad_events"),
        (deletion.run_delete_users, sql.DELETE_USERS, "users"),
    ],
    ids=["events", "ads", "campaigns", "anonymised events", "users"],
)
def test_interrupted_deletion_completes_on_rerun(
    spark, own_folder, stop_at, job, statement, last_written
):
    stop_at(last_written, after=True)
    with pytest.raises(SimulatedStop):
        job(spark, own_folder, own_folder)
    assert_matches_sql(job(spark, own_folder, own_folder), own_folder, statement)


def test_deletes_exactly_the_requested_users(spark, awkward_dir, store):
    store.table("users").replace(Dataset(spark, awkward_dir).users)
    old_folders = store.table("users").current_folders()
    deletion.run_delete_users(spark, awkward_dir, store.location)
    assert bag(store.table("folders_to_expire").read()) == bag(zip(old_folders))
    remaining_users_query = "FROM users ANTI JOIN delete_requests USING (user_id)"
    assert_matches_sql(store.table("users").read(), awkward_dir, remaining_users_query)


def test_apply_ad_updates_is_idempotent(spark, own_folder, store):
    for _ in range(2):
        ads = ad_edits.run_apply_ad_updates(spark, own_folder, own_folder)
        assert_matches_sql(ads, own_folder, sql.APPLY_AD_UPDATES)
    rejected_updates_query = """
        SELECT DISTINCT *, 'unknown_ad' AS reason FROM ad_updates ANTI JOIN ads USING (ad_id)"""
    assert_matches_sql(
        store.table("rejected/ad_updates").read(), own_folder, rejected_updates_query
    )


def test_audit_log_is_append_only(spark, awkward_dir, store):
    dataset = Dataset(spark, awkward_dir)
    initial_updates = dataset.ad_updates.filter(F.col("changed_at") < "2026-04-01")
    audit_log = store.table("audit_log")
    initial_records = bag(
        ad_edits.append_to_audit_log(
            ad_edits.build_audit_records(dataset.ads, initial_updates), audit_log
        )
    )
    for _ in range(2):
        all_records = ad_edits.run_audit_ad_updates(spark, awkward_dir, store.location)
        assert initial_records and initial_records < bag(all_records)
        assert_matches_sql(all_records, awkward_dir, sql.AUDIT_AD_UPDATES)


def test_conflicting_id_changes_are_rejected_with_reason(spark, tmp_path, store):
    id_pairs = [(1, 11), (1, 11), (2, 1), (3, 13), (3, 14), (4, 15), (5, 15), (9, 19)]
    id_pairs += [(6, 6), (6, None)]
    changes = [
        {
            "change_id": change_id,
            "changed_at": parse_timestamp("2026-05-01"),
            "old_ad_id": old_id,
            "new_ad_id": new_id,
        }
        for change_id, (old_id, new_id) in enumerate(id_pairs)
    ]
    data_dir = write_tables(
        tmp_path, ads=[{"ad_id": n} for n in range(1, 7)], id_changes=changes
    )
    for _ in range(2):
        id_changes.run_cascade_rekey(spark, data_dir, store.location)
    assert bag(store.table("ads").read().select("ad_id")) == bag(
        zip([11, 2, 3, 4, 5, 6])
    )
    assert sorted(to_tuples(store.table("rejected/ad_id_changes").read())) == [
        (2, 1, "new_id_taken"),
        (3, 13, "old_id_split"),
        (3, 14, "old_id_split"),
        (4, 15, "new_id_shared"),
        (5, 15, "new_id_shared"),
        (9, 19, "unknown_old_id"),
    ]


def test_interrupted_rekey_completes_on_rerun(spark, awkward_dir, store, stop_at):
    stop_at("ads")
    with pytest.raises(SimulatedStop):
        id_changes.run_cascade_rekey(spark, awkward_dir, store.location)
    assert store.table("ad_events").exists() and not store.table("ads").exists()
    rekeyed = id_changes.run_cascade_rekey(spark, awkward_dir, store.location)
    assert_matches_sql(rekeyed, awkward_dir, sql.CASCADE_REKEY)


def test_ids_cannot_be_changed_in_place(spark, own_folder):
    with pytest.raises(ValueError, match="another folder"):
        id_changes.run_cascade_rekey(spark, own_folder, f"{own_folder}/")


def test_id_chain_resolution_matches_sequential_replay(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    current_ids = {user["user_id"]: user["user_id"] for user in tables["users"]}
    hops = Counter()
    ordered_changes = sorted(
        {(c["changed_at"], c["change_id"]): c for c in tables["id_changes"]}.items()
    )
    for _, change in ordered_changes:
        old_id, new_id = change.get("old_user_id"), change.get("new_user_id")
        for user in [
            user
            for user in current_ids
            if current_ids[user] == old_id and new_id not in (None, old_id)
        ]:
            current_ids[user] = new_id
            hops[user] += 1

    dataset = Dataset(spark, write_tables(tmp_path, **tables))
    result = id_changes.resolve_final_user_ids(dataset.users, dataset.id_changes)
    assert max(hops.values()) > 2
    assert bag(result) == bag(
        (user, current_ids[user], count) for user, count in hops.items()
    )
