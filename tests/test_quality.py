"""Tests for the invariants of data cleaning and constraint enforcement."""

from __future__ import annotations

from adtally.quality.checks import find_violations, count_table_rows
from adtally.quality.cleaning import clean_tables
from adtally.quality.constraints import enforce_constraints, run_enforce_constraints
from adtally.sources.dataset import Dataset
from tests.support import bag, make_events, to_tuples, write_tables


def test_cleaning_is_idempotent(spark, awkward_dir):
    raw_tables = Dataset(spark, awkward_dir).core
    cleaned_tables = clean_tables(raw_tables)
    for original, cleaned, cleaned_twice in zip(
        raw_tables, cleaned_tables, clean_tables(cleaned_tables), strict=True
    ):
        assert cleaned.dtypes == original.dtypes
        assert bag(original) != bag(cleaned) == bag(cleaned_twice)


def test_constraints_account_for_all_rows_and_leave_no_orphans(
    spark, awkward_dir, store
):
    tables = Dataset(spark, awkward_dir).core
    valid_tables, rejected_tables = enforce_constraints(tables, store)
    for original, valid, rejected in zip(
        tables, valid_tables, rejected_tables, strict=True
    ):
        assert bag(valid) + bag(rejected.drop("reason")) == bag(original)
    counts = dict(to_tuples(count_table_rows(find_violations(valid_tables))))
    assert [counts[check] for check in counts if check.startswith("orphan_")] == [
        0,
        0,
        0,
    ]


def test_parent_rejection_cascades_to_descendants(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        users=[
            {"user_id": "ok", "user_gender": " OTHER"},
            {"user_id": "bad", "user_gender": "o"},
        ],
        campaigns=[{"campaign_id": 1, "name": "é" * 150 + " "}, {"campaign_id": 2}],
        ads=[{"ad_id": 10, "campaign_id": 1}, {"ad_id": 20, "campaign_id": 2}],
        ad_events=make_events(
            (10, "ok", None, None),
            (10, None, None, None),
            (10, "bad", None, None),
            (20, "ok", None, None),
            (20, "ok", None, "t" * 31),
        ),
    )
    assert sorted(to_tuples(run_enforce_constraints(spark, data_dir))) == [
        ("ad_events", "3", "no_parent"),
        ("ad_events", "4", "no_parent"),
        ("ad_events", "5", "too_long"),
        ("ads", "20", "no_parent"),
        ("campaigns", "2", "null_required"),
        ("users", "bad", "bad_enum"),
    ]
