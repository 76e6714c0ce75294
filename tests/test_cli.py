"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from adtally import cli
from adtally.reports.sql import EVENT_MIX
from tests.support import assert_matches_sql, parse_timestamp


def test_all_jobs_are_listed_in_help_and_readme():
    jobs = cli.find_jobs()
    help_text = cli.build_parser(jobs).format_help()
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [
        name for name in jobs if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_report_is_printed_and_saved_under_job_name(awkward_dir, store, capsys):
    cli.main(["event_mix", "--data", awkward_dir, "--output", store.location])
    assert "impression" in capsys.readouterr().out
    assert_matches_sql(store.table("event_mix").read(), awkward_dir, EVENT_MIX)


def test_options_are_passed_to_job(awkward_dir, store):
    path_args = ["--data", awkward_dir, "--output", store.location]
    cli.main(
        [
            "refresh_campaign_risk",
            *path_args,
            "--as-of",
            "2030-01-02T03:04",
            "--show",
            "0",
        ]
    )
    assert store.table(
        "campaign_risk_flags"
    ).read().first().updated_at == parse_timestamp("2030-01-02 03:04")


def test_job_that_writes_tables_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["clean_users", "--data", "anywhere"])
    assert "--output" in capsys.readouterr().err


def test_compact_prints_folders_to_expire(spark, store, capsys):
    table = store.table("numbers")
    for _ in range(2):
        table.append(spark.range(3))
    old_folders = table.current_folders()
    cli.main(["compact", table.location])
    assert capsys.readouterr().out.split() == old_folders
    assert spark.read.parquet(*table.current_folders()).count() == 6
