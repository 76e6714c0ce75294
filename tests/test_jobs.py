"""Test every job against its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from adtally.audience.sql import HEAVY_HITTERS
from adtally.cli import find_jobs
from adtally.session import settings
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    lower_hot_key_threshold,
    get_physical_plan,
)

JOBS = find_jobs()
MAX_CONCURRENT_JOBS = 6

# Physical plan operators that compare every pair of rows or run Python UDFs.
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def get_reference_sql(job_name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling ``sql`` module, if any."""
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper(), None)


REFERENCE_QUERIES = {
    name: statement for name in JOBS if (statement := get_reference_sql(name))
}
REFERENCE_QUERIES["approx_heavy_hitters"] = HEAVY_HITTERS


def test_only_estimates_and_models_lack_reference_sql():
    modules = {JOBS[name].__module__ for name in JOBS if name not in REFERENCE_QUERIES}
    non_model_modules = {
        module for module in modules if not module.startswith("adtally.models.")
    }
    assert non_model_modules == {
        "adtally.audience.estimates",
        "adtally.audience.attribution",
    }


def assert_scalable(df) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def guarded_writes() -> Iterator[None]:
    """Check the physical plan of every output and intermediate table, not just the final result."""
    original_save = DataFrameWriter.save

    def checked_save(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_save(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "save", checked_save):
        yield


@contextmanager
def started(
    request, spark, data_dir, session_settings=None
) -> Iterator[dict[str, Future]]:
    """Validate a test class's selected jobs concurrently, each in its own SparkSession.

    Scheduling overhead dominates on small datasets, so this is much faster than running serially.
    """

    def validate_job(name: str) -> None:
        session = spark.newSession()
        with settings(session, session_settings or {}):
            result_df = JOBS[name](session, data_dir)
            assert_scalable(result_df)
            if name in REFERENCE_QUERIES:
                assert_matches_sql(result_df, data_dir, REFERENCE_QUERIES[name])
            else:
                assert result_df.collect() == []

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {name: pool.submit(validate_job, name) for name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)


class TestSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, sample_dir):
        with started(request, spark, sample_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", REFERENCE_QUERIES)
    def test_job_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestAwkwardDataAtScaleInAnotherTimeZone:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir):
        overrides = LARGE_SCALE_SETTINGS | {
            "spark.sql.session.timeZone": "America/New_York"
        }
        with lower_hot_key_threshold(), started(
            request, spark, awkward_dir, overrides
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", REFERENCE_QUERIES)
    def test_job_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, empty_dir):
        with started(request, spark, empty_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", JOBS)
    def test_job_matches_reference_sql_or_returns_no_rows(self, checks, name):
        checks[name].result()
