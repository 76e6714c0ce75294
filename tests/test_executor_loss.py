"""Test that results can be recomputed after executors lose their shuffle output and cache."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql
from tests.test_jobs import JOBS, REFERENCE_QUERIES


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and all cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "name", ["ad_history", "resolve_user_id_chains", "user_sessions"]
)
def test_result_is_recomputed_correctly_after_executor_loss(
    spark, awkward_dir, at_scale, name
):
    result = JOBS[name](spark, awkward_dir)
    result.toArrow()
    simulate_executor_loss(spark)
    assert_matches_sql(result, awkward_dir, REFERENCE_QUERIES[name])
