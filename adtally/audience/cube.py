"""OLAP cube of engagement metrics and distinct users, precomputed for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import (
    CTR_COUNTERS,
    count_events,
    ctr_percent,
    sum_counters,
)
from adtally.functions.text import labels
from adtally.operators.joins import skew_safe_join
from adtally.sources.dataset import Dataset

AD_DIMENSIONS = ("ad_platform", "ad_type")
USER_DIMENSIONS = ("country", "age_group")


def segment_cube(users: DataFrame, ads: DataFrame, events: DataFrame) -> DataFrame:
    """Build all 16 grouping sets of platform, ad type, country and age group.

    ``rolled_up`` is a bitmask of the aggregated dimensions, with bits 8, 4, 2 and 1 in that order.
    A null in a dimension that is not rolled up means the value, the ad or the user is missing.

    Active user counts are exact. Each user has one country and one age group, so distinct counts
    are additive across those dimensions. Only the ad dimensions need per-user subtotals, which
    expands the data 4x instead of 16x.
    """
    measures = ["events", *CTR_COUNTERS]
    per_user = (
        skew_safe_join(events, ads.select("ad_id", *labels(*AD_DIMENSIONS)), "ad_id")
        .groupBy("user_id", *AD_DIMENSIONS)
        .agg(F.count("*").alias("events"), *count_events(CTR_COUNTERS))
        .repartition("user_id")
        .join(users.select("user_id", *labels(*USER_DIMENSIONS)), "user_id", "left")
    )
    dimensions = ["rolled_up", *AD_DIMENSIONS, *USER_DIMENSIONS]
    per_segment = (
        _with_subtotals(
            per_user.withColumn("rolled_up", F.lit(0)), ad_platform=8, ad_type=4
        )
        .groupBy("user_id", *dimensions)
        .agg(*sum_counters(measures))
        .groupBy(*dimensions)
        .agg(F.count("user_id").alias("active_users"), *sum_counters(measures))
    )
    return (
        _with_subtotals(per_segment, country=2, age_group=1)
        .groupBy(*dimensions)
        .agg(*sum_counters(["events", "active_users", *CTR_COUNTERS]))
        .select("*", ctr_percent())
    )


def _with_subtotals(df: DataFrame, **dimension_bits: int) -> DataFrame:
    """Replicate each row per subset of the dimensions, nulling them and setting ``rolled_up`` bits.

    Unlike ``cube``, this preserves the input partitioning, so per-user subtotals need no shuffle.
    """
    for dimension, bit in dimension_bits.items():
        df = df.withColumn("bit", F.explode(F.lit([0, bit]))).withColumns(
            {
                dimension: F.when(F.col("bit") == 0, F.col(dimension)),
                "rolled_up": F.col("rolled_up") + F.col("bit"),
            }
        )
    return df.drop("bit")


def run_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute engagement by platform, ad type, country and age group, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return segment_cube(dataset.users, dataset.ads, dataset.ad_events)
