"""Engagement by user segment. Events from anonymous and unknown users are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.metrics import (
    CTR_COUNTERS,
    count_events,
    ctr_percent,
    is_event_type,
    sum_counters,
)
from adtally.functions.text import label, parse_label_list, labels
from adtally.operators.joins import skew_safe_join
from adtally.reports.performance import with_counters
from adtally.sources.dataset import Dataset

SEGMENT_COLUMNS = ("country", "age_group")
TOP_ADS = 5


def compute_segment_engagement(
    user_counters: DataFrame, output_col: str, segment: Column
) -> DataFrame:
    """Compute the user count, including inactive users, and CTR for each value of ``segment``."""
    return (
        user_counters.select(segment.alias(output_col), *CTR_COUNTERS)
        .groupBy(output_col)
        .agg(F.count("*").alias("users_count"), *sum_counters(CTR_COUNTERS))
        .select("*", ctr_percent())
    )


def country_engagement(user_counters: DataFrame) -> DataFrame:
    """Compute engagement per country, sorted by impressions descending."""
    by_country = compute_segment_engagement(user_counters, "country", label("country"))
    return by_country.orderBy(F.desc("impressions"), "country")


def age_group_engagement(user_counters: DataFrame) -> DataFrame:
    """Compute engagement per stored age group, sorted by CTR descending."""
    by_age_group = compute_segment_engagement(
        user_counters, "age_group", label("age_group")
    )
    return by_age_group.orderBy(F.desc_nulls_last("ctr_percent"), "age_group")


def compute_interest_engagement(user_counters: DataFrame) -> DataFrame:
    """Compute engagement per interest, counting a user once for each of their interests."""
    return compute_segment_engagement(
        user_counters, "interest", F.explode(parse_label_list("interests"))
    )


def top_ads_per_segment(
    users: DataFrame, ads: DataFrame, events: DataFrame, top_n: int = TOP_ADS
) -> DataFrame:
    """Return the ``top_n`` most clicked ads per country and age group; ties go to the lower ad ID.

    Spark applies the rank limit within each task before the shuffle, so a large segment sends
    only each task's top ads to the final ranking.
    """
    user_segments = users.select("user_id", *labels(*SEGMENT_COLUMNS))
    rank_window = Window.partitionBy(*SEGMENT_COLUMNS).orderBy(
        F.desc("clicks"), "ad_id"
    )
    return (
        skew_safe_join(
            events.filter(is_event_type("impression", "click")),
            user_segments,
            "user_id",
            "inner",
        )
        .groupBy(*SEGMENT_COLUMNS, "ad_id")
        .agg(*count_events(CTR_COUNTERS))
        .filter(F.col("clicks") > 0)
        .join(ads.select("ad_id"), "ad_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*SEGMENT_COLUMNS, "place", "ad_id", *CTR_COUNTERS, ctr_percent())
    )


def _load_user_counters(data: Dataset) -> DataFrame:
    return with_counters(data.users, data.ad_events, "user_id", CTR_COUNTERS)


def run_country_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare audience size and click-through rate by country."""
    return country_engagement(_load_user_counters(Dataset(spark, data_dir)))


def run_age_group_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare audience size and click-through rate by age group."""
    return age_group_engagement(_load_user_counters(Dataset(spark, data_dir)))


def run_interest_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare audience size and click-through rate by interest."""
    return compute_interest_engagement(_load_user_counters(Dataset(spark, data_dir)))


def run_top_ads_per_segment(
    spark: SparkSession, data_dir: str, *, count: int = TOP_ADS
) -> DataFrame:
    """Find the most clicked ads in every country and age group."""
    data = Dataset(spark, data_dir)
    return top_ads_per_segment(data.users, data.ads, data.ad_events, count)
