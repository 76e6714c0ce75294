"""Overall KPIs, and reports by platform and campaign.

Every sort uses the report's key as the final tiebreaker, so the order is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.metrics import (
    COUNTER_EVENT_TYPES,
    CTR_COUNTERS,
    ctr_percent,
    rounded_ratio,
    sum_counters,
)
from adtally.functions.text import labels
from adtally.reports.performance import (
    aggregate_counters,
    run_campaign_performance,
    with_counters,
)
from adtally.sources.dataset import Dataset

TOP_CAMPAIGNS = 5


def overall_totals(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return a single row with the total user and event counts."""
    tagged_rows = users.select(F.lit(True).alias("is_user")).union(
        events.select(F.lit(False))
    )
    return tagged_rows.agg(
        F.count_if("is_user").alias("total_users"),
        F.count_if(~F.col("is_user")).alias("total_events"),
    )


def event_mix(events: DataFrame) -> DataFrame:
    """Count events by type, including unknown and null types, most frequent first."""
    return (
        events.groupBy(*labels("event_type"))
        .agg(F.count("*").alias("event_count"))
        .orderBy(F.desc("event_count"), "event_type")
    )


def overall_ctr(event_counts: DataFrame) -> DataFrame:
    """Compute impressions, clicks and CTR from :func:`event_mix`; all null if it is empty."""
    totals = [
        F.sum(
            F.when(
                F.col("event_type") == COUNTER_EVENT_TYPES[name], F.col("event_count")
            ).otherwise(0)
        ).alias(name)
        for name in CTR_COUNTERS
    ]
    return event_counts.agg(*totals).select("*", ctr_percent())


def platform_engagement(ad_counters: DataFrame) -> DataFrame:
    """Aggregate per-ad counters by platform, sorted by impressions descending."""
    return (
        ad_counters.groupBy(*labels("ad_platform"))
        .agg(*sum_counters(["impressions", "clicks", "likes", "shares"]))
        .select("*", ctr_percent())
        .orderBy(F.desc("impressions"), "ad_platform")
    )


def compute_daypart_engagement(ads: DataFrame, events: DataFrame) -> DataFrame:
    """Compute engagement and impression share by logged weekday and time of day, per platform."""
    daypart_cols = ("day_of_week", "time_of_day")
    platform_impressions = F.sum("impressions").over(Window.partitionBy("ad_platform"))
    ad_platforms = ads.select("ad_id", *labels("ad_platform"))
    daypart_events = events.select("ad_id", "event_type", *labels(*daypart_cols))
    return (
        aggregate_counters(
            ad_platforms, daypart_events, ["ad_platform", *daypart_cols], CTR_COUNTERS
        )
        .select("*", ctr_percent())
        .withColumn(
            "impression_share", F.try_divide("impressions", platform_impressions)
        )
    )


def get_top_campaigns(
    performance: DataFrame, metric: str, count: int = TOP_CAMPAIGNS
) -> DataFrame:
    """Return the top ``count`` campaign performance rows by ``metric``."""
    return performance.orderBy(F.desc(metric), "campaign_id").limit(count)


def campaign_cost_metrics(performance: DataFrame) -> DataFrame:
    """Compute CTR and unit costs per campaign, assuming its full budget was spent."""
    budget = F.col("total_budget")
    return performance.select(
        "campaign_id",
        "campaign_name",
        budget,
        "total_impressions",
        "total_clicks",
        ctr_percent("total_clicks", "total_impressions"),
        rounded_ratio(budget, F.col("total_clicks"), 4).alias("cost_per_click"),
        rounded_ratio(budget, F.col("total_impressions"), 6).alias(
            "cost_per_impression"
        ),
    ).orderBy(F.desc_nulls_last("ctr_percent"), "campaign_id")


def run_overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all users and all events."""
    data = Dataset(spark, data_dir)
    return overall_totals(data.users, data.ad_events)


def run_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type."""
    return event_mix(Dataset(spark, data_dir).ad_events)


def run_overall_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate over all events."""
    return overall_ctr(run_event_mix(spark, data_dir))


def run_platform_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engagement and click-through rate by platform."""
    data = Dataset(spark, data_dir)
    return platform_engagement(with_counters(data.ads, data.ad_events, "ad_id"))


def run_daypart_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each platform's impressions and clicks by day of week and time of day."""
    data = Dataset(spark, data_dir)
    return compute_daypart_engagement(data.ads, data.ad_events)


def run_top_campaigns_by_impressions(
    spark: SparkSession, data_dir: str, *, count: int = TOP_CAMPAIGNS
) -> DataFrame:
    """Find the campaigns with the most impressions."""
    return get_top_campaigns(
        run_campaign_performance(spark, data_dir), "total_impressions", count
    )


def run_top_campaigns_by_clicks(
    spark: SparkSession, data_dir: str, *, count: int = TOP_CAMPAIGNS
) -> DataFrame:
    """Find the campaigns with the most clicks."""
    return get_top_campaigns(
        run_campaign_performance(spark, data_dir), "total_clicks", count
    )


def run_campaign_cost_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's click-through rate, cost per click and cost per impression."""
    return campaign_cost_metrics(run_campaign_performance(spark, data_dir))
