"""Campaign reach, frequency and conversion funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.metrics import is_event_type, fill_null_counters
from adtally.operators.joins import skew_safe_join
from adtally.reports.performance import map_ads_to_campaigns
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize


def get_user_campaign_events(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Return events with a non-null ``user_id`` and a known campaign, adding ``campaign_id``."""
    user_events = events.filter(F.col("user_id").isNotNull())
    return skew_safe_join(
        user_events, map_ads_to_campaigns(campaigns, ads), "ad_id", "inner"
    )


def campaign_reach_frequency(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute exact reach and impression frequency statistics per campaign.

    The median is derived from a frequency histogram, so no task holds a campaign's full audience.
    """
    frequency = F.col("frequency")
    user_count = F.col("users")
    campaign_window = Window.partitionBy("campaign_id")
    histogram = (
        get_user_campaign_events(
            campaigns, ads, events.filter(is_event_type("impression"))
        )
        .groupBy("campaign_id", "user_id")
        .agg(F.count("*").alias("frequency"))
        .groupBy("campaign_id", "frequency")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "past_middle",
            2 * F.sum(user_count).over(campaign_window.orderBy(frequency))
            - F.sum(user_count).over(campaign_window),
        )
    )
    lower_median = F.min(F.when(F.col("past_middle") >= 0, frequency))
    upper_median = F.min(F.when(F.col("past_middle") > 0, frequency))
    metrics = histogram.groupBy("campaign_id").agg(
        F.sum(user_count).alias("reach"),
        F.sum(F.when(frequency >= 3, user_count)).alias("reach_3_plus"),
        (F.sum(frequency * user_count) / F.sum(user_count)).alias("mean_frequency"),
        ((lower_median + upper_median) / 2).alias("median_frequency"),
        F.max(frequency).alias("max_frequency"),
    )
    campaign_metrics = campaigns.select("campaign_id").join(
        metrics, "campaign_id", "left"
    )
    return campaign_metrics.fillna(0, ["reach", "reach_3_plus"])


def campaign_funnel(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Count users at each stage of the ordered impression, click, conversion funnel per campaign.

    Events with equal timestamps count as in order. To avoid sorting events, a viewer counts as a
    clicker if their last click is at or after their first impression, and as a converter if any
    click falls between their first impression and their last conversion.
    """
    journey_keys = ["campaign_id", "user_id"]
    timestamp = F.col("timestamp")
    first_seen = F.col("first_seen")
    funnel_events = events.filter(
        timestamp.isNotNull() & is_event_type("impression", "click", "conversion")
    )
    journeys = materialize(
        get_user_campaign_events(campaigns, ads, funnel_events)
        .groupBy(*journey_keys)
        .agg(
            F.min(F.when(is_event_type("impression"), timestamp)).alias("first_seen"),
            F.max(F.when(is_event_type("click"), timestamp)).alias("last_click"),
            F.max(F.when(is_event_type("conversion"), timestamp)).alias(
                "last_conversion"
            ),
        )
        .filter(first_seen.isNotNull())
    )
    clicked = F.col("last_click") >= first_seen
    candidates = journeys.filter(clicked & (F.col("last_conversion") >= first_seen))
    clicks = get_user_campaign_events(
        campaigns, ads, events.filter(is_event_type("click"))
    )
    converters = (
        skew_safe_join(clicks, candidates, journey_keys, "inner")
        .filter(timestamp.between(first_seen, F.col("last_conversion")))
        .groupBy("campaign_id")
        .agg(F.count_distinct("user_id").alias("converters"))
    )
    viewers = journeys.groupBy("campaign_id").agg(
        F.count("*").alias("viewers"), F.count_if(clicked).alias("clickers")
    )
    return (
        campaigns.join(viewers, "campaign_id", "left")
        .join(converters, "campaign_id", "left")
        .select(
            "campaign_id", *fill_null_counters(["viewers", "clickers", "converters"])
        )
    )


def run_campaign_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and impression frequency for each campaign."""
    dataset = Dataset(spark, data_dir)
    return campaign_reach_frequency(dataset.campaigns, dataset.ads, dataset.ad_events)


def run_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each stage of each campaign's impression, click and conversion funnel."""
    dataset = Dataset(spark, data_dir)
    return campaign_funnel(dataset.campaigns, dataset.ads, dataset.ad_events)
