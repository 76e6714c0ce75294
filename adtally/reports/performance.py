"""Event counters per campaign, ad and user. Entities without events are kept with zero counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import (
    COUNTERS,
    count_events,
    coalesce_zero,
    sum_counters,
    fill_null_counters,
)
from adtally.operators.joins import aggregate_joined, skew_safe_join
from adtally.quality.cleaning import clean_campaigns, clean_users, trim_ads
from adtally.sources.dataset import Dataset


def with_counters(
    dimension: DataFrame,
    events: DataFrame,
    join_key: str,
    counters: Sequence[str] = COUNTERS,
) -> DataFrame:
    """Add event counters, aggregated by ``join_key``, to every row of ``dimension``."""
    event_counts = events.groupBy(join_key).agg(*count_events(counters))
    return dimension.join(event_counts, join_key, "left").select(
        *dimension.columns, *fill_null_counters(counters)
    )


def aggregate_counters(
    ads: DataFrame,
    events: DataFrame,
    group_cols: Sequence[str],
    counters: Sequence[str] = COUNTERS,
) -> DataFrame:
    """Aggregate counters for events that match ``ads``, grouped by columns from either table."""
    partial_aggs = count_events(counters)
    final_aggs = sum_counters(counters)
    return aggregate_joined(events, ads, "ad_id", group_cols, partial_aggs, final_aggs)


def map_ads_to_campaigns(campaigns: DataFrame, ads: DataFrame) -> DataFrame:
    """Return ``ad_id, campaign_id`` for ads whose campaign exists."""
    ad_campaigns = ads.select("ad_id", "campaign_id")
    return skew_safe_join(
        ad_campaigns, campaigns, "campaign_id", "left_semi", spread_by="ad_id"
    )


def roll_up_to_campaigns(
    campaigns: DataFrame, ad_counters: DataFrame, ad_mark: str = "*"
) -> DataFrame:
    """Roll up per-ad counters into campaign performance.

    To exclude counter-only rows from the ad count, set ``ad_mark`` to a column null only in those.
    """
    totals = ad_counters.groupBy("campaign_id").agg(
        F.count(ad_mark).alias("ads"), *sum_counters()
    )
    return campaigns.join(totals, "campaign_id", "left").select(
        "campaign_id",
        F.col("name").alias("campaign_name"),
        "start_date",
        "end_date",
        "total_budget",
        *[coalesce_zero(name).alias(f"total_{name}") for name in ("ads", *COUNTERS)],
    )


def campaign_performance(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame, *, counted: bool = False
) -> DataFrame:
    """Return each campaign with its ad count and the event counters summed across its ads.

    If ``counted`` is true, ``events`` holds pre-aggregated counters keyed by ``campaign_id``.
    """
    if counted:
        flagged_ads = ads.select("campaign_id", F.lit(True).alias("is_ad"))
        ads_and_counters = flagged_ads.unionByName(events, allowMissingColumns=True)
        return roll_up_to_campaigns(campaigns, ads_and_counters, ad_mark="is_ad")
    return roll_up_to_campaigns(campaigns, with_counters(ads, events, "ad_id"))


def ad_performance(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each ad with its campaign name (null for orphan ads) and event counters."""
    campaign_names = campaigns.select(
        "campaign_id", F.col("name").alias("campaign_name")
    )
    enriched_ads = skew_safe_join(ads, campaign_names, "campaign_id", spread_by="ad_id")
    leading_cols = ("ad_id", "campaign_id", "campaign_name")
    return with_counters(
        enriched_ads.select(*leading_cols, *ads.drop(*leading_cols).columns),
        events,
        "ad_id",
    )


def user_engagement(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return each user with counters and ``ads_seen``, the distinct ad count over all event types."""
    user_counters = events.groupBy("user_id").agg(
        F.count_distinct("ad_id").alias("ads_seen"), *count_events()
    )
    return users.join(user_counters, "user_id", "left").select(
        *users.columns, *fill_null_counters(["ads_seen", *COUNTERS])
    )


def run_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign with its ad count and five event counters."""
    data = Dataset(spark, data_dir)
    return campaign_performance(
        clean_campaigns(data.campaigns), data.ads, data.ad_events
    )


def run_campaign_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report only the delivery metrics for each campaign: ad count and impressions."""
    engagement_cols = [f"total_{name}" for name in COUNTERS if name != "impressions"]
    return run_campaign_performance(spark, data_dir).drop(*engagement_cols)


def run_ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ad with its campaign name, targeting and five event counters."""
    data = Dataset(spark, data_dir)
    return ad_performance(
        clean_campaigns(data.campaigns), trim_ads(data.ads), data.ad_events
    )


def run_user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's cleaned profile with the number of ads seen and five event counters."""
    data = Dataset(spark, data_dir)
    return user_engagement(clean_users(data.users), data.ad_events)
