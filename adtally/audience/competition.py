"""Audience overlap and clustering of campaigns that compete for the same users.

A campaign's audience is the set of users with an event of any type on one of its ads.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.audience.reach import get_user_campaign_events
from adtally.operators.graph import connected_components
from adtally.operators.joins import skew_safe_join
from adtally.operators.overlap import (
    compute_intersection_sizes,
    find_similar_sets,
    with_set_sizes,
)
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize

# Two campaigns compete if they meet both the shared-user and Jaccard similarity thresholds.
MIN_SHARED_USERS = 5
MIN_JACCARD = Fraction(1, 5)


def _build_campaign_audiences(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    campaign_users = get_user_campaign_events(campaigns, ads, events).select(
        "campaign_id", "user_id"
    )
    return materialize(campaign_users.distinct().toDF("set_id", "member"))


def campaign_audience_overlap(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Return all campaign pairs that share a user, with audience sizes and Jaccard index.

    A user in k campaigns generates k(k-1)/2 pairs. If some users see most campaigns, use
    :func:`strong_audience_overlap` instead.
    """
    audiences = _build_campaign_audiences(campaigns, ads, events)
    return _with_overlap_metrics(compute_intersection_sizes(audiences), audiences)


def strong_audience_overlap(
    campaigns: DataFrame,
    ads: DataFrame,
    events: DataFrame,
    min_shared: int = MIN_SHARED_USERS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> DataFrame:
    """Return campaign pairs that meet both thresholds, without enumerating all pairs."""
    audiences = _build_campaign_audiences(campaigns, ads, events)
    return _with_overlap_metrics(
        find_similar_sets(audiences, min_shared, min_jaccard), audiences
    )


def _with_overlap_metrics(pairs: DataFrame, audiences: DataFrame) -> DataFrame:
    shared_users = F.col("shared")
    return with_set_sizes(materialize(pairs), audiences).select(
        F.col("set_a").alias("campaign_a"),
        F.col("set_b").alias("campaign_b"),
        F.col("size_a").alias("users_a"),
        F.col("size_b").alias("users_b"),
        shared_users.alias("shared_users"),
        (shared_users / (F.col("size_a") + F.col("size_b") - shared_users)).alias(
            "jaccard"
        ),
    )


def cluster_campaigns_by_audience(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Assign each campaign to its connected component in the graph of competing campaigns.

    The cluster id is the component's lowest campaign id; isolated campaigns form singletons.
    """
    similar_pairs = find_similar_sets(
        _build_campaign_audiences(campaigns, ads, events), MIN_SHARED_USERS, MIN_JACCARD
    )
    clusters = connected_components(
        similar_pairs.select("set_a", "set_b").toDF("a", "b")
    )
    clusters = clusters.withColumnRenamed("node", "campaign_id")
    cluster_sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    clusters = skew_safe_join(
        clusters, cluster_sizes, "component", spread_by="campaign_id"
    )
    return campaigns.join(clusters, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce("component", "campaign_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def run_campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience overlap for each pair of campaigns that share users."""
    dataset = Dataset(spark, data_dir)
    return campaign_audience_overlap(dataset.campaigns, dataset.ads, dataset.ad_events)


def run_strong_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    min_shared: int = MIN_SHARED_USERS,
    min_percent: int = int(100 * MIN_JACCARD),
) -> DataFrame:
    """Find campaign pairs that share a minimum number and percentage of their users."""
    dataset = Dataset(spark, data_dir)
    thresholds = (min_shared, Fraction(min_percent, 100))
    return strong_audience_overlap(
        dataset.campaigns, dataset.ads, dataset.ad_events, *thresholds
    )


def run_audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns that compete for the same audience."""
    dataset = Dataset(spark, data_dir)
    return cluster_campaigns_by_audience(
        dataset.campaigns, dataset.ads, dataset.ad_events
    )
