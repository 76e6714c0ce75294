"""Targeting accuracy: how well the users an ad reaches match its targeting criteria."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import is_event_type, fill_null_counters
from adtally.functions.text import label, parse_label_list, labels, standard_gender
from adtally.operators.joins import skew_safe_join
from adtally.sources.dataset import Dataset

# Target values that match every user. A null target is also treated as a wildcard.
WILDCARD_TARGETS = ("", "all")


def with_targeting_matches(
    interactions: DataFrame,
    users: DataFrame,
    ads: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Inner join interactions to normalized user and ad attributes, and add targeting match flags.

    ``gender_match``, ``age_match`` and ``interest_match`` are true if the user matches that target
    or the ad does not specify one. A missing user attribute never matches a specific target.
    """
    profiles = users.select(
        "user_id",
        label(standard_gender(F.trim("user_gender"))).alias("user_gender"),
        *labels("age_group"),
        parse_label_list("interests").alias("interests"),
    )
    targets = ads.select(
        "ad_id",
        "campaign_id",
        *labels("ad_platform", "ad_type", "target_gender", "target_age_group"),
        parse_label_list("target_interests").alias("target_interests"),
    )

    def matches_target(user_col: str, target_col: str) -> Column:
        target = F.col(target_col)
        return (
            target.isNull()
            | target.isin(*WILDCARD_TARGETS)
            | target.eqNullSafe(F.col(user_col))
        )

    joined = interactions
    salt_source = F.struct(*interactions.columns)
    for join_key, dimension in (("user_id", profiles), ("ad_id", targets)):
        joined = skew_safe_join(
            joined,
            dimension,
            join_key,
            "inner",
            spread_by=salt_source,
            keys_like=keys_like,
        )
    shares_interest = F.arrays_overlap("interests", "target_interests")
    return joined.withColumns(
        {
            "gender_match": matches_target("user_gender", "target_gender"),
            "age_match": matches_target("age_group", "target_age_group"),
            "interest_match": shares_interest | (F.size("target_interests") == 0),
        }
    )


def targeting_accuracy(
    users: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Count each ad's impressions to known users, and those matching each target and all targets."""
    gender_match = F.col("gender_match")
    age_match = F.col("age_match")
    interest_match = F.col("interest_match")
    conditions = {
        "impressions": F.lit(True),
        "gender_matches": gender_match,
        "age_matches": age_match,
        "interest_matches": interest_match,
        "full_matches": gender_match & age_match & interest_match,
    }
    impression_counts = (
        events.filter(is_event_type("impression")).groupBy("ad_id", "user_id").count()
    )
    per_ad = (
        with_targeting_matches(impression_counts, users, ads, keys_like=events)
        .groupBy("ad_id")
        .agg(
            *[
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return ads.join(per_ad, "ad_id", "left").select(
        "ad_id", *fill_null_counters(list(conditions))
    )


def run_targeting_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each ad's impressions reached its target audience."""
    dataset = Dataset(spark, data_dir)
    return targeting_accuracy(dataset.users, dataset.ads, dataset.ad_events)
