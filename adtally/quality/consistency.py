"""Consistency checks for data issues that schema constraints do not catch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.logic import any_of
from adtally.functions.metrics import COUNTERS, count_events, sum_counters
from adtally.functions.text import label
from adtally.functions.times import daypart_name, weekday_name
from adtally.operators.joins import skew_safe_join, union_all
from adtally.schemas import PRIMARY_KEYS
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize, create_small_dataframe

# Matches age groups such as 20-29 or 65+.
AGE_GROUP_PATTERN = r"\A([0-9]{1,3})(?:-([0-9]{1,3})|\+)\z"

# Reconciliation outcomes: why an event is excluded from the daily summary, or that it is included.
OUTCOMES = ("no_ad", "no_campaign", "undated", "in_summary")


def derived_field_mismatches(
    users: DataFrame, campaigns: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per derived value that is inconsistent with its source columns.

    Covers day of week, time of day, campaign duration and age group. Comparisons with a null input
    are skipped.
    """
    event_time = F.col("timestamp")
    age = F.col("user_age")
    min_age, max_age = (
        F.regexp_extract(F.trim("age_group"), AGE_GROUP_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    is_age_in_range = F.coalesce(
        age.between(min_age, F.coalesce(max_age, age)), F.lit(False)
    )
    event_mismatches = {
        "day_of_week": label("day_of_week") != F.lower(weekday_name(event_time)),
        "time_of_day": label("time_of_day") != F.lower(daypart_name(event_time)),
    }
    duration_mismatch = F.col("duration_days") != F.datediff("end_date", "start_date")
    age_mismatch = age.isNotNull() & F.col("age_group").isNotNull() & ~is_age_in_range
    return union_all(
        [
            _explode_mismatches("ad_events", events, event_mismatches),
            _explode_mismatches(
                "campaigns", campaigns, {"duration_days": duration_mismatch}
            ),
            _explode_mismatches("users", users, {"age_group": age_mismatch}),
        ]
    )


def _explode_mismatches(
    table: str, df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    mismatched_columns = F.array(
        *[F.when(condition, column) for column, condition in conditions.items()]
    )
    return (
        df.filter(any_of(conditions.values()))
        .select(
            F.lit(table).alias("table_name"),
            F.col(PRIMARY_KEYS[table]).cast("string").alias("row_id"),
            F.explode(mismatched_columns).alias("column_name"),
        )
        .filter(F.col("column_name").isNotNull())
    )


def double_fired_events(events: DataFrame) -> DataFrame:
    """Return events that duplicate the ad, user, timestamp and type of an event with a lower id.

    Duplicate groups are found by aggregation, so even a heavily skewed key is spread across tasks.
    Most groups are pairs, fully described by their min and max id; only larger groups are joined
    back to the events.
    """
    dedup_keys = ["ad_id", "user_id", "timestamp", "event_type"]
    complete_events = events.withColumn("event_type", label("event_type")).dropna(
        subset=dedup_keys
    )
    duplicate_groups = materialize(
        complete_events.groupBy(*dedup_keys)
        .agg(
            F.max("event_id").alias("event_id"),
            F.min("event_id").alias("original_event_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    pairs = duplicate_groups.filter(F.col("copies") == 2).drop(*dedup_keys)
    large_groups = materialize(
        duplicate_groups.filter(F.col("copies") > 2).drop("event_id")
    )
    large_group_events = skew_safe_join(
        complete_events, large_groups, dedup_keys, "inner"
    ).select(*pairs.columns)
    return pairs.union(
        large_group_events.filter(F.col("event_id") != F.col("original_event_id"))
    )


def reconcile_summaries(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the event count and counters for each of the four :data:`OUTCOMES`.

    Overall totals include all four. Ad totals exclude ``no_ad``, campaign totals also exclude
    ``no_campaign``, and the daily summary also excludes ``undated``.
    """
    event_counts = events.groupBy(
        "ad_id", F.col("timestamp").isNull().alias("is_undated")
    ).agg(F.count("*").alias("events"), *count_events())
    campaign_lookup = campaigns.select("campaign_id", F.lit(True).alias("has_campaign"))
    ad_lookup = ads.select("ad_id", "campaign_id", F.lit(True).alias("has_ad"))
    ad_lookup = skew_safe_join(
        ad_lookup, campaign_lookup, "campaign_id", spread_by="ad_id"
    )
    outcome = (
        F.when(F.col("has_ad").isNull(), "no_ad")
        .when(F.col("has_campaign").isNull(), "no_campaign")
        .when(F.col("is_undated"), "undated")
        .otherwise("in_summary")
    )
    all_outcomes = create_small_dataframe(
        events.sparkSession, zip(OUTCOMES), "outcome STRING"
    )
    return (
        event_counts.join(ad_lookup, "ad_id", "left")
        .select(outcome.alias("outcome"), "events", *COUNTERS)
        .unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(*sum_counters(["events", *COUNTERS]))
    )


def run_derived_field_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekdays, times of day, durations and age groups that mismatch their source columns."""
    dataset = Dataset(spark, data_dir)
    return derived_field_mismatches(dataset.users, dataset.campaigns, dataset.ad_events)


def run_double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events that were logged under a new id."""
    return double_fired_events(Dataset(spark, data_dir).ad_events)


def run_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the differences between overall, ad, campaign and daily totals."""
    dataset = Dataset(spark, data_dir)
    return reconcile_summaries(dataset.campaigns, dataset.ads, dataset.ad_events)
