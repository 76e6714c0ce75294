"""Churn reports on never-active and lapsed users. An event of any type counts as activity."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.defaults import AS_OF, CHURN_DAYS
from adtally.functions.metrics import percent
from adtally.functions.text import labels
from adtally.functions.times import timestamp_lit
from adtally.quality.cleaning import clean_users
from adtally.sources.dataset import Dataset


def get_last_event_times(events: DataFrame) -> DataFrame:
    """Return ``user_id, last_event_time`` for each user with at least one event."""
    return events.groupBy("user_id").agg(F.max("timestamp").alias("last_event_time"))


def with_last_event_time(users: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``last_event_time`` to each user, null if they have no timestamped events."""
    return users.join(get_last_event_times(events), "user_id", "left")


def has_lapsed(last_event_time: Column, as_of: datetime, days: int) -> Column:
    """Return whether the last event occurred more than ``days`` days before ``as_of``."""
    return last_event_time < timestamp_lit(as_of - timedelta(days=days))


def churned_users(
    user_activity: DataFrame, as_of: datetime, days: int = CHURN_DAYS
) -> DataFrame:
    """Return never-active users, then lapsed users in ascending ``last_event_time`` order."""
    last_seen = F.col("last_event_time")
    return (
        user_activity.filter(last_seen.isNull() | has_lapsed(last_seen, as_of, days))
        .select("user_id", "user_gender", "age_group", "country", last_seen)
        .orderBy(last_seen.asc_nulls_first(), "user_id")
    )


def compute_churn_by_segment(
    user_activity: DataFrame, as_of: datetime, days: int = CHURN_DAYS
) -> DataFrame:
    """Compute the churn rate per country and age group from each user's ``last_event_time``."""
    last_seen = F.col("last_event_time")
    churned_count = F.col("never_active") + F.col("lapsed")
    return (
        user_activity.groupBy(*labels("country", "age_group"))
        .agg(
            F.count("*").alias("users_count"),
            F.count_if(last_seen.isNull()).alias("never_active"),
            F.count_if(has_lapsed(last_seen, as_of, days)).alias("lapsed"),
        )
        .withColumn("churn_percent", percent(churned_count, F.col("users_count")))
    )


def run_churned_users(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """List users who were never active or have no recent events."""
    data = Dataset(spark, data_dir)
    return churned_users(
        with_last_event_time(clean_users(data.users), data.ad_events), as_of, days
    )


def run_churn_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Compare the shares of never-active and lapsed users by country and age group."""
    data = Dataset(spark, data_dir)
    return compute_churn_by_segment(
        with_last_event_time(data.users, data.ad_events), as_of, days
    )
