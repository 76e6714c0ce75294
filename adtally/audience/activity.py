"""User activity over time: sessions, retention, active users and click bursts.

A high-volume user's events are pre-aggregated to one row per week, day, half hour or timestamp
before window functions run. This bounds window partition size by the time range, even for bots.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.metrics import CTR_COUNTERS, count_events, is_event_type
from adtally.functions.times import (
    MICROSECOND,
    epoch_micros,
    event_date,
    time_bucket,
    week_start,
)
from adtally.operators.joins import skew_safe_join
from adtally.operators.skew import HotKeys, is_broadcastable
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
ACTIVE_PERIODS = (1, 7, 30)
BURST_WINDOW = timedelta(seconds=60)
MIN_BURST_CLICKS = 5


def filter_valid_user_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null ``user_id`` and ``timestamp``."""
    return events.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session, splitting on inactivity longer than ``gap`` (whole minutes).

    Non-skewed users need a single shuffle. Events for hot keys are grouped into time buckets of
    length ``gap``. A session boundary cannot fall between events in one bucket, so each bucket's
    min and max timestamps determine the session starts, and the events stay distributed.
    """
    timestamp = F.col("timestamp")
    events = filter_valid_user_events(events).withColumns(
        {"first": timestamp, "last": timestamp}
    )
    if is_broadcastable(events) or not (hot_keys := HotKeys.of(events, ["user_id"])):
        return _aggregate_sessions(_with_session_start(events, gap))

    regular_events, hot_events = hot_keys.split(events)
    hot_events = hot_events.withColumn("slot", time_bucket(timestamp, gap))
    buckets = hot_events.groupBy("user_id", "slot").agg(
        F.min(timestamp).alias("first"), F.max(timestamp).alias("last")
    )
    buckets = materialize(_with_session_start(buckets, gap).drop("first", "last"))
    return _aggregate_sessions(_with_session_start(regular_events, gap)).union(
        _aggregate_sessions(
            skew_safe_join(hot_events, buckets, ["user_id", "slot"], "inner")
        )
    )


def _with_session_start(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``session_start`` to rows representing time intervals from ``first`` to ``last``."""
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_same_session = F.col("first") <= F.lag("last").over(user_window) + F.lit(gap)
    new_session_start = F.when(is_same_session, None).otherwise(F.col("first"))
    return intervals.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(user_window)
    )


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("events"),
        F.count_distinct("ad_id").alias("ads_seen"),
        *count_events(CTR_COUNTERS),
    )


def cohort_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute weekly retention of known users, cohorted by their first active week."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        filter_valid_user_events(events)
        .select("user_id", week_start(event_date()).alias("week"))
        .distinct()
        .join(users.select("user_id"), "user_id")
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
            cohort_size.alias("cohort_size"),
            "active_users",
            (F.col("active_users") / cohort_size).alias("retention"),
        )
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Count new users and exact rolling 1-, 7- and 30-day active users per date with activity.

    Each user is counted once, via their most recent active day, which stays valid until their next
    one. Active days are aggregated by date and validity length, so only the aggregated counts are
    exploded across the following dates.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_until_next = F.datediff(F.lead("event_date").over(user_window), "event_date")
    daily_counts = (
        filter_valid_user_events(events)
        .select("user_id", event_date())
        .distinct()
        .select(
            "event_date",
            F.least(days_until_next, F.lit(max(ACTIVE_PERIODS))).alias("stands_for"),
            F.lag("event_date").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("event_date", "stands_for")
        .agg(F.count("*").alias("users"), F.count_if("is_new").alias("new_users"))
    )
    age_days = F.col("age")
    return (
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
        )
        .groupBy(F.date_add("event_date", age_days).alias("event_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("new_users"))).alias("new_users"),
            *[
                F.sum(F.when(age_days < days, F.col("users"))).alias(f"active_{days}d")
                for days in ACTIVE_PERIODS
            ],
        )
        .filter(F.col("active_1d").isNotNull())
    )


def find_click_burst_users(
    events: DataFrame,
    span: timedelta = BURST_WINDOW,
    min_clicks: int = MIN_BURST_CLICKS,
) -> DataFrame:
    """Return users with at least ``min_clicks`` clicks within ``span``, with burst click counts.

    The window is partitioned by user and time bucket (one hour by default). Clicks just before a
    bucket are replicated into it so that bursts crossing the boundary are detected.
    """
    timestamp = F.col("timestamp")
    bucket_size = max(timedelta(hours=1), 2 * span)
    bucket = time_bucket(timestamp, bucket_size)
    trailing_window = (
        Window.partitionBy("user_id", "period")
        .orderBy(epoch_micros(timestamp))
        .rangeBetween(-(span // MICROSECOND), 0)
    )
    in_burst = F.col("burst") >= min_clicks
    return (
        filter_valid_user_events(events.filter(is_event_type("click")))
        .groupBy("user_id", timestamp)
        .agg(F.count("*").alias("clicks"))
        .withColumn(
            "period",
            F.explode(F.sequence(bucket, time_bucket(timestamp + span, bucket_size))),
        )
        .withColumn("burst", F.sum("clicks").over(trailing_window))
        .filter(F.col("period") == bucket)
        .groupBy("user_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum(F.when(in_burst, F.col("clicks"))).alias("burst_clicks"),
            F.max("burst").alias("max_burst"),
            F.min(F.when(in_burst, timestamp)).alias("first_burst_at"),
        )
        .filter(F.col("max_burst") >= min_clicks)
    )


def run_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return user_sessions(Dataset(spark, data_dir).ad_events)


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for users cohorted by their first active week."""
    dataset = Dataset(spark, data_dir)
    return cohort_retention(dataset.users, dataset.ad_events)


def run_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, daily, weekly and monthly active users for every day."""
    return rolling_active_users(Dataset(spark, data_dir).ad_events)


def run_click_burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with click bursts that are likely to inflate click-through rates."""
    return find_click_burst_users(Dataset(spark, data_dir).ad_events)
