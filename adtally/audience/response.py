"""Click labels for impressions, and ad fatigue under repeated exposure."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.audience.activity import filter_valid_user_events
from adtally.functions.metrics import is_event_type, percent
from adtally.functions.text import labels
from adtally.functions.times import time_bucket
from adtally.operators.joins import skew_safe_join
from adtally.operators.timeline import RowNumber, Timeline
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize

# Maximum delay between an impression and a matching click by the same user on the same ad.
CLICK_WINDOW = timedelta(minutes=30)


def label_impressions(events: DataFrame) -> DataFrame:
    """Label valid impressions as ``clicked`` if the user clicked the ad within ``CLICK_WINDOW``.

    Events are grouped into time buckets of length ``CLICK_WINDOW``. Only the last click in the
    impression's bucket and the first click in the next need checking, so each impression joins to
    at most one row, regardless of how often the user clicks.
    """
    timestamp = F.col("timestamp")
    join_keys = ["user_id", "ad_id", "slot"]
    events = filter_valid_user_events(events).withColumn(
        "slot", time_bucket(timestamp, CLICK_WINDOW)
    )
    clicks = (
        events.filter(is_event_type("click"))
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .withColumn("slot", F.col("slot") - F.col("ahead"))
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(F.col("ahead") == 0, timestamp)).alias("last_here"),
            F.min(F.when(F.col("ahead") == 1, timestamp)).alias("first_after"),
        )
    )
    clicked = (F.col("last_here") >= timestamp) | (
        F.col("first_after") <= timestamp + CLICK_WINDOW
    )
    return skew_safe_join(
        events.filter(is_event_type("impression")), materialize(clicks), join_keys
    ).select(
        "event_id",
        "user_id",
        "ad_id",
        timestamp,
        F.coalesce(clicked, F.lit(False)).alias("clicked"),
    )


def ad_fatigue(ads: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the percentage of impressions clicked by ad type and the user's exposure count.

    Exposure counts are bucketed by powers of two (1, 2-3, 4-7, ...), so that rare high counts have
    enough impressions to compare.
    """
    timeline = Timeline.of(
        label_impressions(events),
        ["user_id", "ad_id"],
        ["timestamp", "event_id"],
        keys_like=filter_valid_user_events(events),
    )
    bit_length = F.length(F.bin("exposure"))
    return (
        timeline.measure(exposure=RowNumber())
        .rows.groupBy(
            "ad_id", F.pow(2, bit_length - 1).cast("long").alias("from_exposure")
        )
        .agg(F.count("*").alias("impressions"), F.count_if("clicked").alias("clicked"))
        .join(ads, "ad_id")
        .groupBy(*labels("ad_type"), "from_exposure")
        .agg(
            F.sum("impressions").alias("impressions"), F.sum("clicked").alias("clicked")
        )
        .withColumn("clicked_percent", percent(F.col("clicked"), F.col("impressions")))
    )


def run_ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how click rate declines with repeated exposure, to inform frequency caps."""
    dataset = Dataset(spark, data_dir)
    return ad_fatigue(dataset.ads, dataset.ad_events)
