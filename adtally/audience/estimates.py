"""Approximate aggregations using sketches.

Sketches have a bounded size and are merged across tasks, which avoids shuffling users or events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.audience.activity import filter_valid_user_events
from adtally.functions.metrics import is_event_type, fill_null_counters
from adtally.functions.text import labels
from adtally.functions.times import event_date, week_start
from adtally.operators.joins import aggregate_joined
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import create_small_dataframe
from adtally.sources.tables import Store

# HyperLogLog sketches have 2**13 registers: at most 8 KiB, with a standard error near 1.2%.
SKETCH_LG_K = 13

# Delay quantiles have a rank error of at most 1/2000 of the day's event count.
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_ACCURACY = 2000

# An ad or user is a heavy hitter if it accounts for at least 1 in this many events.
HEAVY_HITTER_ONE_IN = 200


def _build_audience_sketches(
    ads: DataFrame, events: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate ``impressions`` and an ``audience`` HLL sketch per group for the given ads."""
    # Hash the ids first because the sketch ignores empty strings.
    user_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return aggregate_joined(
        events.filter(is_event_type("impression")),
        ads,
        "ad_id",
        group_cols,
        [
            F.count("*").alias("impressions"),
            F.hll_sketch_agg(user_hash, SKETCH_LG_K).alias("audience"),
        ],
        [
            F.sum("impressions").alias("impressions"),
            F.hll_union_agg("audience").alias("audience"),
        ],
    )


def approx_campaign_reach(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Return exact impression counts and approximate distinct users reached per campaign."""
    sketches = _build_audience_sketches(
        ads.select("ad_id", "campaign_id"), events, "campaign_id"
    )
    metrics = sketches.withColumn("reach", F.hll_sketch_estimate("audience"))
    return campaigns.join(metrics, "campaign_id", "left").select(
        "campaign_id", *fill_null_counters(["impressions", "reach"])
    )


def daily_audience_sketches(ads: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate impressions and an ``audience`` sketch per platform and day, skipping null users."""
    platforms = ads.select("ad_id", *labels("ad_platform"))
    valid_events = filter_valid_user_events(events).withColumn(
        "event_date", event_date()
    )
    return _build_audience_sketches(
        platforms, valid_events, "ad_platform", "event_date"
    )


def reach_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly reach per platform by merging the daily sketches."""
    day = F.col("event_date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
    }
    periods = [
        F.struct(F.lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("ad_platform", "period", "period_start")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach"),
        )
    )


def feed_delay_quantiles(feed: DataFrame) -> DataFrame:
    """Return event counts, late event counts and delay quantiles in seconds per received date.

    An event is late if its event date is before its received date.
    """
    received_date = F.col("received_at").cast("date")
    delay = (
        (F.col("received_at") - F.col("timestamp")).cast("decimal(18,6)").cast("double")
    )
    quantiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        feed.filter(F.col("timestamp").isNotNull())
        .select("event_id", "timestamp", "received_at")
        .distinct()
        .groupBy(received_date.alias("received_date"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(event_date() < received_date).alias("late_events"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )


def find_heavy_hitters(
    events: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return the ads and users that account for at least ``1 / one_in`` of all events.

    The first pass builds a frequent-items summary of ``2 * one_in`` ids per column, which is
    guaranteed to include every heavy hitter. The second pass counts only those candidates.
    """
    ids = events.select(F.col("ad_id").alias("ad"), F.col("user_id").alias("user"))
    summary = ids.freqItems(ids.columns, 1 / (2 * one_in)).first()
    frequent_items = [
        (entity, str(value))
        for entity, values in zip(ids.columns, summary, strict=True)
        for value in values
        if value is not None
    ]
    candidates = create_small_dataframe(
        events.sparkSession, frequent_items, "entity STRING, entity_id STRING"
    )
    return (
        ids.withColumn("ad", F.col("ad").cast("string"))
        .unpivot([], ids.columns, "entity", "entity_id")
        .join(F.broadcast(candidates), ["entity", "entity_id"], "left_semi")
        .groupBy("entity", "entity_id")
        .agg(F.count("*").alias("events"))
        .withColumn("total_events", F.lit(events.count()).cast("long"))
        .filter(F.col("events") * one_in >= F.col("total_events"))
    )


def run_approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who saw each campaign."""
    dataset = Dataset(spark, data_dir)
    return approx_campaign_reach(dataset.campaigns, dataset.ads, dataset.ad_events)


def run_approx_reach_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily audience sketches per platform, and estimate weekly and monthly reach."""
    dataset = Dataset(spark, data_dir)
    sketches = daily_audience_sketches(dataset.ads, dataset.ad_events)
    return reach_rollup(
        Store(spark, output_dir).table("daily_audience_sketches").replace(sketches)
    )


def run_approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of event arrival delay."""
    return feed_delay_quantiles(Dataset(spark, data_dir).event_feed)


def run_approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ads and users that account for at least 0.5% of all events."""
    return find_heavy_hitters(Dataset(spark, data_dir).ad_events)
