"""Last-click and Markov chain attribution of conversions to ads and platforms."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.audience.activity import filter_valid_user_events
from adtally.functions.metrics import is_event_type
from adtally.functions.text import labels
from adtally.functions.times import seconds_between
from adtally.operators.joins import skew_safe_join
from adtally.operators.matrix import compute_expected_visits
from adtally.operators.timeline import Previous, Timeline, as_of_join
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize

LOOKBACK_WINDOW = timedelta(days=7)


def last_click_attribution(
    ads: DataFrame, events: DataFrame, lookback: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Match each conversion to the user's last click on a known ad within ``lookback``, if any."""
    event_cols = ("event_id", "user_id", "timestamp")
    actions = events.filter(is_event_type("click", "conversion"))
    actions = materialize(
        actions.select(*event_cols, "ad_id", is_event_type("click").alias("is_click"))
    )
    clicks = skew_safe_join(
        actions.filter("is_click"), ads.select("ad_id", "campaign_id"), "ad_id", "inner"
    )
    conversions = actions.filter(~F.col("is_click")).select(*event_cols)
    return as_of_join(
        conversions, clicks, ["user_id"], tolerance=lookback, keys_like=actions
    ).select(
        F.col("event_id").alias("conversion_id"),
        F.col("match.event_id").alias("click_id"),
        "match.ad_id",
        "match.campaign_id",
        seconds_between(F.col("match.timestamp"), F.col("timestamp")).alias(
            "lag_seconds"
        ),
    )


def count_journey_transitions(ads: DataFrame, events: DataFrame) -> DataFrame:
    """Count transitions (``steps``) from ``came_from`` to ``ad_platform`` by journey outcome.

    A journey is a user's impressions and clicks up to their first conversion, if any. ``won`` marks
    converting journeys, and ``came_from`` is null for the first touchpoint.
    """
    events = filter_valid_user_events(events)
    platforms = ads.select("ad_id", *labels("ad_platform")).dropna()
    conversions = events.filter(is_event_type("conversion")).groupBy("user_id")
    conversions = materialize(conversions.agg(F.min("timestamp").alias("won_at")))
    touchpoints = skew_safe_join(
        events.filter(is_event_type("impression", "click")), platforms, "ad_id", "inner"
    )
    touchpoints = (
        skew_safe_join(touchpoints, conversions, "user_id", keys_like=events)
        .withColumn("won", F.col("won_at").isNotNull())
        .filter(~F.col("won") | (F.col("timestamp") <= F.col("won_at")))
        .select("user_id", "timestamp", "event_id", "ad_platform", "won")
    )
    timeline = Timeline.of(
        touchpoints, ["user_id"], ["timestamp", "event_id"], keys_like=events
    )
    transitions = timeline.measure(came_from=Previous(F.col("ad_platform"))).rows
    return transitions.groupBy("came_from", "ad_platform", "won").agg(
        F.count("*").alias("steps")
    )


def markov_attribution(transitions: DataFrame) -> DataFrame:
    """Attribute converting journeys to platforms by removal effect (Anderl et al., 2016).

    The output of :func:`count_journey_transitions` defines a Markov chain. A platform's removal
    effect is the fraction of conversion probability lost if entering it ends the journey, based on
    the probability of reaching it and then converting. All removal effects can be derived from the
    chain's expected visits, so the chain is solved only once.
    """
    transitions = materialize(transitions)
    converting_steps = F.when(F.col("won"), F.col("steps")).otherwise(0)
    inbound = transitions.select(
        F.col("ad_platform").alias("state"), "steps", converting_steps.alias("wins")
    )
    outbound = transitions.dropna(subset="came_from").select(
        "came_from", F.lit(0), -converting_steps
    )
    # A platform's conversions are its inbound minus outbound transitions in converting journeys.
    states = materialize(
        inbound.union(outbound)
        .groupBy("state")
        .agg(F.sum("steps").alias("touches"), F.sum("wins").alias("wins"))
    )
    transition_probs = (
        transitions.groupBy(
            F.col("came_from").alias("source"), F.col("ad_platform").alias("target")
        )
        .agg(F.sum("steps").alias("steps"))
        .join(states.withColumnRenamed("state", "source"), "source")
        .select("source", "target", (F.col("steps") / F.col("touches")).alias("chance"))
    )
    visits = F.col("visits")
    touches = F.col("touches")
    conversion_prob = F.sum(visits * F.col("wins") / touches)
    journeys_reaching = F.max(
        F.when(F.col("source") == F.col("target"), touches / visits)
    )
    platform_conversions = materialize(
        compute_expected_visits(transition_probs, states)
        .join(states.withColumnRenamed("state", "target"), "target")
        .groupBy(F.col("source").alias("ad_platform"))
        .agg(F.greatest(journeys_reaching * conversion_prob, F.lit(0.0)).alias("wins"))
    )
    total_conversions, total_weight = (
        df.agg(F.sum("wins")).first()[0] or None
        for df in (states, platform_conversions)
    )
    removal_effect = F.when(F.col("wins") > total_conversions, 1.0).otherwise(
        F.col("wins") / total_conversions
    )
    credit = F.col("wins") * total_conversions / total_weight
    return platform_conversions.select(
        "ad_platform",
        removal_effect.alias("removal_effect"),
        credit.alias("attributed_conversions"),
    )


def run_last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the user's last click within a seven-day lookback window."""
    dataset = Dataset(spark, data_dir)
    return last_click_attribution(dataset.ads, dataset.ad_events)


def run_markov_platform_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to platforms using Markov chain removal effects."""
    dataset = Dataset(spark, data_dir)
    return markov_attribution(count_journey_transitions(dataset.ads, dataset.ad_events))
