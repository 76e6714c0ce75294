"""Invalid traffic detection: flag likely bots by how far they deviate from typical users."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import (
    CTR_COUNTERS,
    count_events,
    ctr_percent,
    is_event_type,
    coalesce_zero,
    percent,
    risk_flag,
    sum_counters,
)
from adtally.functions.times import MINUTE, time_bucket
from adtally.operators.joins import skew_safe_join
from adtally.reports.performance import map_ads_to_campaigns, aggregate_counters
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize

SUSPECT_SCORE_THRESHOLD = 3.5

# A signal's spread is estimated from its median and this quantile, and floored at MIN_SPREAD.
UPPER_QUANTILE = 0.95
MIN_SPREAD = 0.25

# Smooth each user's click rate with a prior, so that one chance click has little effect.
PRIOR_CLICKS, PRIOR_IMPRESSIONS = 1, 20


def build_user_traffic_features(
    users: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Build volume, peak rate and click features for all users with events, profiled or not."""
    user_events = events.filter(F.col("user_id").isNotNull())
    minute = time_bucket(F.col("timestamp"), MINUTE).alias("minute")

    def peak_per_minute(counter: str) -> Column:
        max_count = F.max(F.when(F.col("minute").isNotNull(), F.col(counter)))
        return coalesce_zero(max_count).alias(f"peak_{counter}_per_minute")

    activity = (
        user_events.groupBy("user_id", minute)
        .agg(F.count("*").alias("events"), *count_events(CTR_COUNTERS))
        .groupBy("user_id")
        .agg(
            *sum_counters(["events", *CTR_COUNTERS]),
            peak_per_minute("events"),
            peak_per_minute("clicks"),
        )
    )
    campaigns_clicked = (
        skew_safe_join(
            user_events.filter(is_event_type("click")),
            ads.select("ad_id", "campaign_id"),
            "ad_id",
        )
        .groupBy("user_id")
        .agg(F.count_distinct("campaign_id").alias("campaigns_clicked"))
    )
    return (
        activity.join(campaigns_clicked, "user_id", "left")
        .join(
            users.select("user_id", F.lit(True).alias("has_profile")), "user_id", "left"
        )
        .fillna({"campaigns_clicked": 0, "has_profile": False})
    )


def score_invalid_traffic(features: DataFrame) -> DataFrame:
    """Add an anomaly ``score``, its top contributor as ``main_signal``, and an ``is_suspect`` flag.

    Each signal is converted to a robust z-score above the median user, so bots do not distort the
    baseline they are compared with. The score is the mean of these z-scores: a legitimate heavy
    user is an outlier on one signal, a bot on several.
    """
    clicks = F.col("clicks")
    signals = {
        "volume": F.log1p("events"),
        "event_pace": F.log1p("peak_events_per_minute"),
        "click_pace": F.log1p("peak_clicks_per_minute"),
        "click_rate": F.log(
            (clicks + PRIOR_CLICKS) / (F.col("impressions") + PRIOR_IMPRESSIONS)
        ),
        "repeat_clicks": F.log((clicks + 1) / (F.col("campaigns_clicked") + 1)),
    }
    signals_df = features.withColumns(signals)
    quantiles = signals_df.approxQuantile(list(signals), [0.5, UPPER_QUANTILE], 1e-4)
    z_scores = {}
    for (name, signal), signal_quantiles in zip(
        signals.items(), quantiles, strict=True
    ):
        median, upper = signal_quantiles or (0.0, 0.0)
        spread = max(
            (upper - median) / NormalDist().inv_cdf(UPPER_QUANTILE), MIN_SPREAD
        )
        z_scores[name] = F.greatest((signal - median) / spread, F.lit(0.0))

    score = sum(z_scores.values()) / len(z_scores)
    named_z_scores = [
        F.struct(z_score, F.lit(name).alias("name"))
        for name, z_score in z_scores.items()
    ]
    return features.withColumns(
        {
            "score": score,
            "main_signal": F.when(score > 0, F.greatest(*named_z_scores)["name"]),
            "is_suspect": score >= SUSPECT_SCORE_THRESHOLD,
        }
    )


def filter_invalid_traffic(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Remove the events of suspect users. The result can be passed to any report."""
    return skew_safe_join(events, scores.filter("is_suspect"), "user_id", "left_anti")


def compute_invalid_traffic_impact(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return CTR and risk level with and without suspect traffic for each affected campaign."""
    ad_campaigns = map_ads_to_campaigns(campaigns, ads)
    suspect_events = skew_safe_join(
        events, scores.filter("is_suspect"), "user_id", "left_semi"
    )
    suspect_counts = aggregate_counters(
        ad_campaigns, suspect_events, ["campaign_id"], CTR_COUNTERS
    )
    suspect_counts = suspect_counts.withColumnsRenamed(
        {name: f"suspect_{name}" for name in CTR_COUNTERS}
    )
    valid_impressions, valid_clicks = (
        F.col(name) - F.col(f"suspect_{name}") for name in CTR_COUNTERS
    )
    return (
        aggregate_counters(ad_campaigns, events, ["campaign_id"], CTR_COUNTERS)
        .join(suspect_counts, "campaign_id")
        .select(
            "*",
            ctr_percent(),
            percent(valid_clicks, valid_impressions).alias("valid_ctr_percent"),
            risk_flag(F.col("clicks"), F.col("impressions"))["risk_level"].alias(
                "risk_level"
            ),
            risk_flag(valid_clicks, valid_impressions)["risk_level"].alias(
                "valid_risk_level"
            ),
        )
    )


def run_invalid_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by how anomalous their event volume, peak rate and click behaviour are."""
    dataset = Dataset(spark, data_dir)
    return score_invalid_traffic(
        materialize(
            build_user_traffic_features(dataset.users, dataset.ads, dataset.ad_events)
        )
    )


def run_campaign_valid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how suspected bot traffic affects campaign click-through rates and risk levels."""
    dataset = Dataset(spark, data_dir)
    scores = run_invalid_traffic_scores(spark, data_dir)
    return compute_invalid_traffic_impact(
        dataset.campaigns, dataset.ads, dataset.ad_events, scores
    )
