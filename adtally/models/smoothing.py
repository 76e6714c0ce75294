"""Smoothed click-through rate (CTR) estimates for ads with few impressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adtally.defaults import TRAINING_CUTOFF
from adtally.functions.metrics import CTR_COUNTERS
from adtally.functions.text import labels
from adtally.functions.times import in_time_range
from adtally.models.rate_model import RateModel
from adtally.reports.performance import with_counters
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize

# Grouping levels for hierarchical smoothing, from the coarsest to the individual ad.
LEVELS = (("ad_platform",), ("ad_type",), ("campaign_id",), ("ad_id",))


def estimate_smoothed_ctr(ads: DataFrame, events: DataFrame) -> DataFrame:
    """Return every ad with its counters and an ``estimated_ctr`` between 0 and 1.

    An ad without events falls back to the rate of similar ads, while a high-volume ad stays close
    to its observed rate.
    """
    ad_attributes = ads.select(
        "ad_id", "campaign_id", *labels("ad_platform", "ad_type")
    )
    counts = materialize(with_counters(ad_attributes, events, "ad_id", CTR_COUNTERS))
    estimates = RateModel.fit(counts, LEVELS).predict(counts, "estimated_ctr")
    return estimates.select("ad_id", *CTR_COUNTERS, "estimated_ctr")


def run_smoothed_ad_ctr(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate each ad's underlying CTR from events before the cutoff."""
    dataset = Dataset(spark, data_dir)
    return estimate_smoothed_ctr(
        dataset.ads, dataset.ad_events.filter(in_time_range(before=cutoff))
    )
