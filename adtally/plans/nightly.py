"""Nightly full refresh of the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.joins import filter_new_rows
from adtally.reports.summaries import (
    compute_daily_campaign_performance,
    write_daily_summary,
)
from adtally.sources.dataset import Dataset
from adtally.sources.tables import Store


def merge_events_with_feed(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Union stored and feed events, deduplicating by event id; stored rows take precedence."""
    new_events = filter_new_rows(feed.select(*events.columns), events, "event_id")
    return events.unionByName(new_events)


def run_refresh_daily_campaign_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily summary, picking up late-arriving events and dropping stale rows.

    Combines stored events with new events from the feed and excludes campaigns that have a delete
    request. The feed and delete requests are both optional. Readers see the previous summary until
    the new one is fully written.
    """
    dataset = Dataset(spark, data_dir)
    campaigns = dataset.campaigns
    if dataset.has("delete_requests"):
        ids_to_delete = dataset.delete_requests.select("campaign_id").distinct()
        campaigns = campaigns.join(ids_to_delete, "campaign_id", "left_anti")
    events = dataset.ad_events.select("event_id", "ad_id", "timestamp", "event_type")
    if dataset.has("event_feed"):
        events = merge_events_with_feed(events, dataset.event_feed)
    daily_summary = compute_daily_campaign_performance(campaigns, dataset.ads, events)
    return write_daily_summary(daily_summary, Store(spark, output_dir))
