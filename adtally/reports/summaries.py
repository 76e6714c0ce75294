"""Summary tables for dashboards: daily campaign counters and campaign risk flags."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.defaults import AS_OF
from adtally.functions.metrics import risk_flag
from adtally.functions.times import event_date, timestamp_lit
from adtally.reports.performance import (
    map_ads_to_campaigns,
    aggregate_counters,
    run_campaign_performance,
)
from adtally.sources.catalog import republish
from adtally.sources.dataset import Dataset
from adtally.sources.tables import Store, Table

DAILY_SUMMARY = "fact_daily_campaign_performance"
RISK_FLAGS = "campaign_risk_flags"

# CSV export format: all fields double-quoted, LF line endings, no header.
EXPORT_OPTIONS = {"quoteAll": "true", "lineSep": "\n", "header": "false"}


def compute_daily_campaign_performance(
    campaigns: DataFrame,
    ads: DataFrame,
    events: DataFrame,
    *,
    with_undated: bool = False,
) -> DataFrame:
    """Aggregate counters for each campaign and date with at least one event of any type.

    Events without a matching campaign are excluded. Events with a null timestamp are also
    excluded, unless ``with_undated`` is set, which groups them under a null date.
    """
    if not with_undated:
        events = events.filter(F.col("timestamp").isNotNull())
    dated_events = events.withColumn("event_date", event_date())
    return aggregate_counters(
        map_ads_to_campaigns(campaigns, ads),
        dated_events,
        ["campaign_id", "event_date"],
    )


def get_daily_summary_table(store: Store, partition: str | None = None) -> Table:
    """Return the daily summary table. Streaming jobs that upsert into it pass a ``partition``."""
    return store.table(
        DAILY_SUMMARY, key=["campaign_id", "event_date"], partition=partition
    )


def write_daily_summary(daily_df: DataFrame, store: Store) -> DataFrame:
    """Overwrite the daily summary and refresh its catalog view, if published.

    Rows are clustered by date to enable data skipping on date filters.
    """
    clustered_df = daily_df.hint("rebalance", "event_date").sortWithinPartitions(
        "event_date"
    )
    written_df = get_daily_summary_table(store).replace(clustered_df)
    republish(store, DAILY_SUMMARY)
    return written_df


def export_daily_csv(daily_df: DataFrame, store: Store) -> str:
    """Overwrite the CSV export of the daily summary and return its output directory."""
    export_table = store.table(
        "daily_campaign_export", file_format="csv", options=EXPORT_OPTIONS
    )
    export_table.replace(daily_df)
    return export_table.current_folders()[0]


def campaign_risk(performance_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each campaign's ``risk_level`` and ``reason``, with ``as_of`` as ``updated_at``."""
    flag = risk_flag(F.col("total_clicks"), F.col("total_impressions"))
    return performance_df.withColumn("flag", flag).select(
        "campaign_id", "flag.*", timestamp_lit(as_of).alias("updated_at")
    )


def refresh_campaign_risk(
    performance_df: DataFrame, as_of: datetime, store: Store
) -> DataFrame:
    """Overwrite the campaign risk flags table and refresh its catalog view, if published."""
    written_df = store.table(RISK_FLAGS).replace(campaign_risk(performance_df, as_of))
    republish(store, RISK_FLAGS)
    return written_df


def run_daily_campaign_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the daily summary: five counters per campaign and day."""
    dataset = Dataset(spark, data_dir)
    daily_df = compute_daily_campaign_performance(
        dataset.campaigns, dataset.ads, dataset.ad_events
    )
    return write_daily_summary(daily_df, Store(spark, output_dir))


def run_export_daily_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the daily summary as fully quoted CSV files, and return their lines."""
    dataset = Dataset(spark, data_dir)
    daily_df = compute_daily_campaign_performance(
        dataset.campaigns, dataset.ads, dataset.ad_events
    )
    return spark.read.text(export_daily_csv(daily_df, Store(spark, output_dir))).toDF(
        "line"
    )


def run_refresh_campaign_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the campaign risk flags table from each campaign's click-through rate."""
    performance_df = run_campaign_performance(spark, data_dir)
    return refresh_campaign_risk(performance_df, as_of, Store(spark, output_dir))
