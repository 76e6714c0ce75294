"""Streaming jobs whose summaries match a full recomputation despite late or duplicate events.

A watermark would drop late events, so these jobs use none. They initialize from the stored
events, which take precedence over the feed, and upsert only the rows that each batch affects.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.defaults import AS_OF, CHURN_DAYS, FEED_AS_OF
from adtally.functions.logic import first_match
from adtally.functions.metrics import (
    CTR_COUNTERS,
    risk_flag,
    sum_counters,
    fill_null_counters,
)
from adtally.operators.joins import find_existing_keys, filter_new_rows
from adtally.reports.churn import has_lapsed, get_last_event_times, with_last_event_time
from adtally.reports.performance import map_ads_to_campaigns, aggregate_counters
from adtally.reports.summaries import (
    compute_daily_campaign_performance,
    get_daily_summary_table,
)
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store, Table
from adtally.streaming.job import StreamJob

COUNTED_COLUMNS = ("event_id", "ad_id", "timestamp", "event_type")


class DeduplicatingJob(StreamJob):
    """Base class for additive aggregations, which must deduplicate events to avoid double counting."""

    @abstractmethod
    def count(self, events: DataFrame, tag: str) -> None:
        """Aggregate events that appear in neither the stored table nor an earlier batch."""

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(*COUNTED_COLUMNS)

    def store_batch(self, batch: DataFrame, tag: str) -> None:
        deduplicated = self.first_arrivals(batch, tag)
        self.count(filter_new_rows(deduplicated, self.data.ad_events, "event_id"), tag)


class DailyRefresh(DeduplicatingJob):
    """Maintains the daily campaign summary, accessing only the date partitions a batch affects."""

    name = "daily_refresh"

    @property
    def summary(self) -> Table:
        return get_daily_summary_table(self.store, partition="event_date")

    def seed(self) -> None:
        self.summary.replace(self._summarize(self.data.ad_events))

    def count(self, events: DataFrame, tag: str) -> None:
        increments = materialize(self._summarize(events))
        self.summary.upsert(
            self.summary.combined_with(increments, *sum_counters()), tag
        )

    def result(self) -> DataFrame:
        return self.summary.read()

    def _summarize(self, events: DataFrame) -> DataFrame:
        return compute_daily_campaign_performance(
            self.data.campaigns, self.data.ads, events
        )


class CampaignRisk(DeduplicatingJob):
    """Maintains each campaign's impressions, clicks and risk flag."""

    name = "campaign_risk"

    @property
    def flags(self) -> Table:
        partition = self.by_hash("campaign_id")
        return self.store.table(
            "live_campaign_risk", key=["campaign_id"], partition=partition
        )

    def seed(self) -> None:
        totals = self.data.campaigns.join(
            self._totals(self.data.ad_events), "campaign_id", "left"
        )
        self.flags.replace(
            _add_risk_flags(
                totals.select("campaign_id", *fill_null_counters(CTR_COUNTERS))
            )
        )

    def count(self, events: DataFrame, tag: str) -> None:
        increments = materialize(self._totals(events))
        totals = self.flags.combined_with(increments, *sum_counters(CTR_COUNTERS))
        self.flags.upsert(_add_risk_flags(totals), tag)

    def result(self) -> DataFrame:
        return self.flags.read()

    def _totals(self, events: DataFrame) -> DataFrame:
        ad_campaigns = map_ads_to_campaigns(self.data.campaigns, self.data.ads)
        return aggregate_counters(ad_campaigns, events, ["campaign_id"], CTR_COUNTERS)


def _add_risk_flags(totals: DataFrame) -> DataFrame:
    flag = risk_flag(F.col("clicks"), F.col("impressions"))
    return totals.withColumn("flag", flag).select(*totals.columns, "flag.*")


class UserActivity(StreamJob):
    """Maintains each user's last event time, along with its value before the feed started.

    Duplicate events cannot change a maximum, so this job needs no deduplication state.
    """

    name = "user_activity"

    @property
    def activity(self) -> Table:
        return self.store.table(
            "user_activity", key=["user_id"], partition=self.by_hash("user_id")
        )

    def seed(self) -> None:
        baseline = with_last_event_time(
            self.data.users.select("user_id"), self.data.ad_events
        )
        self.activity.replace(
            baseline.withColumn("last_stored_time", F.col("last_event_time"))
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select("event_id", "user_id", "timestamp").dropna()

    def store_batch(self, batch: DataFrame, tag: str) -> None:
        latest = get_last_event_times(
            filter_new_rows(batch, self.data.ad_events, "event_id")
        )
        latest = materialize(
            latest.join(
                find_existing_keys(batch, self.data.users, "user_id"), "user_id"
            )
        )
        aggregations = [
            F.max(name).alias(name) for name in ("last_event_time", "last_stored_time")
        ]
        self.activity.upsert(self.activity.combined_with(latest, *aggregations), tag)

    def result(self) -> DataFrame:
        return self.activity.read()


def classify_user_activity(
    activity: DataFrame, as_of: datetime, stored_as_of: datetime, days: int = CHURN_DAYS
) -> DataFrame:
    """Assign each user the first matching ``status``: churned, new, returned after churn, or active."""
    last_seen = F.col("last_event_time")
    last_stored = F.col("last_stored_time")
    status_conditions = {
        "churned": last_seen.isNull() | has_lapsed(last_seen, as_of, days),
        "new": last_stored.isNull(),
        "returned": has_lapsed(last_stored, stored_as_of, days),
        "active": F.lit(True),
    }
    return activity.select(
        "user_id", last_seen, first_match(status_conditions).alias("status")
    )


def run_incremental_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Update the daily summary with the events that arrived since the last run."""
    return DailyRefresh(Dataset(spark, data_dir), Store(spark, output_dir)).run(inbox)


def run_stream_campaign_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Update campaign risk flags with the events that arrived since the last run."""
    return CampaignRisk(Dataset(spark, data_dir), Store(spark, output_dir)).run(inbox)


def run_stream_user_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    as_of: datetime = FEED_AS_OF,
    stored_as_of: datetime = AS_OF,
) -> DataFrame:
    """Update each user's last event time and classify their churn status."""
    activity = UserActivity(Dataset(spark, data_dir), Store(spark, output_dir)).run(
        inbox
    )
    return classify_user_activity(activity, as_of, stored_as_of)
