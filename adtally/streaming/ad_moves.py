"""Incrementally update the daily summary as events arrive and ads are reassigned to campaigns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.metrics import COUNTERS, count_events, sum_counters
from adtally.functions.times import event_date
from adtally.maintenance.ad_edits import EDIT_ORDER
from adtally.operators.joins import filter_new_rows, union_all
from adtally.reports.summaries import get_daily_summary_table
from adtally.schemas import AD_UPDATES, EVENT_FEED
from adtally.session import execute_in_parallel
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import REMOVED, Store, Table
from adtally.streaming.job import StreamJob
from adtally.streaming.summaries import COUNTED_COLUMNS

# The total event count distinguishes a day with all-zero counters from one with no events left.
_MEASURES = ("events", *COUNTERS)


class AdReassignmentJob(StreamJob):
    """Attributes each ad's full history to the campaign in its latest update.

    The inbox contains both event feed files and ad update files. A single query reads both, so
    batches of one type cannot race with batches of the other. Reassigning an ad transfers its daily
    aggregates to the new campaign without rescanning events.
    """

    name = "ad_moves"
    schema = StructType([*EVENT_FEED, *[f for f in AD_UPDATES if f not in EVENT_FEED]])
    row_identity = ("event_id", "update_id")

    def __init__(self, data: Dataset, store: Store) -> None:
        super().__init__(data, store)
        ad_state_table = partial(self.state.table, partition=self.by_hash("ad_id"))
        self.placements = ad_state_table("placements", key=["ad_id"])
        self.ad_days = ad_state_table("ad_days", key=["ad_id", "event_date"])
        self.summary = get_daily_summary_table(
            store, partition=self.by_hash("campaign_id")
        )
        self.campaign_days = self.state.table(
            "campaign_days", key=self.summary.key, partition=self.summary.partition
        )

    def archive(self) -> DataFrame:
        return self.data.event_feed.unionByName(
            self.data.ad_updates, allowMissingColumns=True
        )

    def arrival_order(self) -> Column:
        return F.coalesce("received_at", "changed_at")

    def seed(self) -> None:
        null_order_cols = [
            F.lit(None).cast(AD_UPDATES[name].dataType).alias(name)
            for name in EDIT_ORDER
        ]
        ads = self.data.ads.select("ad_id", "campaign_id", *null_order_cols)
        self.placements.replace(ads.withColumn("moved_from", F.col("campaign_id")))
        ad_days = self.ad_days.replace(_aggregate_by_ad_and_day(self.data.ad_events))
        totals = self.campaign_days.replace(
            self._per_campaign(ad_days.join(ads, "ad_id"))
        )
        self.summary.replace(totals.drop("events"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*COUNTED_COLUMNS, "campaign_id", *EDIT_ORDER).dropna(
            subset="ad_id"
        )

    def store_batch(self, batch: DataFrame, tag: str) -> None:
        steps = [
            partial(step, batch, tag) for step in (self._count_events, self._place_ads)
        ]
        new_counts, assignments = execute_in_parallel(self.spark, *steps)
        reassigned = assignments.filter(
            ~F.col("campaign_id").eqNullSafe(F.col("moved_from"))
        )
        history = self.ad_days.read_matching(reassigned, on=["ad_id"]).join(
            reassigned, "ad_id"
        )

        def build_deltas(
            daily_counts: DataFrame, campaign_col: str, sign: int
        ) -> DataFrame:
            measures = [(F.col(name) * sign).alias(name) for name in _MEASURES]
            return daily_counts.select(
                F.col(campaign_col).alias("campaign_id"), "event_date", *measures
            )

        # Credit new events to the ad's previous campaign, then transfer them with its full history.
        deltas = [
            build_deltas(new_counts.join(assignments, "ad_id"), "moved_from", 1),
            build_deltas(history, "moved_from", -1),
            build_deltas(history, "campaign_id", 1),
        ]
        net_deltas = materialize(self._per_campaign(union_all(deltas)))
        totals = _increment_counters(self.campaign_days, net_deltas, tag)
        self.summary.upsert(
            totals.withColumn(REMOVED, F.col("events") == 0).drop("events"), tag
        )

    def result(self) -> DataFrame:
        return self.summary.read()

    def _count_events(self, batch: DataFrame, tag: str) -> DataFrame:
        """Add the batch's new events to the daily counts per ad, and return the increments."""
        events = self.first_arrivals(
            batch.select(*COUNTED_COLUMNS).dropna(subset="event_id"), tag
        )
        new_counts = materialize(
            _aggregate_by_ad_and_day(
                filter_new_rows(events, self.data.ad_events, "event_id")
            )
        )
        _increment_counters(self.ad_days, new_counts, tag)
        return new_counts

    def _place_ads(self, batch: DataFrame, tag: str) -> DataFrame:
        """Upsert and return the previous and current campaign of each known ad in the batch."""
        assignment = F.struct(*EDIT_ORDER, "campaign_id")
        update = F.when(F.col("update_id").isNotNull(), assignment)
        latest_updates = batch.groupBy("ad_id").agg(F.max(update).alias("edit"))
        assignments = (
            self.placements.read_matching(batch)
            .join(latest_updates, "ad_id")
            .select(
                "ad_id",
                F.greatest(assignment, "edit").alias("latest"),
                F.col("campaign_id").alias("moved_from"),
            )
        )
        return self.placements.upsert(
            assignments.select("ad_id", "latest.*", "moved_from"), tag
        )

    def _per_campaign(self, daily_counts: DataFrame) -> DataFrame:
        totals = daily_counts.groupBy("campaign_id", "event_date").agg(
            *sum_counters(_MEASURES)
        )
        return totals.join(self.data.campaigns, "campaign_id", "left_semi")


def _aggregate_by_ad_and_day(events: DataFrame) -> DataFrame:
    valid_df = events.dropna(subset=["ad_id", "timestamp"])
    return valid_df.groupBy("ad_id", event_date()).agg(
        F.count("*").alias("events"), *count_events()
    )


def _increment_counters(table: Table, deltas: DataFrame, tag: str) -> DataFrame:
    return table.upsert(table.combined_with(deltas, *sum_counters(_MEASURES)), tag)


def run_stream_ad_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Update the daily summary from incoming events and ad campaign reassignments."""
    return AdReassignmentJob(Dataset(spark, data_dir), Store(spark, output_dir)).run(
        inbox
    )
