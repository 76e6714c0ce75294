"""Streaming monitors over the events that the collector received on time.

The monitors use no watermark, because it would drop events from late-arriving files. They keep
their state in date-partitioned tables and read only the partitions a batch needs. Results are
written immediately and updated by later batches, regardless of arrival order.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.audience.reach import get_user_campaign_events
from adtally.audience.response import CLICK_WINDOW
from adtally.functions.logic import first_match
from adtally.functions.metrics import (
    CTR_COUNTERS,
    count_events,
    ctr_percent,
    is_event_type,
    sum_counters,
)
from adtally.functions.text import labels
from adtally.functions.times import event_date, seconds_between, time_bucket
from adtally.operators.timeline import as_of_join
from adtally.schemas import EVENT_DATE_PARTITION
from adtally.session import execute_in_parallel
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store, Table
from adtally.streaming.job import StreamJob
from adtally.streaming.summaries import COUNTED_COLUMNS

# An event is on time if it is received at most this long after its event time.
MAX_DELAY = timedelta(hours=2)

WINDOW_LENGTH = timedelta(hours=1)
WINDOW_STEP = timedelta(minutes=15)
DAILY_FREQUENCY_LIMIT = 5


def timing_violation_reason() -> Column:
    """Return the reason a feed event is not on time, or null for an on-time event."""
    event_time = F.col("timestamp")
    received_at = F.col("received_at")
    return first_match(
        {
            "undated": event_time.isNull(),
            "early": received_at < event_time,
            "late": received_at > event_time + MAX_DELAY,
        }
    )


class PlatformWindows(StreamJob):
    """Counts impressions and clicks per platform in one-hour windows that slide every 15 minutes.

    Events are pre-aggregated per ad and 15-minute window before being joined to the ads table and
    expanded into four sliding windows, so a high-volume ad does not skew the join.
    """

    name = "platform_windows"

    @property
    def windows(self) -> Table:
        return self.store.table(
            "platform_windows",
            key=["window_start", "ad_platform"],
            schema="window_start TIMESTAMP_NTZ, ad_platform STRING, impressions BIGINT, "
            "clicks BIGINT, ctr_percent DOUBLE",
            partition="CAST(window_start AS DATE)",
        )

    @property
    def off_time_events(self) -> Table:
        partition = self.by_id_block()
        return self.store.table(
            "rejected/off_time_events", key=["event_id"], partition=partition
        )

    def store_batch(self, batch: DataFrame, tag: str) -> None:
        on_time_df = batch.filter(timing_violation_reason().isNull()).select(
            *COUNTED_COLUMNS
        )
        rejected_df = batch.withColumn("reason", timing_violation_reason()).dropna(
            subset="reason"
        )
        execute_in_parallel(
            self.spark,
            partial(self._count, on_time_df, tag),
            partial(self.off_time_events.upsert, rejected_df.distinct(), tag),
        )

    def _count(self, events: DataFrame, tag: str) -> None:
        duration, slide = (
            f"{interval.seconds} seconds" for interval in (WINDOW_LENGTH, WINDOW_STEP)
        )
        new_counts = materialize(
            self.first_arrivals(events, tag)
            .groupBy(F.window("timestamp", slide), "ad_id")
            .agg(*count_events(CTR_COUNTERS))
            .select(F.col("window.start").alias("timestamp"), "ad_id", *CTR_COUNTERS)
            .join(self.data.ads, "ad_id")
            .groupBy(F.window("timestamp", duration, slide), *labels("ad_platform"))
            .agg(*sum_counters(CTR_COUNTERS))
            .select(
                F.col("window.start").alias("window_start"),
                "ad_platform",
                *CTR_COUNTERS,
            )
        )
        totals = self.windows.combined_with(new_counts, *sum_counters(CTR_COUNTERS))
        self.windows.upsert(totals.select("*", ctr_percent()), tag)

    def result(self) -> DataFrame:
        return self.windows.read()


class ClickMatching(StreamJob):
    """Matches each click to the same user's latest impression of the ad in the prior 30 minutes.

    A stream-stream join would pair a click with every impression in range, causing a row explosion
    for bot users. An as-of join over the 30-minute slots around a batch returns only the latest.
    """

    name = "click_matching"

    @property
    def matches(self) -> Table:
        return self.store.table(
            "click_matches",
            key=["click_id"],
            schema="click_id BIGINT, impression_id BIGINT, lag_seconds BIGINT",
            partition=self.by_id_block("click_id"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events = stream_df.filter(
            timing_violation_reason().isNull() & is_event_type("impression", "click")
        )
        is_click = is_event_type("click").alias("is_click")
        return events.select(
            "event_id", "user_id", "ad_id", "timestamp", is_click, _click_window_slot()
        )

    def store_batch(self, batch: DataFrame, tag: str) -> None:
        history = self.state.table(
            "touches", key=["event_id"], partition=EVENT_DATE_PARTITION
        )
        history.upsert(batch.distinct(), tag)
        slots = materialize(
            batch.groupBy("slot").agg(F.min("timestamp").alias("timestamp"))
        )
        events = materialize(
            history.read_matching(_get_adjacent_slots(slots, -1, 0, 1), on=["slot"])
        )
        # A new impression can also be the best match for a click that arrived before it.
        clicks = events.filter("is_click").join(
            _get_adjacent_slots(slots, 0, 1), "slot", "left_semi"
        )
        impressions = events.filter(~F.col("is_click"))
        joined_df = as_of_join(
            clicks, impressions, ["user_id", "ad_id"], tolerance=CLICK_WINDOW
        )
        matches = joined_df.select(
            F.col("event_id").alias("click_id"),
            F.col("match.event_id").alias("impression_id"),
            seconds_between(F.col("match.timestamp"), F.col("timestamp")).alias(
                "lag_seconds"
            ),
        )
        self.matches.upsert(matches, tag)

    def result(self) -> DataFrame:
        return self.matches.read()


def _click_window_slot() -> Column:
    return time_bucket(F.col("timestamp"), CLICK_WINDOW).alias("slot")


def _get_adjacent_slots(slots: DataFrame, *offsets: int) -> DataFrame:
    """Return the 30-minute slots at ``offsets`` from ``slots``, each with a timestamp inside it."""
    shifted = F.array(
        *[F.col("timestamp") + offset * CLICK_WINDOW for offset in offsets]
    )
    return slots.select(F.explode(shifted).alias("timestamp")).select(
        "timestamp", _click_window_slot()
    )


class FrequencyAlerts(StreamJob):
    """Raises one alert per user, campaign and day with more impressions than the daily limit.

    Late-arriving events can only move ``exceeded_at`` earlier, so the state for each key needs only
    an impression count and the first ``DAILY_FREQUENCY_LIMIT + 1`` timestamps.
    """

    name = "frequency_alerts"
    key = ("user_id", "campaign_id", "event_date")

    @property
    def alerts(self) -> Table:
        return self.store.table(
            "frequency_alerts",
            key=self.key,
            schema="user_id STRING, campaign_id BIGINT, event_date DATE, impressions BIGINT, "
            "exceeded_at TIMESTAMP_NTZ",
            partition="event_date",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        impressions = stream_df.filter(
            timing_violation_reason().isNull() & is_event_type("impression")
        )
        return impressions.select("event_id", "user_id", "ad_id", "timestamp").dropna()

    def store_batch(self, batch: DataFrame, tag: str) -> None:
        new_events = self.first_arrivals(batch, tag)
        impressions = get_user_campaign_events(
            self.data.campaigns, self.data.ads, new_events
        )
        impressions = impressions.select(
            "user_id", "campaign_id", event_date(), "timestamp"
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy("timestamp")
        )
        new_counts = materialize(
            impressions.withColumn("turn", row_number)
            .filter(F.col("turn") <= DAILY_FREQUENCY_LIMIT + 1)
            .groupBy(*self.key)
            .agg(F.collect_list("timestamp").alias("first_times"))
            .join(
                impressions.groupBy(*self.key).agg(F.count("*").alias("impressions")),
                list(self.key),
            )
        )
        sorted_times = F.sort_array(F.flatten(F.collect_list("first_times")))
        first_times = F.slice(sorted_times, 1, DAILY_FREQUENCY_LIMIT + 1).alias(
            "first_times"
        )
        counts_table = self.state.table("tallies", key=self.key, partition="event_date")
        totals = counts_table.combined_with(
            new_counts, *sum_counters(["impressions"]), first_times
        )
        exceeded_at = F.get("first_times", DAILY_FREQUENCY_LIMIT).alias("exceeded_at")
        alerts = counts_table.upsert(totals, tag).select(
            *self.key, "impressions", exceeded_at
        )
        self.alerts.upsert(alerts.dropna(subset="exceeded_at"), tag)

    def result(self) -> DataFrame:
        return self.alerts.read()


def run_stream_platform_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Monitor each platform's click-through rate in one-hour windows sliding every 15 minutes."""
    return PlatformWindows(Dataset(spark, data_dir), Store(spark, output_dir)).run(
        inbox
    )


def run_stream_click_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Match incoming clicks to their preceding impressions, keeping unmatched clicks."""
    return ClickMatching(Dataset(spark, data_dir), Store(spark, output_dir)).run(inbox)


def run_stream_frequency_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Raise an alert when a user is shown the same campaign more than five times in a day."""
    return FrequencyAlerts(Dataset(spark, data_dir), Store(spark, output_dir)).run(
        inbox
    )
