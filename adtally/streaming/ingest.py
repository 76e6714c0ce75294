"""Streaming event ingestion jobs. Their results do not depend on arrival order."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.logic import first_match
from adtally.operators.joins import find_existing_keys, skew_safe_join
from adtally.quality.cleaning import trim_events
from adtally.schemas import AD_EVENTS, CSV_LINES, EVENT_FEED
from adtally.session import execute_in_parallel
from adtally.sources.csv_lines import malformed_lines, parse_lines
from adtally.sources.dataset import Dataset
from adtally.sources.tables import Store, Table
from adtally.streaming.job import StreamJob

LINEAGE_COLUMNS = ("file_name", "line_no")


class CsvIngestJob(StreamJob):
    """Parses and cleans event CSV lines, and deduplicates them by event id.

    Among duplicates, the line with the lowest file name and line number is kept. Each row retains
    its lineage columns, so a higher-priority line that arrives later can still replace it.
    """

    name = "csv_ingest"
    schema = CSV_LINES
    row_identity = LINEAGE_COLUMNS

    @property
    def events(self) -> Table:
        schema = f"{AD_EVENTS.toDDL()}, file_name STRING, line_no BIGINT"
        return self.store.table(
            "ingested_events",
            key=["event_id"],
            schema=schema,
            partition=self.by_id_block(),
        )

    @property
    def quarantine(self) -> Table:
        partition = self.by_hash("file_name")
        return self.store.table(
            "malformed/ingested_events", key=LINEAGE_COLUMNS, partition=partition
        )

    def archive(self) -> DataFrame:
        return self.data.csv_lines("ad_events")

    def arrival_order(self) -> Column:
        return F.hash("file_name")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        null_checks = {
            f"null_{name}": F.col(name).isNull() for name in ("event_id", "ad_id")
        }
        parsed_df = trim_events(parse_lines(stream_df, AD_EVENTS))
        return parsed_df.withColumn(
            "reason", F.coalesce("reason", first_match(null_checks))
        )

    def store_batch(self, batch: DataFrame, tag: str) -> None:
        valid_df = batch.filter(F.col("reason").isNull()).select(
            *AD_EVENTS.names, *LINEAGE_COLUMNS
        )
        first_line = F.min_by(
            F.struct(*valid_df.columns), F.struct(*LINEAGE_COLUMNS)
        ).alias("row")
        deduplicated_df = self.events.combined_with(valid_df, first_line).select(
            "row.*"
        )
        execute_in_parallel(
            self.spark,
            partial(self.events.upsert, deduplicated_df, tag),
            partial(self.quarantine.upsert, malformed_lines(batch).distinct(), tag),
        )

    def result(self) -> DataFrame:
        return self.events.read().drop(*LINEAGE_COLUMNS)


class AppendEventsJob(StreamJob):
    """Appends the feed to the event table, enforcing primary and foreign key constraints.

    The outcome of each new event id is persisted first. Both the appended and the quarantined rows
    are derived from that write, so a batch retried after a restart keeps its original outcomes.
    """

    name = "append_events"

    @property
    def events(self) -> Table:
        return self.store.table("ad_events")

    @property
    def outcomes(self) -> Table:
        schema = f"{EVENT_FEED.toDDL()}, outcome STRING"
        return self.store.table(
            "feed_outcomes",
            key=["event_id"],
            schema=schema,
            partition=self.by_id_block(),
        )

    @property
    def quarantine(self) -> Table:
        return self.store.table("rejected/event_feed")

    def seed(self) -> None:
        if not self.events.exists():
            self.events.replace(self.data.ad_events)

    @cached_property
    def _events_at_start(self) -> DataFrame:
        """Event table snapshot, listed once per run; ``outcomes`` covers the run's own appends."""
        return self.events.read()

    def store_batch(self, batch: DataFrame, tag: str) -> None:
        classified_df = self.outcomes.upsert(self._decide(batch), tag)
        outcome = F.col("outcome")
        accepted_df = classified_df.filter(outcome == "appended").select(
            *AD_EVENTS.names
        )
        rejected_df = classified_df.filter(outcome.isin("no_ad", "no_user"))
        execute_in_parallel(
            self.spark,
            partial(self.events.append, accepted_df, tag),
            partial(
                self.quarantine.append,
                rejected_df.withColumnRenamed("outcome", "reason"),
                tag,
            ),
        )

    def _decide(self, batch: DataFrame) -> DataFrame:
        """Check the key constraints of the batch's new events and add an ``outcome`` column."""
        df = batch.distinct().join(
            self.outcomes.read_matching(batch), "event_id", "left_anti"
        )
        parent_tables = {"ad_id": self.data.ads, "user_id": self.data.users}
        for key, table in {"event_id": self._events_at_start, **parent_tables}.items():
            existing_keys = find_existing_keys(batch, table, key).withColumn(
                f"known_{key}", F.lit(True)
            )
            df = skew_safe_join(df, existing_keys, key, keys_like=batch)
        outcome_rules = {
            "already_stored": F.col("known_event_id"),
            "no_ad": F.col("known_ad_id").isNull(),
            "no_user": F.col("user_id").isNotNull() & F.col("known_user_id").isNull(),
            "appended": F.lit(True),
        }
        return df.select(*batch.columns, first_match(outcome_rules).alias("outcome"))

    def result(self) -> DataFrame:
        return self.outcomes.read().select(
            "event_id", "ad_id", "user_id", "timestamp", "outcome"
        )


def run_stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest event CSV lines into a cleaned, deduplicated table, quarantining malformed lines."""
    return CsvIngestJob(Dataset(spark, data_dir), Store(spark, output_dir)).run(inbox)


def run_stream_append_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Append the feed to the event table and return the outcome of each feed event."""
    return AppendEventsJob(Dataset(spark, data_dir), Store(spark, output_dir)).run(
        inbox
    )
