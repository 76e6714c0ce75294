"""Readers for the input tables in a data directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally import schemas
from adtally.functions.times import in_time_range
from adtally.sources import files
from adtally.sources.csv_lines import read_lines
from adtally.sources.tables import Table


@dataclass(frozen=True)
class Dataset:
    """Reads tables by name, with their declared schemas.

    A table is either an upstream job's output at ``<name>/`` or plain Parquet at
    ``<name>.parquet``, so one job's output directory can be the next job's data directory.
    """

    spark: SparkSession
    location: str

    @cached_property
    def users(self) -> DataFrame:
        return self._read("users", schemas.USERS)

    @cached_property
    def campaigns(self) -> DataFrame:
        return self._read("campaigns", schemas.CAMPAIGNS)

    @cached_property
    def ads(self) -> DataFrame:
        return self._read("ads", schemas.ADS)

    @cached_property
    def ad_events(self) -> DataFrame:
        return self._read("ad_events", schemas.AD_EVENTS)

    @cached_property
    def event_feed(self) -> DataFrame:
        return self._read("event_feed", schemas.EVENT_FEED)

    @cached_property
    def ad_updates(self) -> DataFrame:
        return self._read("ad_updates", schemas.AD_UPDATES)

    @cached_property
    def delete_requests(self) -> DataFrame:
        return self._read("delete_requests", schemas.DELETE_REQUESTS)

    @cached_property
    def id_changes(self) -> DataFrame:
        return self._read("id_changes", schemas.ID_CHANGES)

    @cached_property
    def campaign_spend(self) -> DataFrame:
        return self._read("campaign_spend", schemas.CAMPAIGN_SPEND)

    @cached_property
    def conversion_values(self) -> DataFrame:
        return self._read("conversion_values", schemas.CONVERSION_VALUES)

    @property
    def core(self) -> schemas.CoreTables:
        return schemas.CoreTables(self.users, self.campaigns, self.ads, self.ad_events)

    def has(self, name: str) -> bool:
        """Return whether the named table exists in the data directory."""
        table_path = f"{self.location}/{name}"
        return (
            files.exists(self.spark, f"{table_path}.parquet")
            or self._written(name).exists()
        )

    def events_between(self, since: datetime | None, before: datetime) -> DataFrame:
        """Return the events in ``[since, before)``, pruning date partitions where possible."""
        events_table = self._written("ad_events")
        if (
            layout := events_table.layout()
        ) and layout.partition == schemas.EVENT_DATE_PARTITION:
            start_date = str((since or datetime.min).date())
            end_date = str(before.date())
            events = events_table.read(
                lambda day: start_date <= day <= end_date
            ).select(*schemas.AD_EVENTS.names)
        else:
            events = self.ad_events
        return events.filter(in_time_range(since=since, before=before))

    def csv_lines(self, table_name: str) -> DataFrame:
        """Read the raw CSV lines of a core table as ``file_name, line_no, line_text``.

        Reads the file or directory ``<table_name>.csv`` if it exists. Otherwise falls back to the
        lines that a collector has already ingested into the table ``<table_name>_csv``.
        """
        csv_path = f"{self.location}/{table_name}.csv"
        if files.exists(self.spark, csv_path):
            return read_lines(self.spark, csv_path)
        return self._read(f"{table_name}_csv", schemas.CSV_LINES)

    def _written(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/{name}")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        table = self._written(name)
        if table.exists():
            return table.read().select(*schema.names)
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}.parquet")


def get_core_table(store: Store, name: str) -> Table:
    """Return one of the four core warehouse tables. Only ``ad_events`` is partitioned, by date."""
    return store.table(
        name, partition=schemas.EVENT_DATE_PARTITION if name == "ad_events" else None
    )
