"""Base class for streaming jobs: file source, checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.skew import estimate_size_bytes
from adtally.schemas import EVENT_FEED
from adtally.session import get_shuffle_partitions
from adtally.sources import files
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize, scratch_scope
from adtally.sources.tables import Store

# Minimum batch count and target size for splitting the archive during a replay.
MIN_DELIVERIES = 2
INGEST_BYTES_PER_PARTITION = 32 * 2**20

# Event ids increase over time, so a batch spans only a few blocks of this many consecutive ids.
ID_BLOCK_SIZE = 2**20


class StreamJob(ABC):
    """A job that streams incoming Parquet files into tables in ``store``.

    The tables in ``data`` are the job's initial state and must not change once it has started.
    After updating or deleting their rows, restart with a new output directory.
    """

    name: str
    schema = EVENT_FEED
    row_identity: Sequence[str] = ("event_id",)

    def __init__(self, data: Dataset, store: Store) -> None:
        self.spark = data.spark
        self.data = data
        self.store = store
        self.state = store.section(f"streams/{self.name}")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns of the input stream that the job needs."""
        return stream_df

    @abstractmethod
    def store_batch(self, batch: DataFrame, tag: str) -> None:
        """Merge a micro-batch into the job's tables.

        The tag stays the same if Spark retries the batch after a restart. Pass it to every table
        write to make the retry idempotent.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def seed(self) -> None:
        """Write the tables' initial rows, if any."""

    def archive(self) -> DataFrame:
        """Return all historical input from the data directory."""
        return self.data.event_feed

    def arrival_order(self) -> Column:
        """Return the ordering column used to split archived rows into replay batches."""
        return F.col("received_at")

    def by_hash(self, column: str) -> str:
        """Return a SQL expression that hash-partitions a table by one of its key columns."""
        return f"pmod(hash({column}), {get_shuffle_partitions(self.spark)})"

    def by_id_block(self, column: str = "event_id") -> str:
        """Return a SQL expression that partitions a table by blocks of consecutive event ids."""
        return (
            f"pmod({column} DIV {ID_BLOCK_SIZE}, {get_shuffle_partitions(self.spark)})"
        )

    def first_arrivals(self, events: DataFrame, tag: str) -> DataFrame:
        """Deduplicate events within and across batches, recording and returning the new ones."""
        seen_events = self.state.table(
            "admitted_events",
            key=["event_id"],
            schema=events.schema.toDDL(),
            partition=self.by_id_block(),
        )
        new_events = events.distinct().join(
            seen_events.read_matching(events), "event_id", "left_anti"
        )
        return seen_events.upsert(new_events, tag)

    def start(
        self,
        inbox: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the files in ``inbox`` that have not been processed yet.

        By default the query stops after processing the available files. Set ``every`` to a trigger
        interval, such as ``"15 minutes"``, to keep polling for new ones.
        """
        # Keep the marker file next to the checkpoint, where table maintenance cannot expire it.
        seed_marker_path = f"{self.state.location}/seeded"
        if not files.exists(self.spark, seed_marker_path):
            with scratch_scope():
                self.seed()
            files.create_text_file(self.spark, seed_marker_path, "")
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            self.prepare(reader.parquet(inbox))
            .writeStream.foreachBatch(self._handle_batch)
            .option("checkpointLocation", f"{self.state.location}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, inbox: str, files_per_batch: int | None = None) -> None:
        """Process the new files in ``inbox``, blocking until done."""
        query = self.start(inbox, files_per_batch=files_per_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, num_batches: int | None = None) -> None:
        """Backfill the archive's unprocessed rows in arrival order, with one query run per batch.

        ``num_batches`` affects the batch size but not the result. By default it scales with the
        size of the pending data.
        """
        inbox = self.state.table("replayed")
        pending = self.archive()
        with scratch_scope():
            if inbox.exists():
                row_key = F.struct(*self.row_identity)
                replayed_keys = (
                    inbox.read().select(row_key.alias("replayed")).distinct()
                )
                is_replayed = row_key == F.col("replayed")
                pending = materialize(
                    pending.join(replayed_keys, is_replayed, "left_anti")
                )
            batch_bytes = INGEST_BYTES_PER_PARTITION * get_shuffle_partitions(
                self.spark
            )
            default_batches = max(
                MIN_DELIVERIES, math.ceil(estimate_size_bytes(pending) / batch_bytes)
            )
            for batch in _split_into_ordered_batches(
                pending, self.arrival_order(), num_batches or default_batches
            ):
                inbox.append(batch)
                self.catch_up(inbox.location)

    def run(self, inbox: str | None = None) -> DataFrame:
        """Process ``inbox``, or replay the archive if none is given, and return the result."""
        if inbox:
            self.catch_up(inbox)
        else:
            self.replay()
        return self.result()

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query id is stable for the life of the checkpoint, and batch ids are unique within it.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            df = materialize(batch, self.spark)
            if not df.isEmpty():
                self.store_batch(df, f"{query_id}.{batch_id}")


def _split_into_ordered_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into similarly sized batches by ascending ``order_col``, materializing once."""
    if num_batches == 1:
        return [df]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(F.percentile_approx(order_col, quantiles)).scalar()
    batch_index = F.array_size(F.filter("cuts", lambda boundary: order_col > boundary))
    indexed_df = df.withColumn("cuts", boundaries).withColumn(
        "slice", F.coalesce(batch_index, F.lit(0))
    )
    partitioned_df = materialize(indexed_df.drop("cuts"), partition_by="slice")
    return [
        partitioned_df.filter(F.col("slice") == i).drop("slice")
        for i in range(num_batches)
    ]
