"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import shutil
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from adtally import schemas
from adtally.operators import skew
from adtally.sources.tables import LAYOUT_FILE, Store, Table

INPUT_SCHEMAS = {
    **schemas.CORE_SCHEMAS,
    **{f"{table}_csv": schemas.CSV_LINES for table in schemas.CORE_SCHEMAS},
    "event_feed": schemas.EVENT_FEED,
    "ad_updates": schemas.AD_UPDATES,
    "delete_requests": schemas.DELETE_REQUESTS,
    "id_changes": schemas.ID_CHANGES,
    "campaign_spend": schemas.CAMPAIGN_SPEND,
    "conversion_values": schemas.CONVERSION_VALUES,
}

# Simulate large inputs by preventing automatic broadcast joins and AQE partition coalescing.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

parse_timestamp = datetime.fromisoformat


class SimulatedStop(Exception):
    """Raised to simulate a crash in the middle of a job."""


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_events(*rows: tuple) -> list[dict]:
    """Build events from ``(ad_id, user_id, ISO timestamp, event_type)`` tuples, with IDs from 1."""
    return [
        {
            "event_id": event_id,
            "ad_id": ad_id,
            "user_id": user_id,
            "timestamp": timestamp and parse_timestamp(timestamp),
            "event_type": event_type,
        }
        for event_id, (ad_id, user_id, timestamp, event_type) in enumerate(
            rows, start=1
        )
    ]


def make_csv_lines(file_name: str, *lines: str) -> list[dict]:
    """Build raw CSV line records: a placeholder header followed by the given lines."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(["header", *lines], start=1)
    ]


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as plain tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def bag(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query, ignoring row order."""
    expected = query_duckdb(data_dir, query)
    assert result_df.columns == expected.column_names
    actual_rows = bag(result_df)
    expected_rows = bag(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (unexpected[:5], missing[:5]) == ([], [])


def get_physical_plan(rows: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def find_queries_scanning(
    location: str, queries: Iterable[DataFrame]
) -> list[DataFrame]:
    """Return the queries that scan the given file or directory."""
    return [df for df in queries if any(location in file for file in df.inputFiles())]


def lower_hot_key_threshold() -> AbstractContextManager:
    """Patch skew detection so that frequent keys count as hot keys even in tiny tables."""
    return mock.patch.multiple(skew, PROBED_SHARE=1.0, MIN_PIECE_ROWS=1)


def expire_old_versions(store: Store, *, compact: bool = False) -> None:
    """Simulate retention by deleting every table's superseded data, optionally compacting first."""
    for location in {
        file.parent.parent for file in Path(store.location).rglob(LAYOUT_FILE)
    }:
        table = Table(store.spark, str(location))
        if compact:
            table.compact()
        for directory in table.superseded_folders():
            shutil.rmtree(directory)


def corrupt_files(directory: str, pattern: str) -> None:
    """Corrupt the matching files so that any job that reads them fails."""
    matching_files = list(Path(directory).rglob(pattern))
    assert matching_files
    for file in matching_files:
        file.write_text("Made unreadable on purpose.")
