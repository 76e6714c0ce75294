"""Permissive import: well-formed lines become typed rows, and malformed lines are quarantined.

Nothing is cleaned or deduplicated here, so the data quality checks see the input as received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.schemas import CORE_SCHEMAS, CSV_LINES
from adtally.sources.csv_lines import malformed_lines, parse_lines, typed_rows
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import scratch_scope
from adtally.sources.tables import Store


def parse_delivery(data: Dataset, table: str) -> DataFrame:
    """Parse a core table's CSV data lines once and materialize the result for reuse.

    Only malformed lines retain their raw text and source location. Scratch storage for the raw
    lines is released immediately.
    """
    source_columns = {
        name: F.when(F.col("reason").isNotNull(), F.col(name))
        for name in CSV_LINES.names
    }
    with scratch_scope() as materialize_result:
        return materialize_result(
            parse_lines(data.csv_lines(table), CORE_SCHEMAS[table]).withColumns(
                source_columns
            )
        )


def read_input_rows(data: Dataset, table: str) -> DataFrame:
    """Read a core table's CSV input as typed rows, including duplicates and null ids."""
    return typed_rows(parse_lines(data.csv_lines(table), CORE_SCHEMAS[table]))


def load_table(data: Dataset, table: str, store: Store) -> DataFrame:
    """Write typed rows to ``<table>`` and malformed lines to ``malformed/<table>``."""
    with scratch_scope():
        parsed_df = parse_delivery(data, table)
        outputs = {
            table: typed_rows(parsed_df),
            f"malformed/{table}": malformed_lines(parsed_df),
        }
        return store.replace_all(outputs)[table]


def run_load_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import user files, keeping ids as strings even when they look numeric."""
    return load_table(Dataset(spark, data_dir), "users", Store(spark, output_dir))


def run_load_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import campaign files, parsing day-first dates and rounding budgets to cents."""
    return load_table(Dataset(spark, data_dir), "campaigns", Store(spark, output_dir))


def run_load_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import ad files, parsing a quoted list of interests as a single field."""
    return load_table(Dataset(spark, data_dir), "ads", Store(spark, output_dir))


def run_load_ad_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import event files, parsing timestamps as timezone-naive values."""
    return load_table(Dataset(spark, data_dir), "ad_events", Store(spark, output_dir))
