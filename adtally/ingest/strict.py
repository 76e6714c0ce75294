"""Strict import of event files: each file is either loaded in full or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.logic import any_of
from adtally.functions.metrics import coalesce_zero, sum_counters
from adtally.operators.joins import skew_safe_join
from adtally.quality.checks import find_duplicate_keys
from adtally.quality.constraints import MAX_LENGTHS
from adtally.schemas import AD_EVENTS
from adtally.sources.csv_lines import parse_lines
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store

ERROR_COUNT_COLUMNS = ("malformed_lines", "invalid_rows", "repeated_rows")


def validate_files(
    file_names_df: DataFrame, parsed_df: DataFrame, existing_ids_df: DataFrame
) -> DataFrame:
    """Return each file's ``data_lines`` count, error counts and ``status``.

    A well-formed row is invalid if its event id or ad id is null, or a string exceeds its maximum
    length. It is a duplicate if its event id appears on another well-formed line of any file, or in
    ``existing_ids_df``.
    """
    is_well_formed = F.col("reason").isNull()
    is_invalid = any_of(
        [F.col("event_id").isNull(), F.col("ad_id").isNull()]
        + [
            F.length(F.trim(name)) > max_length
            for name, max_length in MAX_LENGTHS["ad_events"].items()
        ]
    )
    ids_df = (
        parsed_df.filter(is_well_formed)
        .select("event_id")
        .dropna()
        .unionByName(existing_ids_df)
    )
    duplicate_ids_df = materialize(find_duplicate_keys(ids_df, "event_id"))
    file_counts_df = (
        skew_safe_join(parsed_df, duplicate_ids_df, "event_id", spread_by="line_no")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            F.count("reason").alias("malformed_lines"),
            F.count_if(is_well_formed & is_invalid).alias("invalid_rows"),
            F.count_if(is_well_formed & F.col("cnt").isNotNull()).alias(
                "repeated_rows"
            ),
        )
    )
    has_errors = any_of(F.col(name) > 0 for name in ERROR_COUNT_COLUMNS)
    return (
        file_counts_df.unionByName(file_names_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*sum_counters(["data_lines", *ERROR_COUNT_COLUMNS]))
        .withColumn("status", F.when(has_errors, "refused").otherwise("loaded"))
    )


def import_valid_files(lines_df: DataFrame, store: Store) -> DataFrame:
    """Append the files that pass validation to ``ad_events`` and overwrite ``import_manifest``.

    Each row is stored with its source file name in the same write, which makes the import
    idempotent: a rerun never loads a file twice, no matter where the previous run stopped.
    """
    events_table = store.table(
        "ad_events", schema=f"{AD_EVENTS.toDDL()}, file_name STRING"
    )
    existing_df = events_table.read()
    existing_files_df = (
        existing_df.groupBy("file_name").agg(F.count("*").alias("data_lines")).dropna()
    )

    pending_df = skew_safe_join(
        lines_df, existing_files_df, "file_name", "left_anti", spread_by="line_no"
    )
    parsed_df = materialize(
        parse_lines(pending_df.distinct(), AD_EVENTS).drop("line_text")
    )
    status_df = validate_files(
        pending_df.select("file_name"), parsed_df, existing_df.select("event_id")
    )
    status_df = materialize(status_df)
    valid_files_df = status_df.filter(F.col("status") == "loaded")
    events_table.append(
        skew_safe_join(parsed_df, valid_files_df, "file_name", "left_semi").select(
            *existing_df.columns
        )
    )

    loaded_counts_df = events_table.read().groupBy("file_name").count()
    manifest_df = (
        status_df.unionByName(existing_files_df, allowMissingColumns=True)
        .fillna({"status": "loaded", **dict.fromkeys(ERROR_COUNT_COLUMNS, 0)})
        .join(loaded_counts_df, "file_name", "left")
        .select(*status_df.columns, coalesce_zero("count").alias("loaded_rows"))
    )
    return store.table("import_manifest").replace(manifest_df)


def run_strict_event_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import each event file all-or-nothing and return a manifest that explains any rejections."""
    lines_df = Dataset(spark, data_dir).csv_lines("ad_events")
    return import_valid_files(lines_df, Store(spark, output_dir))
