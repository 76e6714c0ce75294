"""Upsert of incoming rows into an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.ingest.loaders import parse_delivery
from adtally.quality.constraints import filter_valid_rows, check_primary_key, rejected
from adtally.sources.csv_lines import malformed_lines, typed_rows
from adtally.sources.dataset import Dataset
from adtally.sources.tables import Store


def upsert_rows(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``source_df`` into ``target_df`` and return all rows with the ``action`` taken.

    A source row overwrites the entire matching target row, even where the source values are null.
    ``key`` must be unique in both inputs.
    """
    values = F.struct(*[name for name in target_df.columns if name != key])
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull() | new.eqNullSafe(old), "unchanged")
        .otherwise("updated")
    )
    return (
        target_df.select(key, values.alias("old"))
        .join(source_df.select(key, values.alias("new")), key, "full")
        .select(key, F.coalesce(new, old).alias("merged"), action.alias("action"))
        .select(key, "merged.*", "action")
    )


def run_upsert_imported_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming user files into the users table, inserting new ids and updating existing ones.

    Identical rows are deduplicated. Rows with a null id are quarantined, as are all rows of an id
    with conflicting values, because there is no way to tell which one is correct.
    """
    data = Dataset(spark, data_dir)
    parsed_df = parse_delivery(data, "users")
    checked_df = check_primary_key(typed_rows(parsed_df), "user_id")
    outputs = {
        "users": upsert_rows(data.users, filter_valid_rows(checked_df), "user_id"),
        "malformed/users": malformed_lines(parsed_df),
        "rejected/users": rejected(checked_df),
    }
    return Store(spark, output_dir).replace_all(outputs)["users"]
