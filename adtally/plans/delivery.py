"""Incrementally load a batch of CSV files into an existing warehouse by primary key."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.ingest.loaders import parse_delivery
from adtally.ingest.upsert import upsert_rows
from adtally.operators.joins import skew_safe_join, union_all
from adtally.plans.warehouse import open_warehouse
from adtally.quality.cleaning import CLEANERS
from adtally.quality.constraints import check_primary_key, check_rules, rejected
from adtally.schemas import PRIMARY_KEYS
from adtally.session import execute_in_parallel
from adtally.sources.csv_lines import malformed_lines, typed_rows
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize, scratch_scope
from adtally.sources.tables import Store

_PARENT_KEYS = {"ads": "campaign_id", "ad_events": "ad_id"}


def load_into(
    table: str, delivery: Dataset, store: Store, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Upsert one table's incoming rows into the warehouse and return the outcome for each id.

    ``stored_tables`` holds the current rows of the table and its parents. Stored events are
    immutable, so new events are appended without rewriting the table.
    """
    key = PRIMARY_KEYS[table]
    columns = stored_tables[table].columns
    parsed = parse_delivery(delivery, table)
    incoming = CLEANERS[table](typed_rows(parsed))
    validated = check_rules(table, check_primary_key(incoming, key), stored_tables)

    new_row = F.struct(*columns)
    old_row = F.col("old")
    existing = stored_tables[table].join(
        incoming.select(key).distinct(), key, "left_semi"
    )
    outcome = (
        F.when(F.col("reason") == "repeated_id", "conflict")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(old_row.isNull(), "inserted")
        .when(new_row.eqNullSafe(old_row) | (table == "ad_events"), "unchanged")
        .otherwise("updated")
    )
    existing = materialize(existing.select(key, new_row.alias("old")))
    joined = skew_safe_join(
        validated, existing, key, spread_by=new_row, keys_like=incoming
    )
    classified = materialize(joined.withColumn("outcome", outcome))

    is_change = F.col("outcome").isin("inserted", "updated")
    changes = classified.filter(is_change).select(*columns)
    merged_row = F.when(is_change, new_row).otherwise(old_row)
    parent_id = (
        merged_row[_PARENT_KEYS[table]] if table in _PARENT_KEYS else F.lit(None)
    )
    outcomes = classified.dropna(subset=key).select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("row_id"),
        "outcome",
        parent_id.cast("long").alias("parent_id"),
    )
    reports = store.replace_all(
        {
            f"malformed/{table}": malformed_lines(parsed),
            f"rejected/{table}": rejected(classified).select(*columns, "reason"),
            f"delivery_outcomes/{table}": outcomes.distinct(),
        }
    )
    if table == "ad_events":
        store.table(table).append(changes)
    else:
        store.table(table).replace(
            upsert_rows(stored_tables[table], changes, key).drop("action")
        )
    return reports[f"delivery_outcomes/{table}"]


def run_load_further_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files in ``data_dir`` into the warehouse in ``output_dir``.

    A missing warehouse is initialized from the stored tables in ``data_dir``. Parent tables are
    written first, so an interrupted run creates no orphan rows and a rerun completes the load.
    Returns the outcome for each incoming id, with its parent id (an ad's campaign, an event's ad).
    """
    delivery = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    stored_tables = open_warehouse(delivery, store).by_name()

    def load_table(table: str) -> DataFrame:
        with scratch_scope():
            outcomes = load_into(table, delivery, store, stored_tables)
        stored_tables[table] = store.table(table).read()
        return outcomes

    parent_outcomes = execute_in_parallel(
        spark, partial(load_table, "users"), partial(load_table, "campaigns")
    )
    return union_all([*parent_outcomes, load_table("ads"), load_table("ad_events")])
