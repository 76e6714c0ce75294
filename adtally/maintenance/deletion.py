"""Process delete requests.

A request for a nonexistent ID is a no-op, so rows that already reference that ID are kept.
Child tables are written before parent tables. An interrupted job therefore creates no orphan rows,
even when updating its input directory in place, and a rerun finds the parents and finishes deleting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.joins import skew_safe_join, union_all
from adtally.schemas import PRIMARY_KEYS
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize, create_small_dataframe
from adtally.sources.tables import Store


def find_ids_to_delete(df: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Return the distinct requested IDs that exist in ``df``."""
    return requests.select(key).distinct().join(df, key, "left_semi")


def cascade_delete(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame, requests: DataFrame
) -> dict[str, DataFrame]:
    """Remove the requested rows and their dependents; return the three tables, children first."""
    deleted_campaign_ids = find_ids_to_delete(campaigns, requests, "campaign_id")
    child_ads = skew_safe_join(
        ads, deleted_campaign_ids, "campaign_id", "left_semi", spread_by="ad_id"
    )
    deleted_ad_ids = materialize(
        child_ads.select("ad_id").union(find_ids_to_delete(ads, requests, "ad_id"))
    )
    return {
        "ad_events": skew_safe_join(events, deleted_ad_ids, "ad_id", "left_anti"),
        "ads": ads.join(deleted_ad_ids, "ad_id", "left_anti"),
        "campaigns": campaigns.join(deleted_campaign_ids, "campaign_id", "left_anti"),
    }


def delete_users(
    users: DataFrame, events: DataFrame, requests: DataFrame
) -> dict[str, DataFrame]:
    """Remove the requested users and anonymize their events; return both tables, children first."""
    deleted_user_ids = find_ids_to_delete(users, requests, "user_id")
    flagged_events = skew_safe_join(
        events, deleted_user_ids.withColumn("is_gone", F.lit(True)), "user_id"
    )
    retained_user_id = F.when(F.col("is_gone").isNull(), F.col("user_id"))
    return {
        "ad_events": flagged_events.withColumn("user_id", retained_user_id).drop(
            "is_gone"
        ),
        "users": users.join(deleted_user_ids, "user_id", "left_anti"),
    }


def run_cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade-delete the requested campaigns and ads, and return the IDs of the remaining rows."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    remaining = cascade_delete(
        dataset.campaigns, dataset.ads, dataset.ad_events, dataset.delete_requests
    )
    written = {
        table: _overwrite_table(store, table, df) for table, df in remaining.items()
    }
    parent_ids = {"ad_events": F.col("ad_id"), "ads": F.col("campaign_id")}
    return union_all(
        df.select(
            F.lit(table).alias("table_name"),
            F.col(PRIMARY_KEYS[table]).alias("row_id"),
            parent_ids.get(table, F.lit(None)).cast("long").alias("parent_id"),
        )
        for table, df in written.items()
    )


def run_delete_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested users, anonymize their events, and return the events table.

    Older versions of both tables still contain those users and are listed in ``folders_to_expire``.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    remaining = delete_users(dataset.users, dataset.ad_events, dataset.delete_requests)
    written = {
        table: _overwrite_table(store, table, df) for table, df in remaining.items()
    }
    stale_folders = [
        [folder]
        for table in written
        for folder in store.table(table).superseded_folders()
    ]
    store.table("folders_to_expire").replace(
        create_small_dataframe(spark, stale_folders, "folder STRING")
    )
    return written["ad_events"]


def _overwrite_table(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a table, preserving its existing partitioning."""
    layout = store.table(table).layout()
    return store.table(table, partition=layout and layout.partition).replace(df)
