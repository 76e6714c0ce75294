"""The twelve standard data quality checks. Each returns its violations; an empty result passes.

Run them before cleaning, on stored tables or on an incoming batch that may have duplicate keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.logic import any_of
from adtally.functions.times import event_date
from adtally.ingest.loaders import read_input_rows
from adtally.operators.joins import skew_safe_join, union_all, find_unmatched_rows
from adtally.operators.skew import is_broadcastable
from adtally.schemas import CoreTables
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize, create_small_dataframe


def count_table_rows(
    tables: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Return each table's name and ``row_count``, including empty tables, in a single stage."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = create_small_dataframe(
        spark, [(name, 0) for name in tables], f"{name_column} STRING, n INT"
    )
    tagged_dfs = [
        df.select(F.lit(name).alias(name_column), F.lit(1).alias("n"))
        for name, df in tables.items()
    ]
    return (
        union_all([zero_counts, *tagged_dfs])
        .groupBy(name_column)
        .agg(F.sum("n").alias("row_count"))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate values of ``key`` with their count in ``cnt``; nulls are grouped together."""
    return df.groupBy(key).agg(F.count("*").alias("cnt")).filter(F.col("cnt") > 1)


def find_rows_with_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of ``columns``. Empty strings do not count as null."""
    return df.filter(any_of(F.col(name).isNull() for name in columns))


def users_missing_profile(users: DataFrame) -> DataFrame:
    """Return users with a null gender or age."""
    return find_rows_with_nulls(users, "user_gender", "user_age")


def ads_missing_campaign(ads: DataFrame) -> DataFrame:
    """Return ads with a null campaign id."""
    return find_rows_with_nulls(ads, "campaign_id")


def events_missing_fields(events: DataFrame) -> DataFrame:
    """Return events with a null ad id, timestamp or event type. Anonymous events are valid."""
    return find_rows_with_nulls(events, "ad_id", "timestamp", "event_type")


def campaigns_inverted_dates(campaigns: DataFrame) -> DataFrame:
    """Return campaigns that end before they start."""
    return campaigns.filter(F.col("end_date") < F.col("start_date"))


def events_outside_campaign(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame
) -> DataFrame:
    """Return events outside their campaign's date range, ignoring campaigns with a null date.

    If duplicate keys map an ad to several campaigns, the intersection of their date ranges is
    used. This leaves one range per ad, so the join cannot duplicate events.
    """
    intersection_aggs = [
        F.max("start_date").alias("start_date"),
        F.min("end_date").alias("end_date"),
    ]
    dated_campaigns = campaigns.dropna(subset=["start_date", "end_date"])
    campaign_ranges = dated_campaigns.groupBy("campaign_id").agg(*intersection_aggs)
    ad_ranges = skew_safe_join(
        ads, campaign_ranges, "campaign_id", "inner", spread_by="ad_id"
    )
    ad_ranges = materialize(ad_ranges.groupBy("ad_id").agg(*intersection_aggs))
    is_outside = ~F.col("event_date").between(F.col("start_date"), F.col("end_date"))
    events_with_date = events.withColumn("event_date", event_date())
    join_keys = ["ad_id", "event_date"]
    if is_broadcastable(ad_ranges):
        return (
            skew_safe_join(events_with_date, ad_ranges, "ad_id", "inner")
            .filter(is_outside)
            .select(*events.columns)
        )
    # Few (ad_id, event_date) pairs are out of range, so find them first using only those columns.
    invalid_keys = (
        events_with_date.select(*join_keys)
        .distinct()
        .join(ad_ranges, "ad_id")
        .filter(is_outside)
    )
    invalid_keys = materialize(invalid_keys.select(*join_keys))
    return skew_safe_join(
        events_with_date, invalid_keys, join_keys, "left_semi"
    ).select(*events.columns)


def orphan_ads(campaigns: DataFrame, ads: DataFrame) -> DataFrame:
    """Return ads whose campaign is null or does not exist."""
    return find_unmatched_rows(ads, campaigns, "campaign_id", spread_by="ad_id")


def orphan_events_by_ad(ads: DataFrame, events: DataFrame) -> DataFrame:
    """Return events whose ad is null or does not exist."""
    return find_unmatched_rows(events, ads, "ad_id")


def orphan_events_by_user(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return events whose non-null user id has no match in ``users``."""
    return find_unmatched_rows(
        events.filter(F.col("user_id").isNotNull()), users, "user_id"
    )


def find_violations(tables: CoreTables) -> dict[str, DataFrame]:
    """Return the violations for every check except the row counts, keyed by check name."""
    users, campaigns, ads, events = tables
    return {
        "duplicate_users": find_duplicate_keys(users, "user_id"),
        "duplicate_campaigns": find_duplicate_keys(campaigns, "campaign_id"),
        "duplicate_ads": find_duplicate_keys(ads, "ad_id"),
        "users_missing_profile": users_missing_profile(users),
        "ads_missing_campaign": ads_missing_campaign(ads),
        "events_missing_fields": events_missing_fields(events),
        "campaigns_inverted_dates": campaigns_inverted_dates(campaigns),
        "events_outside_campaign": events_outside_campaign(campaigns, ads, events),
        "orphan_ads": orphan_ads(campaigns, ads),
        "orphan_events_by_ad": orphan_events_by_ad(ads, events),
        "orphan_events_by_user": orphan_events_by_user(users, events),
    }


def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the four core tables."""
    return count_table_rows(Dataset(spark, data_dir).core.by_name())


def run_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user ids in the incoming batch."""
    return find_duplicate_keys(
        read_input_rows(Dataset(spark, data_dir), "users"), "user_id"
    )


def run_duplicate_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate campaign ids in the incoming batch."""
    return find_duplicate_keys(
        read_input_rows(Dataset(spark, data_dir), "campaigns"), "campaign_id"
    )


def run_duplicate_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ad ids in the incoming batch."""
    return find_duplicate_keys(
        read_input_rows(Dataset(spark, data_dir), "ads"), "ad_id"
    )


def run_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids in the incoming batch."""
    return find_duplicate_keys(
        read_input_rows(Dataset(spark, data_dir), "ad_events"), "event_id"
    )


def run_users_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users with a null gender or age."""
    return users_missing_profile(Dataset(spark, data_dir).users)


def run_ads_missing_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ads with a null campaign id."""
    return ads_missing_campaign(Dataset(spark, data_dir).ads)


def run_events_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events with a null ad id, timestamp or event type."""
    return events_missing_fields(Dataset(spark, data_dir).ad_events)


def run_campaigns_inverted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List campaigns that end before they start."""
    return campaigns_inverted_dates(Dataset(spark, data_dir).campaigns)


def run_events_outside_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events outside their campaign's date range."""
    dataset = Dataset(spark, data_dir)
    return events_outside_campaign(dataset.campaigns, dataset.ads, dataset.ad_events)


def run_orphan_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ads whose campaign is null or does not exist."""
    dataset = Dataset(spark, data_dir)
    return orphan_ads(dataset.campaigns, dataset.ads)


def run_orphan_events_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events whose ad is null or does not exist."""
    dataset = Dataset(spark, data_dir)
    return orphan_events_by_ad(dataset.ads, dataset.ad_events)


def run_orphan_events_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events that reference a nonexistent user."""
    dataset = Dataset(spark, data_dir)
    return orphan_events_by_user(dataset.users, dataset.ad_events)
