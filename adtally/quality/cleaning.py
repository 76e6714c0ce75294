"""Data cleaning rules.

Each rule is an idempotent projection that preserves the schema and row count, so a table's rules
run in a single pass without a shuffle. Trimming removes spaces only. Ids are never modified,
because other tables reference them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.text import standard_gender
from adtally.schemas import MONEY, CoreTables
from adtally.sources.dataset import Dataset
from adtally.sources.tables import Store

# Valid range for user ages, inclusive.
MIN_AGE, MAX_AGE = 0, 110


def _trim_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.trim(name) for name in columns})


def trim_users(users: DataFrame) -> DataFrame:
    """Trim the string columns of user profiles."""
    return _trim_columns(
        users, "user_gender", "age_group", "country", "location", "interests"
    )


def trim_campaigns(campaigns: DataFrame) -> DataFrame:
    """Trim campaign names."""
    return _trim_columns(campaigns, "name")


def trim_ads(ads: DataFrame) -> DataFrame:
    """Trim the platform, type and targeting columns of ads."""
    targeting_columns = ("target_gender", "target_age_group", "target_interests")
    return _trim_columns(ads, "ad_platform", "ad_type", *targeting_columns)


def trim_events(events: DataFrame) -> DataFrame:
    """Trim the day of week, time of day and event type columns."""
    return _trim_columns(events, "day_of_week", "time_of_day", "event_type")


def standardize_gender(users: DataFrame, *canonical_values: str) -> DataFrame:
    """Map gender spelling variants to the given canonical values; expects trimmed input."""
    return users.withColumn(
        "user_gender", standard_gender(F.col("user_gender"), canonical_values)
    )


def null_invalid_age(users: DataFrame) -> DataFrame:
    """Set out-of-range ages to null."""
    age = F.col("user_age")
    return users.withColumn("user_age", F.when(age.between(MIN_AGE, MAX_AGE), age))


def repair_budget(campaigns: DataFrame) -> DataFrame:
    """Set null and negative budgets to zero."""
    return campaigns.withColumn(
        "total_budget", F.greatest("total_budget", F.lit(0).cast(MONEY))
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Apply all cleaning rules for users."""
    return null_invalid_age(standardize_gender(trim_users(users), "Male", "Female"))


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Apply all cleaning rules for campaigns."""
    return repair_budget(trim_campaigns(campaigns))


CLEANERS = {
    "users": clean_users,
    "campaigns": clean_campaigns,
    "ads": trim_ads,
    "ad_events": trim_events,
}


def clean_tables(tables: CoreTables) -> CoreTables:
    """Apply all cleaning rules to the four core tables."""
    return CoreTables(*[CLEANERS[table](df) for table, df in tables.by_name().items()])


def run_clean_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write users with strings trimmed, genders standardized and out-of-range ages set to null."""
    users = clean_users(Dataset(spark, data_dir).users)
    return Store(spark, output_dir).table("users").replace(users)


def run_clean_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write campaigns with names trimmed and null or negative budgets set to zero."""
    campaigns = clean_campaigns(Dataset(spark, data_dir).campaigns)
    return Store(spark, output_dir).table("campaigns").replace(campaigns)


def run_clean_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ads with trimmed platform, type and targeting columns."""
    return (
        Store(spark, output_dir)
        .table("ads")
        .replace(trim_ads(Dataset(spark, data_dir).ads))
    )


def run_clean_ad_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write events with trimmed categorical columns."""
    events = trim_events(Dataset(spark, data_dir).ad_events)
    return Store(spark, output_dir).table("ad_events").replace(events)


def run_trim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview users with only the trimming rule applied."""
    return trim_users(Dataset(spark, data_dir).users)


def run_trim_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview campaigns with only their names trimmed."""
    return trim_campaigns(Dataset(spark, data_dir).campaigns)


def run_trim_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ads with their string columns trimmed."""
    return trim_ads(Dataset(spark, data_dir).ads)


def run_trim_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview events with their categorical columns trimmed."""
    return trim_events(Dataset(spark, data_dir).ad_events)


def run_standardize_male(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview trimmed users with spelling variants of Male standardized."""
    return standardize_gender(trim_users(Dataset(spark, data_dir).users), "Male")


def run_standardize_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview trimmed users with spelling variants of Female standardized."""
    return standardize_gender(trim_users(Dataset(spark, data_dir).users), "Female")


def run_null_invalid_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview users with out-of-range ages set to null and no other rules applied."""
    return null_invalid_age(Dataset(spark, data_dir).users)


def run_repair_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview campaigns with null or negative budgets set to zero and no other rules applied."""
    return repair_budget(Dataset(spark, data_dir).campaigns)
