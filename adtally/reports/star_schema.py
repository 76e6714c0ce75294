"""Star schema for BI tools: dimensions, the event fact table, and the views that expose them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.joins import skew_safe_join
from adtally.quality.checks import count_table_rows
from adtally.quality.cleaning import CLEANERS, clean_tables
from adtally.reports.performance import (
    ad_performance,
    campaign_performance,
    user_engagement,
)
from adtally.schemas import AD_EVENTS, ADS, CAMPAIGNS, USERS, CoreTables
from adtally.sources.catalog import (
    create_view,
    publish_table,
    resolve_published_database,
)
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize, create_small_dataframe
from adtally.sources.tables import Store

# Projection-only views: view name -> (source table, select expressions).
PROJECTIONS = {
    "vw_dim_user": ("users", USERS.names),
    "vw_dim_campaign": (
        "campaigns",
        ["campaign_id", "name AS campaign_name", *CAMPAIGNS.names[2:]],
    ),
    "vw_dim_ad": ("ads", ADS.names),
    "vw_fact_ad_event": (
        "ad_events",
        [
            *AD_EVENTS.names[:4],
            "CAST(timestamp AS DATE) AS event_date",
            *AD_EVENTS.names[4:],
        ],
    ),
}


def project_view(view_name: str, df: DataFrame) -> DataFrame:
    """Apply a view's select expressions from :data:`PROJECTIONS` to its source table ``df``."""
    _, columns = PROJECTIONS[view_name]
    return df.selectExpr(*columns)


def build_analytic_views(tables: CoreTables) -> dict[str, DataFrame]:
    """Build the three aggregate views over the events, keyed by view name."""
    users, campaigns, ads, events = tables
    return {
        "vw_campaign_performance": campaign_performance(campaigns, ads, events),
        "vw_ad_performance": ad_performance(campaigns, ads, events),
        "vw_user_engagement": user_engagement(users, events),
    }


def register_views(tables: CoreTables) -> dict[str, DataFrame]:
    """Register the four core tables and seven views as temp views, and return the seven views."""
    tables_by_name = tables.by_name()
    views = {
        view: project_view(view, tables_by_name[table])
        for view, (table, _) in PROJECTIONS.items()
    }
    views |= build_analytic_views(tables)
    for name, df in (tables_by_name | views).items():
        df.createOrReplaceTempView(name)
    return views


def publish_views(store: Store, database: str) -> None:
    """Publish the four core tables in ``store`` and their seven views to the catalog.

    The aggregate views are materialized so that dashboards do not rescan the events.
    """
    tables = Dataset(store.spark, store.location).core
    for name in tables.by_name() | store.replace_all(build_analytic_views(tables)):
        publish_table(store, name, database)
    for view, (table, columns) in PROJECTIONS.items():
        create_view(store.spark, database, view, table, columns)


def wide_event_fact(tables: CoreTables) -> DataFrame:
    """Return one row per event, enriched with ad, campaign and user attributes where available.

    Campaigns are joined to ads first to avoid a third join against the events.
    """
    users, campaigns, ads, events = tables
    campaigns = project_view("vw_dim_campaign", campaigns)
    ad_details = skew_safe_join(
        ads, campaigns, "campaign_id", spread_by="ad_id"
    ).select(
        "ad_id",
        "ad_platform",
        "ad_type",
        "campaign_id",
        "campaign_name",
        "start_date",
        "end_date",
    )
    user_details = users.select("user_id", "country", "age_group")
    wide_df = skew_safe_join(
        project_view("vw_fact_ad_event", events), materialize(ad_details), "ad_id"
    )
    wide_df = skew_safe_join(wide_df, user_details, "user_id", keys_like=events)
    event_date = F.col("event_date")
    start = F.col("start_date")
    end = F.col("end_date")
    in_campaign = F.when(
        start.isNotNull() & end.isNotNull(), event_date.between(start, end)
    )
    return wide_df.select(
        "event_id",
        "event_date",
        "event_type",
        "ad_id",
        "ad_platform",
        "ad_type",
        "campaign_id",
        "campaign_name",
        in_campaign.alias("in_campaign"),
        "user_id",
        "country",
        "age_group",
    )


def write_partitioned_by_date(
    fact_df: DataFrame, store: Store, table_name: str
) -> DataFrame:
    """Write events partitioned by date and sorted by type, enabling data skipping on either column.

    The rebalance hint gives a low-volume date one file and splits a skewed date across tasks.
    """
    rebalanced_df = fact_df.hint("rebalance", "event_date")
    sorted_df = rebalanced_df.sortWithinPartitions("event_date", "event_type")
    return store.table(table_name, partition_by=["event_date"]).replace(sorted_df)


def _build_cleaned_view(dataset: Dataset, view_name: str) -> DataFrame:
    table, _ = PROJECTIONS[view_name]
    return project_view(view_name, CLEANERS[table](getattr(dataset, table)))


def run_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned user dimension."""
    return _build_cleaned_view(Dataset(spark, data_dir), "vw_dim_user")


def run_dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned campaign dimension."""
    return _build_cleaned_view(Dataset(spark, data_dir), "vw_dim_campaign")


def run_dim_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ad dimension."""
    return _build_cleaned_view(Dataset(spark, data_dir), "vw_dim_ad")


def run_fact_ad_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned event fact table with a derived event date."""
    return _build_cleaned_view(Dataset(spark, data_dir), "vw_fact_ad_event")


def run_publish_bi_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Publish the cleaned tables and the seven views, and list each view's row count and columns.

    They are registered as temp views. If ``database`` is set, they also persist in the catalog.
    """
    tables = clean_tables(Dataset(spark, data_dir).core)
    views = {name: spark.table(name) for name in register_views(tables)}
    if database:
        store = Store(spark, output_dir)
        store.replace_all(tables.by_name())
        publish_views(store, resolve_published_database(store, database))
    view_columns = [
        (name, ",".join(sorted(view.columns))) for name, view in views.items()
    ]
    columns_df = create_small_dataframe(
        spark, view_columns, "view_name STRING, column_names STRING"
    )
    return count_table_rows(views, "view_name").join(columns_df, "view_name")


def run_write_events_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw events partitioned by date, for efficient filtering by date and event type."""
    fact_df = project_view("vw_fact_ad_event", Dataset(spark, data_dir).ad_events)
    return write_partitioned_by_date(
        fact_df, Store(spark, output_dir), "events_by_date"
    )


def run_wide_event_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized event table with ad, campaign and user attributes for dashboards."""
    wide_df = wide_event_fact(clean_tables(Dataset(spark, data_dir).core))
    return write_partitioned_by_date(
        wide_df, Store(spark, output_dir), "wide_event_fact"
    )
