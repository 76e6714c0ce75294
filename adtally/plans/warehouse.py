"""Build a warehouse from the four CSV inputs and refresh its published outputs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.defaults import AS_OF, FEED_AS_OF
from adtally.functions.metrics import coalesce_zero, fill_null_counters
from adtally.ingest.loaders import parse_delivery
from adtally.operators.joins import union_all
from adtally.plans.quality_report import check_quality
from adtally.quality.cleaning import CLEANERS, clean_tables
from adtally.quality.constraints import check_primary_key, enforce_constraints
from adtally.reports import summaries
from adtally.reports.performance import campaign_performance
from adtally.reports.star_schema import publish_views, register_views
from adtally.schemas import PRIMARY_KEYS, CoreTables
from adtally.session import execute_in_parallel
from adtally.sources.catalog import resolve_published_database
from adtally.sources.csv_lines import malformed_lines, typed_rows
from adtally.sources.dataset import Dataset, get_core_table
from adtally.sources.scratch import materialize, scratch_scope
from adtally.sources.tables import Store


def load_core_tables(dataset: Dataset, store: Store) -> CoreTables:
    """Parse, check and clean the CSV inputs, enforce constraints, and return the stored tables."""
    spark = store.spark
    parse_tasks = [partial(parse_delivery, dataset, table) for table in PRIMARY_KEYS]
    parsed = CoreTables(*execute_in_parallel(spark, *parse_tasks))
    incoming = CoreTables(*map(typed_rows, parsed))
    malformed = CoreTables(*map(malformed_lines, parsed))

    def write_quality_reports() -> None:
        store.section("malformed").replace_all(malformed.by_name())
        store.table("data_quality_report").replace(
            check_quality(incoming, "import", store)
        )

    def write_core_tables() -> CoreTables:
        valid, invalid = enforce_constraints(
            _check_primary_keys(clean_tables(incoming)), store
        )
        tables_by_status = {
            "data_lines": parsed,
            "malformed": malformed,
            "rejected": invalid,
            "stored": valid,
        }
        store.table("line_accounting").replace(_reconcile_line_counts(tables_by_status))
        return valid

    return execute_in_parallel(spark, write_core_tables, write_quality_reports)[0]


def publish_summaries(
    tables: CoreTables, as_of: datetime, store: Store, database: str | None = None
) -> DataFrame:
    """Publish the views, daily summary, export and risk flags; return an overview per campaign.

    Views are registered in the current session and also published to ``database``, which defaults
    to the database the store was previously published to, if any.
    """
    if database := resolve_published_database(store, database):
        publish_views(store, database)
    register_views(tables)
    _, campaigns, ads, events = tables

    def publish_daily_summary(daily_counts: DataFrame) -> DataFrame:
        daily_summary = summaries.write_daily_summary(
            daily_counts.filter("event_date IS NOT NULL"), store
        )
        daily_summary.createOrReplaceTempView(summaries.DAILY_SUMMARY)
        summaries.export_daily_csv(daily_summary, store)
        return daily_summary.groupBy("campaign_id").agg(
            F.count("*").alias("summary_days")
        )

    def publish_risk_flags(daily_counts: DataFrame) -> DataFrame:
        performance = campaign_performance(campaigns, ads, daily_counts, counted=True)
        totals = store.table("campaign_performance").replace(performance)
        # Point the view at the stored totals so later queries avoid a full scan of the events.
        totals.createOrReplaceTempView("vw_campaign_performance")
        risk_flags = summaries.refresh_campaign_risk(totals, as_of, store)
        risk_flags.createOrReplaceTempView(summaries.RISK_FLAGS)
        return totals.join(risk_flags, "campaign_id")

    with scratch_scope():
        # Scan the events once for both summaries; only the totals include null-timestamp events.
        daily_counts = summaries.compute_daily_campaign_performance(
            campaigns, ads, events, with_undated=True
        )
        daily_counts = materialize(daily_counts)
        publish_tasks = partial(publish_daily_summary, daily_counts), partial(
            publish_risk_flags, daily_counts
        )
        day_counts, totals_with_risk = execute_in_parallel(store.spark, *publish_tasks)
    return totals_with_risk.join(day_counts, "campaign_id", "left").select(
        "campaign_id",
        "campaign_name",
        "total_budget",
        "total_ads",
        "total_impressions",
        "total_clicks",
        coalesce_zero("summary_days").alias("summary_days"),
        "risk_level",
    )


def run_build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Build the warehouse from CSV: cleaned tables, views, daily summary, export and risk flags.

    Every output is fully overwritten, so an interrupted run is safe to retry. If ``database`` is
    set, the tables, views and summaries are also registered in the catalog.
    """
    store = Store(spark, output_dir)
    with scratch_scope():
        tables = load_core_tables(Dataset(spark, data_dir), store)
    return publish_summaries(tables, as_of, store, database)


def open_warehouse(dataset: Dataset, store: Store) -> CoreTables:
    """Return the core tables in ``store``, initializing missing ones from cleaned ``dataset`` rows."""

    def initialize_table(table: str) -> None:
        get_core_table(store, table).replace(CLEANERS[table](getattr(dataset, table)))

    warehouse = Dataset(store.spark, store.location)
    missing_tables = [
        table for table in PRIMARY_KEYS if not store.table(table).exists()
    ]
    execute_in_parallel(
        store.spark, *[partial(initialize_table, table) for table in missing_tables]
    )
    return warehouse.core


def run_refresh_published_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = FEED_AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Rebuild a warehouse's summaries from its own tables and refresh its published views.

    ``output_dir`` is the warehouse; ``data_dir``, which may be the same path, is only used to
    initialize missing tables. Each view is replaced atomically, so it stays readable if the job
    fails. Returns per-campaign metrics read back from those views, as a dashboard would see them.
    """
    store = Store(spark, output_dir)
    publish_summaries(
        open_warehouse(Dataset(spark, data_dir), store), as_of, store, database
    )
    agg_exprs = {
        "summary_days": F.count("*"),
        "summary_impressions": F.sum("impressions"),
        "summary_clicks": F.sum("clicks"),
    }
    daily_by_campaign = spark.table(summaries.DAILY_SUMMARY).groupBy("campaign_id")
    return (
        spark.table("vw_campaign_performance")
        .join(
            daily_by_campaign.agg(
                *[expr.alias(name) for name, expr in agg_exprs.items()]
            ),
            "campaign_id",
            "left",
        )
        .select(
            "campaign_id",
            "total_impressions",
            "total_clicks",
            *fill_null_counters(list(agg_exprs)),
        )
        .join(spark.table(summaries.RISK_FLAGS), "campaign_id")
    )


def _check_primary_keys(cleaned_tables: CoreTables) -> CoreTables:
    """Drop rows that are exact duplicates after cleaning, then flag null or duplicate keys."""

    def check_table(table: str, df: DataFrame) -> DataFrame:
        return check_primary_key(df, PRIMARY_KEYS[table])

    check_tasks = [
        partial(check_table, table, df)
        for table, df in cleaned_tables.by_name().items()
    ]
    return CoreTables(
        *execute_in_parallel(cleaned_tables.users.sparkSession, *check_tasks)
    )


def _reconcile_line_counts(tables_by_status: Mapping[str, CoreTables]) -> DataFrame:
    """Count each table's data lines that were malformed, rejected, stored or dropped as duplicates."""
    line_statuses = union_all(
        df.select(F.lit(table).alias("table_name"), F.lit(status).alias("fate"))
        for status, tables in tables_by_status.items()
        for table, df in tables.by_name().items()
    )
    duplicate_count = (
        F.col("data_lines") - F.col("malformed") - F.col("rejected") - F.col("stored")
    )
    return (
        line_statuses.groupBy("table_name")
        .agg(
            *[
                F.count_if(F.col("fate") == status).alias(status)
                for status in tables_by_status
            ]
        )
        .withColumn("copies", duplicate_count)
    )
