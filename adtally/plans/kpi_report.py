"""Build the ten standard KPI reports in a single job."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.defaults import AS_OF
from adtally.functions.metrics import CTR_COUNTERS, count_events
from adtally.quality.cleaning import clean_tables
from adtally.reports import churn, kpis, segments
from adtally.reports.performance import roll_up_to_campaigns, with_counters
from adtally.schemas import CoreTables
from adtally.session import execute_in_parallel
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store


def build_standard_reports(tables: CoreTables, as_of: datetime) -> dict[str, DataFrame]:
    """Return the reports by name, sharing three event aggregations: by type, ad and user."""
    users, campaigns, ads, events = tables
    user_activity = events.groupBy("user_id").agg(
        *count_events(CTR_COUNTERS), F.max("timestamp").alias("last_event_time")
    )
    aggregates = (
        kpis.event_mix(events),
        with_counters(
            ads.select("ad_id", "campaign_id", "ad_platform"), events, "ad_id"
        ),
        users.drop("location", "interests").join(user_activity, "user_id", "left"),
    )
    event_mix, ad_metrics, user_metrics = execute_in_parallel(
        events.sparkSession, *[partial(materialize, df) for df in aggregates]
    )
    performance = roll_up_to_campaigns(campaigns, ad_metrics)
    return {
        "overall_totals": kpis.overall_totals(users, events),
        "overall_ctr": kpis.overall_ctr(event_mix),
        "event_mix": event_mix,
        "platform_engagement": kpis.platform_engagement(ad_metrics),
        "top_campaigns_by_impressions": kpis.get_top_campaigns(
            performance, "total_impressions"
        ),
        "top_campaigns_by_clicks": kpis.get_top_campaigns(performance, "total_clicks"),
        "campaign_cost_metrics": kpis.campaign_cost_metrics(performance),
        "country_engagement": segments.country_engagement(user_metrics),
        "age_group_engagement": segments.age_group_engagement(user_metrics),
        "churned_users": churn.churned_users(user_metrics, as_of),
    }


def run_kpi_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the ten standard reports and return the overall KPIs as a single row."""
    tables = clean_tables(Dataset(spark, data_dir).core)
    reports = Store(spark, output_dir).replace_all(
        build_standard_reports(tables, as_of)
    )
    totals = reports["overall_totals"]
    rates = reports["overall_ctr"]
    metrics = totals.unionByName(rates, allowMissingColumns=True)
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])
