"""Actual campaign spend and conversion revenue.

A spend report holds a campaign's total spend for one day, and later reports supersede earlier
ones. Conversion entries are payments and refunds, which are summed to get the net value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.logic import first_match
from adtally.functions.metrics import (
    is_event_type,
    coalesce_zero,
    sum_counters,
    fill_null_counters,
)
from adtally.functions.times import event_date
from adtally.quality.cleaning import repair_budget
from adtally.reports.performance import aggregate_counters
from adtally.sources.dataset import Dataset

REPORT_ORDER = ("reported_at", "report_id")


def money(total: Column | str) -> Column:
    """Cast a monetary total to ``decimal(24,2)``, replacing null with 0.00."""
    return coalesce_zero(total).cast("decimal(24,2)")


def filter_complete_reports(reports: DataFrame) -> DataFrame:
    """Drop spend reports with a null campaign ID, date or amount."""
    return reports.dropna(subset=["campaign_id", "spend_date", "amount"])


def get_latest_daily_spend(reports: DataFrame) -> DataFrame:
    """Return the ``amount`` of the latest complete report per ``campaign_id, spend_date``."""
    latest_amount = F.max_by("amount", F.struct(*REPORT_ORDER)).alias("amount")
    return (
        filter_complete_reports(reports)
        .groupBy("campaign_id", "spend_date")
        .agg(latest_amount)
    )


def valued_conversions(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Return conversion events with their ``value`` net of refunds, null if there is no amount."""
    deduped_entries = (
        entries.select("entry_id", "event_id", "amount").dropna().distinct()
    )
    net_values = deduped_entries.groupBy("event_id").agg(F.sum("amount").alias("value"))
    return events.filter(is_event_type("conversion")).join(
        net_values, "event_id", "left"
    )


def campaign_return_on_spend(
    campaigns: DataFrame, ads: DataFrame, conversions: DataFrame, daily_spend: DataFrame
) -> DataFrame:
    """Compute ROAS per campaign from :func:`valued_conversions` and :func:`get_latest_daily_spend`."""
    count_cols = ["conversions", "valued_conversions"]
    revenue_by_campaign = (
        conversions.groupBy("ad_id")
        .agg(F.count("*"), F.count("value"), F.sum("value"))
        .toDF("ad_id", *count_cols, "revenue")
        .join(ads, "ad_id")
        .groupBy("campaign_id")
        .agg(*sum_counters([*count_cols, "revenue"]))
    )
    spend_by_campaign = daily_spend.groupBy("campaign_id").agg(
        F.sum("amount").alias("spend")
    )
    spend, revenue = money("spend"), money("revenue")
    return (
        campaigns.join(spend_by_campaign, "campaign_id", "left")
        .join(revenue_by_campaign, "campaign_id", "left")
        .select(
            "campaign_id",
            F.trim("name").alias("campaign_name"),
            spend.alias("spend"),
            *fill_null_counters(count_cols),
            revenue.alias("revenue"),
            money(revenue - spend).alias("net_return"),
            F.when(spend > 0, revenue.cast("double") / spend).alias("return_on_spend"),
            F.try_divide(spend.cast("double"), "conversions").alias(
                "cost_per_conversion"
            ),
        )
    )


def spend_delivery_check(
    campaigns: DataFrame, ads: DataFrame, events: DataFrame, daily_spend: DataFrame
) -> DataFrame:
    """Reconcile spend with impressions, adding a ``status`` per campaign ID and day with either."""
    impressions = events.filter(is_event_type("impression")).select(
        "*", event_date().alias("day")
    )
    ad_campaigns = ads.select("ad_id", "campaign_id").dropna()
    join_keys = ["campaign_id", "day"]
    delivered = aggregate_counters(
        ad_campaigns, impressions.dropna(subset="timestamp"), join_keys, ["impressions"]
    )
    billed = daily_spend.withColumnsRenamed({"spend_date": "day", "amount": "spend"})
    start = F.col("start_date")
    end = F.col("end_date")
    has_spend = F.col("spend") > 0
    is_outside_campaign = (
        start.isNotNull() & end.isNotNull() & ~F.col("day").between(start, end)
    )
    status_rules = {
        "no_campaign": F.col("is_known").isNull(),
        "unreported": F.col("spend").isNull(),
        "outside_campaign": has_spend & is_outside_campaign,
        "no_delivery": has_spend & F.col("impressions").isNull(),
        "ok": F.lit(True),
    }
    return (
        billed.join(delivered, join_keys, "full")
        .join(campaigns.withColumn("is_known", F.lit(True)), "campaign_id", "left")
        .select(
            *join_keys,
            "spend",
            *fill_null_counters(["impressions"]),
            first_match(status_rules).alias("status"),
        )
    )


def compute_budget_status(campaigns: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Compute each campaign's spend against budget and the first date cumulative spend exceeded it."""
    budgets = repair_budget(campaigns).select("campaign_id", "total_budget")
    cumulative_spend = F.sum("amount").over(
        Window.partitionBy("campaign_id").orderBy("spend_date")
    )
    remaining_budget = money(F.col("total_budget") - F.col("spend"))
    return (
        budgets.join(daily_spend, "campaign_id", "left")
        .withColumn(
            "over_on",
            F.when(cumulative_spend > F.col("total_budget"), F.col("spend_date")),
        )
        .groupBy(*budgets.columns)
        .agg(
            money(F.sum("amount")).alias("spend"),
            F.min("over_on").alias("first_over_date"),
        )
        .select(
            *budgets.columns,
            "spend",
            remaining_budget.alias("remaining_budget"),
            (remaining_budget < 0).alias("over_budget"),
            "first_over_date",
        )
    )


def run_campaign_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's conversion value, net of refunds, with its actual spend."""
    data = Dataset(spark, data_dir)
    conversions = valued_conversions(data.ad_events, data.conversion_values)
    daily_spend = get_latest_daily_spend(data.campaign_spend)
    return campaign_return_on_spend(data.campaigns, data.ads, conversions, daily_spend)


def run_spend_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days billed without impressions or outside the campaign, or with no spend report."""
    data = Dataset(spark, data_dir)
    daily_spend = get_latest_daily_spend(data.campaign_spend)
    return spend_delivery_check(data.campaigns, data.ads, data.ad_events, daily_spend)
