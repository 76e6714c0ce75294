"""Campaign time-series reports.

All reports build on the daily summary, which has at most one row per campaign and day. Window
partitions are therefore bounded by the number of days, regardless of event volume.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.defaults import AS_OF
from adtally.functions.metrics import (
    CTR_COUNTERS,
    percent,
    risk_flag,
    fill_null_counters,
)
from adtally.functions.times import MICROSECOND
from adtally.quality.cleaning import repair_budget
from adtally.reports.summaries import compute_daily_campaign_performance
from adtally.sources.dataset import Dataset

# Length of the trailing baseline window, and the minimum deviation that counts as an anomaly.
BASELINE_DAYS = 28
ANOMALY_DEVIATIONS = 3

# Minimum sample sizes for anomaly detection: clicks, and active days in the baseline window.
MIN_CLICKS = 5
MIN_ACTIVE_DAYS = 7


def compute_budget_pacing(
    campaigns: DataFrame, daily_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Compare daily campaign performance with linear budget pacing, through ``cutoff_date``."""
    effective_end = F.least("end_date", F.lit(cutoff_date))
    date_spine = (
        repair_budget(campaigns)
        .filter(F.col("end_date").isNotNull() & (F.col("start_date") <= effective_end))
        .withColumn("day", F.explode(F.sequence("start_date", effective_end)))
    )
    elapsed_days = F.datediff("day", "start_date") + 1
    total_days = F.datediff("end_date", "start_date") + 1
    planned_spend = F.col("total_budget").cast("double") * elapsed_days / total_days
    cumulative_window = Window.partitionBy("campaign_id").orderBy("day")
    return (
        date_spine.select("campaign_id", "day", planned_spend.alias("planned_to_date"))
        .join(
            daily_df.withColumnRenamed("event_date", "day"),
            ["campaign_id", "day"],
            "left",
        )
        .select(
            "campaign_id", "day", *fill_null_counters(CTR_COUNTERS), "planned_to_date"
        )
        .withColumn("clicks_to_date", F.sum("clicks").over(cumulative_window))
        .select(
            "campaign_id",
            "day",
            *CTR_COUNTERS,
            "clicks_to_date",
            "planned_to_date",
            F.try_divide("planned_to_date", "clicks_to_date").alias(
                "cost_per_click_to_date"
            ),
        )
    )


def compute_rolling_campaign_ctr(daily_df: DataFrame) -> DataFrame:
    """Compute the rolling 7-day CTR and the previous 7 days' CTR per campaign and day."""
    date_window = Window.partitionBy("campaign_id").orderBy("day_number")

    def sum_7d(counter: str, lag_days: int = 0) -> Column:
        return F.sum(counter).over(date_window.rangeBetween(-lag_days - 6, -lag_days))

    return daily_df.withColumn("day_number", F.unix_date("event_date")).select(
        "campaign_id",
        "event_date",
        sum_7d("impressions").alias("impressions_7d"),
        sum_7d("clicks").alias("clicks_7d"),
        percent(sum_7d("clicks"), sum_7d("impressions")).alias("ctr_7d"),
        percent(sum_7d("clicks", 7), sum_7d("impressions", 7)).alias("ctr_previous_7d"),
    )


def build_campaign_risk_history(daily_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each campaign's risk level, based on its cumulative CTR.

    ``valid_to`` is the first day of the next period, and ``active_days`` counts days with events.
    """
    campaign_window = Window.partitionBy("campaign_id")
    date_window = campaign_window.orderBy("event_date")
    flag = risk_flag(
        F.sum("clicks").over(date_window), F.sum("impressions").over(date_window)
    )
    next_period_start = F.coalesce(
        F.lead("day_number").over(date_window), F.col("days") + 1
    )
    return (
        daily_df.select(
            "campaign_id",
            "event_date",
            flag["risk_level"].alias("risk_level"),
            F.row_number().over(date_window).alias("day_number"),
            F.count("*").over(campaign_window).alias("days"),
        )
        .withColumn("level_before", F.lag("risk_level").over(date_window))
        .filter(~F.col("risk_level").eqNullSafe(F.col("level_before")))
        .select(
            "campaign_id",
            F.col("event_date").alias("valid_from"),
            F.lead("event_date").over(date_window).alias("valid_to"),
            "risk_level",
            (next_period_start - F.col("day_number")).alias("active_days"),
        )
    )


def detect_campaign_click_anomalies(
    campaigns: DataFrame, daily_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Find days through ``cutoff_date`` whose clicks are outliers against the prior four weeks.

    ``measure`` identifies the baseline: average clicks per day (``volume``), or the baseline CTR
    applied to that day's impressions (``rate``). Days without events are also tested, but drops
    after the campaign ends are ignored. ``deviation`` uses a variance-stabilizing square root
    transform, so random noise has a standard deviation of about 1 for campaigns of any size.
    """
    campaign_window = Window.partitionBy("campaign_id")
    event_date = F.col("event_date")
    clicks = F.col("clicks")
    days_until_next = F.datediff(
        F.lead(event_date).over(campaign_window.orderBy(event_date)), event_date
    )
    gap_days = F.least(days_until_next - 1, F.lit(BASELINE_DAYS))
    is_active = F.col("offset") == 0
    gap_filled_df = (
        daily_df.withColumn("silent_days", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "silent_days")))
        .withColumns(
            {name: F.when(is_active, F.col(name)).otherwise(0) for name in CTR_COUNTERS}
        )
        .withColumn("event_date", F.date_add(event_date, "offset"))
        .filter(event_date <= cutoff_date)
    )
    baseline_window = campaign_window.orderBy(F.unix_date(event_date)).rangeBetween(
        -BASELINE_DAYS, -1
    )
    baseline_clicks = F.sum(clicks).over(baseline_window)
    history_days = F.least(
        F.datediff(event_date, F.min(event_date).over(campaign_window)),
        F.lit(BASELINE_DAYS),
    )
    baseline_ctr = F.try_divide(
        baseline_clicks, F.sum("impressions").over(baseline_window)
    )
    expected_by_measure = F.create_map(
        *(F.lit("volume"), F.try_divide(baseline_clicks, history_days)),
        *(F.lit("rate"), baseline_ctr * F.col("impressions")),
    )
    has_baseline = F.count_if(is_active).over(baseline_window) >= MIN_ACTIVE_DAYS
    has_baseline &= baseline_clicks >= MIN_CLICKS
    has_ended = F.col("end_date").isNotNull() & (
        event_date > F.greatest("start_date", "end_date")
    )
    key_columns = ["campaign_id", "event_date"]
    return (
        gap_filled_df.withColumn(
            "expectations", F.when(has_baseline, expected_by_measure)
        )
        .select(
            *key_columns,
            *CTR_COUNTERS,
            F.explode("expectations").alias("measure", "expected_clicks"),
        )
        .withColumn("deviation", 2 * (F.sqrt(clicks) - F.sqrt("expected_clicks")))
        .filter(F.greatest(clicks, "expected_clicks") >= MIN_CLICKS)
        .filter(F.abs("deviation") >= ANOMALY_DEVIATIONS)
        .join(campaigns.select("campaign_id", "start_date", "end_date"), "campaign_id")
        .filter((F.col("deviation") > 0) | ~has_ended)
        .drop("start_date", "end_date")
    )


def _load_daily_performance(dataset: Dataset) -> DataFrame:
    return compute_daily_campaign_performance(
        dataset.campaigns, dataset.ads, dataset.ad_events
    )


def run_budget_pacing(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each campaign's budget pacing for every day that began before the as-of time."""
    dataset = Dataset(spark, data_dir)
    return compute_budget_pacing(
        dataset.campaigns,
        _load_daily_performance(dataset),
        (as_of - MICROSECOND).date(),
    )


def run_rolling_campaign_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's rolling 7-day click-through rate alongside the previous week's."""
    return compute_rolling_campaign_ctr(
        _load_daily_performance(Dataset(spark, data_dir))
    )


def run_campaign_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history of each campaign's risk level changes."""
    return build_campaign_risk_history(
        _load_daily_performance(Dataset(spark, data_dir))
    )


def run_campaign_click_anomalies(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect spikes and drops in campaign clicks on complete days before the as-of time."""
    dataset = Dataset(spark, data_dir)
    return detect_campaign_click_anomalies(
        dataset.campaigns,
        _load_daily_performance(dataset),
        as_of.date() - timedelta(days=1),
    )
