"""Short-term forecast of daily impressions per campaign."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.defaults import AS_OF
from adtally.functions.metrics import is_event_type, coalesce_zero
from adtally.reports.summaries import compute_daily_campaign_performance
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize

HORIZON = timedelta(days=7)
FIRST_DAY = (AS_OF - HORIZON).date()
HALF_LIFE_DAYS = 10

# Lookback window for estimating levels. Given the half-life, older days would weigh at most 2%.
HISTORY_DAYS = 56


def forecast_impressions(
    campaigns: DataFrame,
    daily_counts: DataFrame,
    first_day: date,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return ``campaign_id, day, forecast`` over the horizon for campaigns with past impressions.

    The forecast is the campaign's exponentially weighted level over the days it ran, multiplied by
    a weekday seasonality factor estimated across all campaigns. It is 0 outside the campaign's
    schedule. Data from ``first_day`` onward is not used.
    """
    day = F.col("day")
    start_date = F.col("start_date")
    end_date = F.col("end_date")
    history = daily_counts.withColumnRenamed("event_date", "day").filter(
        day < first_day
    )
    history = history.filter(F.col("impressions") > 0)
    history_start = first_day - timedelta(days=history_days)
    is_recent = day >= history_start
    weekday_factor = _weekday_seasonality(history.filter(is_recent))[F.weekday(day)]
    decay_weight = F.pow(0.5, F.datediff(F.lit(first_day), day) / HALF_LIFE_DAYS)

    # Swapped start and end dates still define the schedule; a null date leaves that side unbounded.
    is_swapped = F.coalesce(start_date > end_date, F.lit(False))
    in_schedule = F.when(is_swapped, day.between(end_date, start_date)).otherwise(
        day.between(start_date, end_date)
    )
    is_running = F.coalesce(in_schedule, F.lit(True))

    weighted_totals = history.groupBy("campaign_id").agg(
        F.min(day).alias("first_seen"),
        F.sum(F.when(is_recent, decay_weight * F.col("impressions"))).alias(
            "delivered"
        ),
    )
    exposure_start = F.greatest("first_seen", F.lit(history_start))
    levels = (
        weighted_totals.join(campaigns, "campaign_id")
        .withColumn("day", _explode_date_range(exposure_start, first_day))
        .groupBy("campaign_id", start_date, end_date, "delivered")
        .agg(F.sum(F.when(is_running, decay_weight * weekday_factor)).alias("exposure"))
        .withColumn("level", coalesce_zero(F.try_divide("delivered", "exposure")))
    )
    forecast = F.when(is_running, F.col("level") * weekday_factor).otherwise(0.0)
    return levels.withColumn(
        "day", _explode_date_range(F.lit(first_day), first_day + HORIZON)
    ).select("campaign_id", day, forecast.alias("forecast"))


def _explode_date_range(start: Column, end: date) -> Column:
    """Generate one row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.explode(F.sequence(start, F.lit(end - timedelta(days=1))))


def _weekday_seasonality(daily_counts: DataFrame) -> Column:
    """Return an array of each weekday's impressions relative to an average day, Monday first."""
    daily_mean = F.sum("impressions") / F.count_distinct("day")
    weekday_means = dict(
        daily_counts.groupBy(F.weekday("day")).agg(daily_mean).collect()
    )
    overall_mean = (
        sum(weekday_means.values()) / len(weekday_means) if weekday_means else 1.0
    )
    return F.lit(
        [
            weekday_means.get(weekday, overall_mean) / overall_mean
            for weekday in range(7)
        ]
    )


def run_impression_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Forecast a week of daily impressions per campaign, alongside the actuals logged so far."""
    dataset = Dataset(spark, data_dir)
    horizon_end = datetime.combine(first_day + HORIZON, time.min)
    impressions = dataset.events_between(None, horizon_end).filter(
        is_event_type("impression")
    )
    daily_counts = compute_daily_campaign_performance(
        dataset.campaigns, dataset.ads, impressions
    )
    daily_counts = materialize(
        daily_counts.select("campaign_id", "event_date", "impressions")
    )
    actual = coalesce_zero("impressions").alias("actual_impressions")
    return (
        forecast_impressions(dataset.campaigns, daily_counts, first_day, history_days)
        .join(
            daily_counts.withColumnRenamed("event_date", "day"),
            ["campaign_id", "day"],
            "left",
        )
        .select("campaign_id", "day", actual, "forecast")
    )
