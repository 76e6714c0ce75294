"""Replay the ad change log.

Each edit contains the full updated row, so a null sets the column to null. Edits are applied in
``changed_at``, then ``update_id`` order. Delivery is at-least-once, so edits are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import (
    count_events,
    ctr_percent,
    coalesce_zero,
    sum_counters,
)
from adtally.functions.text import label
from adtally.functions.times import event_date
from adtally.operators.joins import skew_safe_join
from adtally.operators.timeline import (
    Following,
    Previous,
    RowNumber,
    Timeline,
    as_of_join,
)
from adtally.schemas import AD_ATTRIBUTES
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store, Table

EDIT_ORDER = ("changed_at", "update_id")


def apply_ad_updates(ads: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each ad's latest edit, and add its ``edits`` count and ``last_changed_at``."""
    latest_edits = (
        updates.distinct()
        .groupBy("ad_id")
        .agg(
            F.max_by(F.struct(*AD_ATTRIBUTES), F.struct(*EDIT_ORDER)).alias("latest"),
            F.count("*").alias("edits"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    return (
        ads.join(latest_edits, "ad_id", "left")
        .withColumn("latest", F.coalesce("latest", F.struct(*AD_ATTRIBUTES)))
        .select(
            "ad_id",
            "latest.*",
            coalesce_zero("edits").alias("edits"),
            "last_changed_at",
        )
    )


def build_audit_records(ads: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one audit record per edit of a known ad, with the old and new platform."""
    stored_ads = ads.select("ad_id", F.struct("ad_platform").alias("stored"))
    edits = updates.select("ad_id", *EDIT_ORDER, "changed_by", "ad_platform").distinct()
    timeline = Timeline.of(edits, ["ad_id"], EDIT_ORDER)
    edits = timeline.measure(edited=Previous(F.struct("ad_platform"))).rows
    old_platform = F.coalesce("edited", "stored")["ad_platform"]
    # The audit message is null if either platform is null.
    details = F.concat(
        F.lit("Old platform="), old_platform, F.lit(", New platform="), "ad_platform"
    )
    return skew_safe_join(
        edits, stored_ads, "ad_id", "inner", spread_by="update_id", keys_like=updates
    ).select(
        "update_id",
        F.lit("ads").alias("entity_name"),
        F.col("ad_id").cast("string").alias("entity_id"),
        F.lit("UPDATE").alias("action"),
        "changed_by",
        "changed_at",
        details.alias("details"),
    )


def append_to_audit_log(records: DataFrame, audit_log: Table) -> DataFrame:
    """Append records not yet in ``audit_log``, continuing its ID sequence in chronological order."""
    last_id = 0
    if audit_log.exists():
        existing_records = audit_log.read()
        last_id = existing_records.agg(coalesce_zero(F.max("audit_id"))).first()[0]
        records = records.join(existing_records, "update_id", "left_anti")
    timeline = Timeline.of(materialize(records), ["entity_name"], EDIT_ORDER)
    numbered = timeline.measure(number=RowNumber()).rows
    audit_log.append(
        numbered.select((F.col("number") + last_id).alias("audit_id"), *records.columns)
    )
    return audit_log.read()


def ad_history(ads: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per ad version, with ``valid_from`` and ``valid_to``.

    The stored row is version 1. No-op edits do not create a version. If several edits of an ad
    share a timestamp, only the last is kept, so no validity period is empty.
    """
    attributes = F.struct(*AD_ATTRIBUTES)
    stored_ads = ads.select(
        "ad_id", attributes.alias("values"), F.lit(False).alias("is_edit")
    )
    edits = (
        skew_safe_join(updates, ads, "ad_id", "left_semi", spread_by="update_id")
        .groupBy("ad_id", F.col("changed_at").alias("valid_from"))
        .agg(
            F.max_by(attributes, "update_id").alias("values"),
            F.lit(True).alias("is_edit"),
        )
    )
    states = stored_ads.unionByName(edits, allowMissingColumns=True)
    versions = (
        Timeline.of(states, ["ad_id"], ["is_edit", "valid_from"])
        .measure(before=Previous(F.col("values")))
        .filter(~F.col("values").eqNullSafe(F.col("before")))
        .measure(version=RowNumber(), valid_to=Following(F.col("valid_from")))
    )
    return versions.rows.select(
        "ad_id", F.col("version").cast("int"), "values.*", "valid_from", "valid_to"
    )


def platform_engagement_as_of(
    ads: DataFrame, updates: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate engagement by each ad's platform at event time, skipping null timestamps.

    Exact timestamps only matter on days when the ad was edited. On other days, events are
    pre-aggregated to one row per ad and day before the as-of join with the edits.
    """
    edits = updates.select(
        "ad_id", F.col("changed_at").alias("timestamp"), "update_id", "ad_platform"
    )
    edit_days = edits.select(
        "ad_id", event_date(), F.lit(True).alias("was_edited")
    ).distinct()
    dated_events = events.filter(F.col("timestamp").isNotNull()).select(
        "*", event_date()
    )
    time_bucket = F.when(F.col("was_edited"), F.col("timestamp")).otherwise(
        F.col("event_date").cast("timestamp_ntz")
    )
    event_counts = materialize(
        skew_safe_join(dated_events, edit_days, ["ad_id", "event_date"])
        .groupBy("ad_id", time_bucket.alias("timestamp"))
        .agg(*count_events())
    )
    matched = as_of_join(event_counts, edits, ["ad_id"], tie_break="update_id")
    stored_ads = ads.select("ad_id", "ad_platform")
    platform = F.when(F.col("match").isNull(), F.col("ad_platform")).otherwise(
        F.col("match.ad_platform")
    )
    return (
        skew_safe_join(
            matched,
            stored_ads,
            "ad_id",
            "inner",
            spread_by="timestamp",
            keys_like=event_counts,
        )
        .groupBy(label(platform).alias("ad_platform"))
        .agg(*sum_counters())
        .select("*", ctr_percent())
    )


def run_apply_ad_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ads with their latest values, and quarantine edits of unknown ads."""
    dataset = Dataset(spark, data_dir)
    unmatched_updates = skew_safe_join(
        dataset.ad_updates, dataset.ads, "ad_id", "left_anti", spread_by="update_id"
    )
    outputs = {
        "ads": apply_ad_updates(dataset.ads, dataset.ad_updates),
        "rejected/ad_updates": unmatched_updates.distinct().withColumn(
            "reason", F.lit("unknown_ad")
        ),
    }
    return Store(spark, output_dir).replace_all(outputs)["ads"]


def run_audit_ad_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append ad edits to the audit log, and return the full log."""
    dataset = Dataset(spark, data_dir)
    records = build_audit_records(dataset.ads, dataset.ad_updates)
    return append_to_audit_log(records, Store(spark, output_dir).table("audit_log"))


def run_ad_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 ad dimension with each version's validity period."""
    dataset = Dataset(spark, data_dir)
    versions = ad_history(dataset.ads, dataset.ad_updates)
    return Store(spark, output_dir).table("ad_history").replace(versions)


def run_platform_engagement_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement by each ad's platform at event time."""
    dataset = Dataset(spark, data_dir)
    return platform_engagement_as_of(dataset.ads, dataset.ad_updates, dataset.ad_events)
