"""Top-K campaign recommendations for each engaged user.

Every user belongs to three groups: the user alone, their peer group, and all users. Peers are users
with the same highest-affinity campaign. A campaign's score is its highest mean interest across the
three groups. Campaigns are ranked once per group, and a user's best campaigns are always near the
top of one of these rankings, so the exact top five are found without a cross join of users and
campaigns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.audience.reach import get_user_campaign_events
from adtally.defaults import AS_OF, TRAINING_CUTOFF
from adtally.functions.metrics import is_event_type, coalesce_zero
from adtally.functions.times import MICROSECOND, event_date, in_time_range
from adtally.operators.joins import skew_safe_join, union_all
from adtally.operators.timeline import RowNumber, Timeline
from adtally.schemas import CoreTables
from adtally.session import execute_in_parallel
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store

TOP_K = 5
ENGAGEMENT_TYPES = ("click", "like", "share", "conversion")

# Passive events get a tenth of an engagement's weight. All weights decay with a two-week half-life.
PASSIVE_WEIGHT = 0.1
HALF_LIFE_DAYS = 14

GLOBAL_PEER_GROUP = "everyone"

# Decimal sums do not depend on row order, which keeps ties between scores deterministic.
EXACT_DECIMAL_TYPE = "decimal(18,12)"


def build_user_campaign_history(tables: CoreTables, cutoff: datetime) -> DataFrame:
    """Return an ``engaged`` flag and a 0-1 ``interest`` score per known user and campaign."""
    events = tables.ad_events.filter(in_time_range(before=cutoff))
    is_engagement = F.coalesce(is_event_type(*ENGAGEMENT_TYPES), F.lit(False))
    time_decay = F.pow(
        0.5, F.datediff(F.lit(cutoff.date()), event_date()) / HALF_LIFE_DAYS
    )
    weight = (F.when(is_engagement, 1.0).otherwise(PASSIVE_WEIGHT) * time_decay).cast(
        EXACT_DECIMAL_TYPE
    )
    interactions = (
        get_user_campaign_events(tables.campaigns, tables.ads, events)
        .groupBy("user_id", "campaign_id")
        .agg(
            F.max(is_engagement).alias("engaged"),
            (-F.expm1(-F.sum(weight))).alias("interest"),
        )
    )
    return skew_safe_join(
        interactions,
        tables.users,
        "user_id",
        "left_semi",
        spread_by="campaign_id",
        keys_like=events,
    )


def assign_peer_groups(history: DataFrame) -> DataFrame:
    """Assign each user a peer group (``circle``) based on their highest-affinity campaign.

    Affinity is the user's interest, down-weighted for campaigns with large audiences.
    """
    audience_sizes = history.groupBy("campaign_id").agg(F.count("*").alias("audience"))
    affinity = F.sqrt("interest") / F.log1p("audience")
    return (
        skew_safe_join(
            history, audience_sizes, "campaign_id", "inner", spread_by="user_id"
        )
        .groupBy("user_id")
        .agg(
            F.max(F.struct(affinity, "campaign_id"))["campaign_id"]
            .cast("string")
            .alias("circle")
        )
    )


def recommend(history: DataFrame, running_campaigns: DataFrame) -> DataFrame:
    """Return each engaged user's top running campaigns, excluding those already engaged with.

    The output columns are ``user_id, place, campaign_id, score``.
    """
    peer_groups = materialize(assign_peer_groups(history))
    memberships = peer_groups.withColumn(
        "circle", F.explode(F.array("circle", F.lit(GLOBAL_PEER_GROUP)))
    )
    group_sizes = memberships.groupBy("circle").agg(F.count("*").alias("members"))
    running_history = _filter_to_running_campaigns(running_campaigns, history)
    totals = (
        skew_safe_join(
            running_history, memberships, "user_id", "inner", spread_by="campaign_id"
        )
        .unionByName(
            running_campaigns.withColumn("circle", F.lit(GLOBAL_PEER_GROUP)),
            allowMissingColumns=True,
        )
        .groupBy("circle", "campaign_id")
        .agg(
            coalesce_zero(F.sum(F.col("interest").cast(EXACT_DECIMAL_TYPE)))
            .cast("double")
            .alias("interest")
        )
    )
    scores = skew_safe_join(
        totals, group_sizes, "circle", spread_by="campaign_id", keys_like=memberships
    )
    scores = scores.withColumn("score", F.col("interest") / (F.col("members") + 1))
    personal_scores = running_history.select(
        "user_id", "campaign_id", F.col("interest").alias("score")
    )
    return _rank_unengaged_campaigns(
        history, running_campaigns, scores, memberships, personal_scores
    )


def most_popular(history: DataFrame, running_campaigns: DataFrame) -> DataFrame:
    """Rank campaigns by number of engaged users, as a popularity baseline for :func:`recommend`."""
    global_group = F.lit(GLOBAL_PEER_GROUP).alias("circle")
    engaged_user_counts = history.filter("engaged").groupBy("campaign_id").count()
    scores = running_campaigns.join(engaged_user_counts, "campaign_id", "left").select(
        global_group,
        "campaign_id",
        coalesce_zero("count").cast("double").alias("score"),
    )
    return _rank_unengaged_campaigns(
        history,
        running_campaigns,
        scores,
        history.select("user_id", global_group).distinct(),
    )


def count_hits(rankings: dict[str, DataFrame], engagements: DataFrame) -> DataFrame:
    """Count each ranking's recommendations and hits (those the user later engaged with)."""
    join_keys = ["user_id", "campaign_id"]
    hits = engagements.select(*join_keys, F.lit(True).alias("hit")).distinct()
    return (
        union_all(
            df.withColumn("ranking", F.lit(name)) for name, df in rankings.items()
        )
        .join(hits, join_keys, "left")
        .groupBy("ranking")
        .agg(F.count("*").alias("recommendations"), F.count("hit").alias("hits"))
    )


def _filter_to_running_campaigns(
    running_campaigns: DataFrame, history: DataFrame
) -> DataFrame:
    return skew_safe_join(
        history, running_campaigns, "campaign_id", "left_semi", spread_by="user_id"
    )


def _rank_unengaged_campaigns(
    history: DataFrame,
    running_campaigns: DataFrame,
    scores: DataFrame,
    memberships: DataFrame,
    *personal_scores: DataFrame,
) -> DataFrame:
    """Return the top campaigns from each engaged user's groups that the user has not engaged with.

    Candidates are taken from each group's ranking to a depth of ``TOP_K`` plus the user's number of
    excluded campaigns, so that enough remain after the anti join.
    """
    rankings = scores.select(
        "circle", "campaign_id", "score", (-F.col("score")).alias("descending")
    )
    rankings = Timeline.of(
        materialize(rankings), ["circle"], ["descending", "campaign_id"]
    )
    rankings = rankings.measure(rank=RowNumber()).rows

    engaged = history.filter("engaged")
    exclusions = _filter_to_running_campaigns(running_campaigns, engaged).withColumn(
        "skips", F.lit(True)
    )
    user_depths = (
        engaged.unionByName(exclusions, allowMissingColumns=True)
        .groupBy("user_id")
        .agg((F.count("skips") + TOP_K).alias("depth"))
    )
    rank_lookups = user_depths.join(memberships, "user_id").withColumn(
        "rank", F.explode(F.sequence(F.lit(1), "depth"))
    )
    candidates = [
        skew_safe_join(
            rank_lookups, rankings, ["circle", "rank"], "inner", spread_by="user_id"
        )
    ]
    candidates += [
        skew_safe_join(df, user_depths, "user_id", "left_semi", spread_by="campaign_id")
        for df in personal_scores
    ]
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "campaign_id")
    return (
        union_all(df.select("user_id", "campaign_id", "score") for df in candidates)
        .groupBy("user_id", "campaign_id")
        .agg(F.max("score").alias("score"))
        .join(engaged, ["user_id", "campaign_id"], "left_anti")
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("place"),
            "campaign_id",
            "score",
        )
        .filter(F.col("place") <= TOP_K)
    )


def run_campaign_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Recommend five campaigns running between ``cutoff`` and ``as_of`` to each engaged user.

    Also writes hit counts over that period for the recommendations and the popularity baseline.
    """
    tables = Dataset(spark, data_dir).core
    store = Store(spark, output_dir)
    first_day = cutoff.date()
    last_day = (as_of - MICROSECOND).date()
    is_running = (F.col("start_date") <= last_day) & (F.col("end_date") >= first_day)
    running_campaigns = tables.campaigns.filter(is_running).select("campaign_id")
    history = materialize(build_user_campaign_history(tables, cutoff))
    recommendations, baseline = execute_in_parallel(
        spark,
        lambda: store.table("campaign_recommendations").replace(
            recommend(history, running_campaigns)
        ),
        lambda: materialize(most_popular(history, running_campaigns)),
    )
    is_holdout_engagement = in_time_range(since=cutoff, before=as_of) & is_event_type(
        *ENGAGEMENT_TYPES
    )
    holdout_events = tables.ad_events.filter(is_holdout_engagement)
    engagements = get_user_campaign_events(tables.campaigns, tables.ads, holdout_events)
    hits = count_hits(
        {"recommended": recommendations, "most_popular": baseline}, engagements
    )
    store.table("recommendation_hits").replace(hits)
    return recommendations
