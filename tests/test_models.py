"""Model tests on held-out data: models must beat naive baselines without leaking future data."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adtally.audience.sql import CLICK_BURST_USERS
from adtally.defaults import TRAINING_CUTOFF
from adtally.functions.sql import (
    CAMPAIGN_EVENTS,
    CTR_COUNTERS,
    select_counters,
    percent,
)
from adtally.models import (
    behaviour,
    churn,
    clicks,
    forecast,
    invalid_traffic,
    recommendations,
    smoothing,
    sql,
)
from adtally.reports.sql import USER_ENGAGEMENT
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import create_small_dataframe
from adtally.sources.tables import Store
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    bag,
    make_events,
    to_tuples,
    write_tables,
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def query_duckdb_as_pandas(data_dir, query) -> pd.DataFrame:
    return query_duckdb(data_dir, query).to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Return a cached runner that runs a job on the sample data and returns (result, store)."""

    @cache
    def run(job):
        store = Store(spark, str(tmp_path_factory.mktemp("model")))
        return job(spark, sample_dir, store.location), store

    return run


@pytest.fixture
def cut_off(sample_dir, tmp_path):
    """Return a function that copies the sample data, keeping only events before a cutoff date."""

    def write_truncated_dataset(cutoff_date):
        queries = {name: f"FROM {name}" for name in ("users", "campaigns", "ads")}
        queries["ad_events"] = f"FROM ad_events WHERE timestamp < '{cutoff_date}'"
        tables = {
            name: query_duckdb(sample_dir, query).to_pylist()
            for name, query in queries.items()
        }
        return write_tables(tmp_path, **tables)

    return write_truncated_dataset


parametrize_classifiers = pytest.mark.parametrize(
    "job, name, labels, least_area",
    [
        (clicks.run_click_prediction, "click", sql.CLICK_LABELS, 0.58),
        (churn.run_churn_prediction, "churn", sql.CHURN_LABELS, 0.65),
    ],
    ids=["click", "churn"],
)


@parametrize_classifiers
def test_classifier_meets_min_auc_and_is_calibrated(
    trained, sample_dir, job, name, labels, least_area
):
    scores, store = trained(job)
    assert_matches_sql(scores.drop(f"{name}_probability"), sample_dir, labels)
    _, label, probability = (column for _, column in to_pandas(scores).items())
    assert probability.between(0, 1).all()
    assert area_under_roc(label, probability) >= least_area
    assert 1 / 1.5 <= probability.mean() / label.mean() <= 1.5

    expected_metrics = (
        len(label),
        label.mean(),
        probability.mean(),
        area_under_roc(label, probability),
    )
    (reported_metrics,) = to_tuples(store.table(f"{name}_model_quality").read())
    assert reported_metrics == pytest.approx(expected_metrics, abs=1e-3)


@parametrize_classifiers
def test_classifier_scores_edge_case_rows(
    spark, awkward_dir, at_scale, job, name, labels, least_area
):
    scores = job(spark, awkward_dir)
    assert_matches_sql(scores.drop(f"{name}_probability"), awkward_dir, labels)
    assert to_pandas(scores)[f"{name}_probability"].between(0, 1).all()


def test_click_model_saved_at_cutoff_reproduces_scores(
    spark, trained, sample_dir, cut_off, store
):
    clicks.run_click_prediction(spark, cut_off("2026-04-01"), store.location)
    dataset = Dataset(spark, sample_dir)
    april_events = dataset.ad_events.filter(
        "timestamp >= '2026-04-01' AND timestamp < '2026-05-01'"
    )
    non_click_events = april_events.filter("event_type NOT ILIKE '%click%'")
    examples = clicks.click_examples(dataset.users, dataset.ads, non_click_events)
    rescored = (
        clicks.load_click_model(store).predict(examples, "p").select("event_id", "p")
    )
    scores, _ = trained(clicks.run_click_prediction)
    assert dict(to_tuples(rescored)) == pytest.approx(
        dict(to_tuples(scores.drop("clicked"))), abs=1e-9
    )


def test_churn_model_saved_at_cutoff_reproduces_scores(spark, trained, cut_off, store):
    dataset = Dataset(spark, cut_off("2026-04-01"))
    churn.run_churn_prediction(spark, dataset.location, store.location)
    examples = churn.build_churn_examples(
        dataset.users, dataset.ad_events, TRAINING_CUTOFF
    )
    rescored = churn.score_churn(churn.load_churn_model(store), examples).drop(
        "churned"
    )
    scores, _ = trained(churn.run_churn_prediction)
    assert dict(to_tuples(rescored)) == pytest.approx(
        dict(to_tuples(scores.drop("churned"))), abs=1e-9
    )


def test_churn_windows_include_start_and_exclude_end(spark, tmp_path):
    times_by_user = {
        "too early": ["2026-03-01 23:59:59"],
        "first moment": ["2026-03-02", "2026-05-01"],
        "last moment": ["2026-03-31 23:59:59.999999", "2026-04-01"],
        "too late": ["2026-04-01"],
    }
    events = make_events(
        *[
            (1, user, time, None)
            for user in times_by_user
            for time in times_by_user[user]
        ]
    )
    users = [{"user_id": user} for user in times_by_user]
    dataset = Dataset(spark, write_tables(tmp_path, users=users, ad_events=events))
    examples = churn.build_churn_examples(
        dataset.users, dataset.ad_events, TRAINING_CUTOFF
    )
    labels = dict(to_tuples(examples.select("user_id", "churned")))
    assert labels == {"first moment": True, "last moment": False}


def test_smoothed_ctr_beats_raw_and_global_ctr(spark, sample_dir, cut_off):
    result = to_pandas(smoothing.run_smoothed_ad_ctr(spark, sample_dir))
    counts = query_duckdb_as_pandas(sample_dir, sql.AD_COUNTS_AROUND_CUTOFF)
    ads = counts.merge(result, on=["ad_id", "impressions", "clicks"])
    assert len(ads) == len(result) == len(counts)
    assert ads.estimated_ctr.between(0, 1, inclusive="neither").all()
    eval_ads = ads[(ads.impressions > 0) & (ads.later_impressions > 0)]

    def loss(predicted_ctr):
        errors = predicted_ctr - eval_ads.later_clicks / eval_ads.later_impressions
        return (eval_ads.later_impressions * errors**2).sum()

    assert loss(eval_ads.estimated_ctr) < loss(eval_ads.clicks / eval_ads.impressions)
    assert loss(eval_ads.estimated_ctr) < loss(ads.clicks.sum() / ads.impressions.sum())
    pre_cutoff_result = to_pandas(
        smoothing.run_smoothed_ad_ctr(spark, cut_off("2026-04-01"))
    )
    assert np.allclose(
        pre_cutoff_result.sort_values("ad_id"), result.sort_values("ad_id"), rtol=1e-9
    )


def test_smoothed_ctr_stays_below_one_when_clicks_exceed_impressions(spark, tmp_path):
    events = make_events(
        *[(1, None, "2026-01-01", "Click")] * 9, (1, None, "2026-01-01", "Impression")
    )
    data_dir = write_tables(
        tmp_path, ads=[{"ad_id": 1}, {"ad_id": 2}], ad_events=events
    )
    rates = to_pandas(smoothing.run_smoothed_ad_ctr(spark, data_dir)).estimated_ctr
    assert len(rates) == 2 and rates.between(0, 1, inclusive="neither").all()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, cut_off):
    result = to_pandas(forecast.run_impression_forecast(spark, sample_dir))
    holdout = query_duckdb_as_pandas(sample_dir, sql.FORECAST_WEEK_IMPRESSIONS).merge(
        result
    )
    errors = (
        holdout[["forecast", "week_before"]]
        .sub(holdout.actual_impressions, axis=0)
        .abs()
        .sum()
    )
    assert len(holdout) == len(result) and errors.forecast < errors.week_before

    pre_cutoff_result = to_pandas(
        forecast.run_impression_forecast(spark, cut_off("2026-04-24"))
    )
    merged = result.merge(pre_cutoff_result, "outer", on=["campaign_id", "day"])
    assert np.allclose(merged.forecast_x, merged.forecast_y, rtol=1e-9)


def test_forecast_handles_edge_case_schedules(spark, awkward_dir, at_scale):
    result = forecast.run_impression_forecast(spark, awkward_dir)
    expected_sql = (
        f"SELECT * EXCLUDE (week_before) FROM ({sql.FORECAST_WEEK_IMPRESSIONS})"
    )
    assert_matches_sql(result.drop("forecast"), awkward_dir, expected_sql)
    assert to_pandas(result).forecast.between(0, 1000).all()


def compute_best_kmeans_cost(points: np.ndarray, starts: int) -> float:
    """Return the lowest sum of squared distances over `starts` randomly initialised k-means runs."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(starts):
        centroids = rng.choice(unique_points, behaviour.NUM_SEGMENTS, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segments_converge_to_low_cost_clusters(trained, sample_dir):
    segments, store = trained(behaviour.run_user_segments)
    users = query_duckdb_as_pandas(sample_dir, USER_ENGAGEMENT).merge(
        to_pandas(segments), "outer", on="user_id"
    )
    points = np.log1p(users[list(behaviour.COUNT_COLUMNS)].astype(float))
    centroids = points.groupby(users.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(distances[np.arange(len(users)), users.segment], users.distance)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.97
    assert (users.distance**2).sum() <= 1.25 * compute_best_kmeans_cost(
        points.to_numpy(), starts=20
    )
    segment_sizes = store.table("segment_centres").read().select("segment", "users")
    assert dict(to_tuples(segment_sizes)) == users.segment.value_counts().to_dict()


def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tmp_path):
    users = [{"user_id": user_id} for user_id in "abc"]
    data_dir = write_tables(
        tmp_path, users=users, ad_events=make_events((1, "c", None, "Like"))
    )
    result = to_tuples(behaviour.run_user_segments(spark, data_dir))
    assert sorted(result) == [("a", 0, 0.0), ("b", 0, 0.0), ("c", 1, 0.0)]


def test_recommendations_beat_popularity_baseline(spark, trained, sample_dir, cut_off):
    engagements = query_duckdb_as_pandas(sample_dir, sql.ENGAGEMENTS_AROUND_CUTOFF)
    train = engagements[~engagements.is_later]
    holdout = engagements[engagements.is_later]
    popularity = train.campaign_id.value_counts()
    active_campaigns = sorted(
        query_duckdb_as_pandas(sample_dir, sql.RUNNING_CAMPAIGNS).campaign_id,
        key=lambda id_: (-popularity.get(id_, 0), id_),
    )
    candidates = {
        user: [
            campaign
            for campaign in active_campaigns
            if campaign not in engaged_campaigns
        ]
        for user, engaged_campaigns in train.groupby("user_id")
        .campaign_id.agg(set)
        .items()
    }
    result, store = trained(recommendations.run_campaign_recommendations)
    recommended = (
        to_pandas(result)
        .sort_values("place")
        .groupby("user_id")
        .campaign_id.agg(list)
        .to_dict()
    )
    assert recommended.keys() == candidates.keys()
    assert all(
        len(set(recommended[user]) & set(candidates[user]))
        == len(recommended[user])
        == 5
        for user in recommended
    )

    def count_hits(rankings):
        pairs = zip(holdout.user_id, holdout.campaign_id, strict=True)
        return sum(campaign in rankings.get(user, [])[:5] for user, campaign in pairs)

    assert count_hits(recommended) > count_hits(candidates)
    reported_hits = store.table("recommendation_hits").read().select("ranking", "hits")
    assert dict(to_tuples(reported_hits)) == {
        "recommended": count_hits(recommended),
        "most_popular": count_hits(candidates),
    }
    pre_cutoff_result = recommendations.run_campaign_recommendations(
        spark, cut_off("2026-04-01")
    )
    assert bag(pre_cutoff_result) == bag(result)


def test_recommendations_match_brute_force_scoring(spark, at_scale):
    rng = random.Random(0)
    active_campaigns = range(3, 22)
    history = {
        (f"u{user}", campaign): (user == 0 or rng.random() < 0.4, rng.randint(1, 8) / 8)
        for user in range(30)
        for campaign in rng.sample(range(20), rng.randint(1, 7) if user else 20)
    }
    schema = "user_id STRING, campaign_id BIGINT, engaged BOOLEAN, interest DOUBLE"
    history_df = create_small_dataframe(
        spark, [pair + values for pair, values in history.items()], schema
    )
    group_by_user = dict(to_tuples(recommendations.assign_peer_groups(history_df)))

    def score(user, campaign):
        def sum_interest(users):
            return sum(
                history.get((member, campaign), (False, 0))[1] for member in users
            )

        groups = [
            [
                peer
                for peer in group_by_user
                if group_by_user[peer] == group_by_user[user]
            ],
            group_by_user,
        ]
        return max(
            sum_interest([user]),
            *[sum_interest(users) / (len(users) + 1) for users in groups],
        )

    engaged_pairs = {pair for pair, (has_engaged, _) in history.items() if has_engaged}
    expected = []
    for user in {user for user, _ in engaged_pairs}:
        ranked = sorted(
            (-score(user, id_), id_)
            for id_ in active_campaigns
            if (user, id_) not in engaged_pairs
        )
        expected += [
            (user, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(ranked[:5], 1)
        ]
    result = recommendations.recommend(
        history_df,
        create_small_dataframe(spark, zip(active_campaigns), "campaign_id BIGINT"),
    )
    assert bag(result) == bag(expected)


def test_suspect_users_match_click_burst_users(spark, sample_dir):
    scores = invalid_traffic.run_invalid_traffic_scores(spark, sample_dir)
    suspects = to_pandas(scores.filter("is_suspect"))
    assert (
        set(suspects.user_id)
        == set(query_duckdb_as_pandas(sample_dir, CLICK_BURST_USERS).user_id)
        != set()
    )
    events = Dataset(spark, sample_dir).ad_events
    valid_events = invalid_traffic.filter_invalid_traffic(events, scores)
    assert valid_events.count() == events.count() - suspects.events.sum()


def test_campaign_metrics_break_out_suspect_traffic(spark, sample_dir):
    expected_sql = f"""
        WITH everyone AS (SELECT campaign_id, {CTR_COUNTERS} FROM {CAMPAIGN_EVENTS} GROUP BY 1),
        suspects AS (
            SELECT campaign_id, {select_counters("impressions", "clicks", prefix="suspect_")}
            FROM {CAMPAIGN_EVENTS} SEMI JOIN ({CLICK_BURST_USERS}) USING (user_id) GROUP BY 1
        )
        SELECT *, {percent("clicks - suspect_clicks", "(impressions - suspect_impressions)")}
                      AS valid_ctr_percent
        FROM everyone JOIN suspects USING (campaign_id)"""
    result = invalid_traffic.run_campaign_valid_traffic(spark, sample_dir)
    metrics = result.drop("ctr_percent", "risk_level", "valid_risk_level")
    assert_matches_sql(metrics, sample_dir, expected_sql)


def test_flags_bot_but_not_high_volume_user(spark, tmp_path):
    normal_events = [
        (1, f"u{n}", f"2026-01-{day:02}", "Impression")
        for n in range(60)
        for day in range(1, 2 + n % 9)
    ]
    high_volume_events = [
        (1, "busy", f"2026-01-{1 + n // 20:02} 10:{n % 20:02}", "Impression")
        for n in range(300)
    ]
    bot_events = [
        (None, "script", f"2026-01-01 03:00:{second:02}", "Click")
        for second in range(40)
    ]
    events = make_events(
        *normal_events,
        *high_volume_events,
        *bot_events,
        (1, "", None, None),
        (1, None, None, "Click"),
    )
    scores = invalid_traffic.run_invalid_traffic_scores(
        spark, write_tables(tmp_path, ad_events=events)
    )
    assert scores.filter(F.col("score") >= 0).count() == 63
    assert to_tuples(scores.filter("is_suspect").select("user_id")) == [("script",)]
