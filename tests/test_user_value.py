"""Tests for per-user revenue prediction, evaluated on a holdout month."""

from __future__ import annotations

from pathlib import Path

import pytest

from adtally.defaults import TRAINING_CUTOFF
from adtally.models import sql, user_value
from adtally.sources.dataset import Dataset
from tests.support import assert_matches_sql, to_tuples


def test_top_quintile_share_and_predicted_total_are_within_bounds(
    spark, sample_dir, store
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores_df = user_value.run_user_value_prediction(spark, data_dir, store.location)
    assert_matches_sql(scores_df.drop("predicted_value"), data_dir, sql.USER_VALUES)
    ranked_rows = sorted(to_tuples(scores_df), key=lambda row: (-row[2], row[0]))
    actuals = [float(row[1]) for row in ranked_rows]
    top_quintile_share = sum(actuals[: len(actuals) // 5]) / sum(actuals)
    assert top_quintile_share >= 0.45 and ranked_rows[-1][2] >= 0
    assert 1 / 1.5 < sum(row[2] for row in ranked_rows) / sum(actuals) < 1.5
    metrics = store.table("user_value_model_quality").read().first()
    assert metrics.top_fifth_share == pytest.approx(top_quintile_share, abs=0.01)


def test_saved_model_reproduces_scores_without_data_leakage(spark, awkward_dir, store):
    scores_df = user_value.run_user_value_prediction(spark, awkward_dir, store.location)
    dataset = Dataset(spark, awkward_dir)
    events_df = dataset.ad_events.filter("timestamp < '2026-04-01'")
    conversions_df = dataset.conversion_values.filter("recorded_at < '2026-04-01'")
    training_args = (dataset.users, events_df, conversions_df, TRAINING_CUTOFF)
    for model in (
        store.table("user_value_model").read(),
        user_value.train_value_model(*training_args),
    ):
        rescored_df = user_value.score_user_value(
            model, user_value.build_user_features(*training_args)
        )
        assert dict(to_tuples(rescored_df)) == pytest.approx(
            dict(to_tuples(scores_df.drop("actual_value")))
        )
