"""Predict each user's conversion revenue for the next period."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.defaults import TRAINING_CUTOFF
from adtally.functions.metrics import is_event_type, coalesce_zero
from adtally.functions.times import in_time_range, timestamp_lit
from adtally.reports.money import money, valued_conversions
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize, scratch_scope, create_small_dataframe
from adtally.sources.tables import Store

PERIOD = timedelta(days=30)
LOOKBACK_PERIOD = 2 * PERIOD

FEATURES = ("events", "recent_events", "clicks", "conversions", "past_value")
MODEL_SCHEMA = "intercept DOUBLE, weights ARRAY<DOUBLE>, mean_value DOUBLE"

L2_PENALTY = 1e-4
MAX_ITERATIONS = 30


def build_user_features(
    users: DataFrame, events: DataFrame, conversion_values: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build log-transformed features for every user from the data available at ``cutoff``."""
    lookback_events = events.filter(
        in_time_range(since=cutoff - LOOKBACK_PERIOD, before=cutoff)
    )
    counts = lookback_events.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.count_if(in_time_range(since=cutoff - PERIOD / 2, before=cutoff)).alias(
            "recent_events"
        ),
        F.count_if(is_event_type("click")).alias("clicks"),
        F.count_if(is_event_type("conversion")).alias("conversions"),
    )
    past_values = sum_value_per_user(
        lookback_events, _filter_recorded_before(conversion_values, cutoff)
    ).toDF("user_id", "past_value")
    feature_cols = [
        F.log1p(F.greatest(name, F.lit(0))).alias(name) for name in FEATURES
    ]
    raw_features = users.join(counts, "user_id", "left").join(
        past_values, "user_id", "left"
    )
    return raw_features.select("user_id", *feature_cols)


def sum_value_per_user(events: DataFrame, conversion_values: DataFrame) -> DataFrame:
    """Return the total conversion ``value`` per ``user_id`` with a conversion in ``events``."""
    return (
        valued_conversions(events, conversion_values)
        .groupBy("user_id")
        .agg(F.sum("value").alias("value"))
    )


def train_value_model(
    users: DataFrame, events: DataFrame, conversion_values: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the last period before ``cutoff`` and return the model parameters as one row.

    A logistic regression estimates the probability that a user pays, which is multiplied by the
    mean value of paying users. Outlier purchases therefore affect the total but not the ranking.
    """
    label_events = events.filter(in_time_range(since=cutoff - PERIOD, before=cutoff))
    paying_users = sum_value_per_user(
        label_events, _filter_recorded_before(conversion_values, cutoff)
    ).filter("value > 0")
    model_params = (0.0, [0.0] * len(FEATURES), 0.0)
    with scratch_scope():
        training_df = materialize(
            build_user_features(users, events, conversion_values, cutoff - PERIOD)
            .join(paying_users, "user_id", "left")
            .groupBy(F.col("value").isNotNull().cast("int").alias("label"), *FEATURES)
            .agg(
                F.count("*").alias("users"),
                F.sum("value").cast("double").alias("value"),
            )
        )
        mean_value = (
            training_df.filter("label = 1")
            .agg(F.sum("value") / F.sum("users"))
            .first()[0]
        )
        if mean_value:
            assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
            lr_model = LogisticRegression(
                weightCol="users", regParam=L2_PENALTY, maxIter=MAX_ITERATIONS
            ).fit(assembler.transform(training_df))
            model_params = (
                lr_model.intercept,
                lr_model.coefficients.toArray().tolist(),
                mean_value,
            )
    return create_small_dataframe(users.sparkSession, [model_params], MODEL_SCHEMA)


def score_user_value(model: DataFrame, features: DataFrame) -> DataFrame:
    """Return ``user_id, predicted_value`` for each row from :func:`build_user_features`."""
    intercept, weights, mean_value = model.first()
    weighted_sum = sum(
        F.col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)
    )
    predicted_value = mean_value / (1 + F.exp(-intercept - weighted_sum))
    return features.select("user_id", predicted_value.alias("predicted_value"))


def evaluate_value_predictions(scores: DataFrame) -> DataFrame:
    """Return actual and predicted totals and the top predicted quintile's share of actual value."""
    actual_value = F.col("actual_value").cast("double")
    threshold = scores.agg(F.percentile_approx("predicted_value", 0.8)).scalar()
    top_quintile_value = F.sum(
        F.when(F.col("predicted_value") > F.col("cut"), actual_value)
    )
    return scores.withColumn("cut", threshold).agg(
        F.sum(actual_value).alias("actual_total"),
        F.sum("predicted_value").alias("predicted_total"),
        F.try_divide(coalesce_zero(top_quintile_value), F.sum(actual_value)).alias(
            "top_fifth_share"
        ),
    )


def _filter_recorded_before(
    conversion_values: DataFrame, cutoff: datetime
) -> DataFrame:
    return conversion_values.filter(F.col("recorded_at") < timestamp_lit(cutoff))


def run_user_value_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return each user's predicted and actual revenue for the 30 days from the cutoff."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    events = dataset.events_between(cutoff - PERIOD - LOOKBACK_PERIOD, cutoff + PERIOD)
    model_inputs = (dataset.users, events, dataset.conversion_values, cutoff)
    model = store.table("user_value_model").replace(train_value_model(*model_inputs))
    actuals = sum_value_per_user(
        dataset.events_between(cutoff, cutoff + PERIOD), dataset.conversion_values
    )
    scores = store.table("user_value_scores").replace(
        score_user_value(model, build_user_features(*model_inputs))
        .join(actuals, "user_id", "left")
        .select("user_id", money("value").alias("actual_value"), "predicted_value")
    )
    store.table("user_value_model_quality").replace(evaluate_value_predictions(scores))
    return scores
