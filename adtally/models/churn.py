"""Churn prediction: the probability that a recently active user becomes inactive."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.defaults import CHURN_DAYS, TRAINING_CUTOFF
from adtally.functions.metrics import coalesce_zero
from adtally.functions.times import (
    MICROSECOND,
    in_time_range,
    timestamp_lit,
    seconds_between,
)
from adtally.models.evaluation import evaluate_predictions
from adtally.session import execute_in_parallel
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize, create_small_dataframe
from adtally.sources.tables import Store

PERIOD = timedelta(days=CHURN_DAYS)

# Lookback windows, in days before the cutoff, over which active days are counted.
LOOKBACK_DAYS = (7, 14, CHURN_DAYS, 2 * CHURN_DAYS)

FEATURES = (
    "silence",
    "overdue",
    "events",
    *[f"active_in_{days}" for days in LOOKBACK_DAYS],
)

# Precision of a Gaussian prior on the weights (L2 penalty); its effect shrinks with more examples.
SHRINKAGE = 2.0
MAX_ITERATIONS = 30


def build_churn_examples(
    users: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build point-in-time features for users who were active in the period before ``cutoff``.

    The ``churned`` label is true if they had no event in the period after. No feature uses data
    from the cutoff onward.
    """
    event_time = F.col("timestamp")
    days_ago = F.col("days_ago")
    seconds_ago = seconds_between(event_time, timestamp_lit(cutoff - MICROSECOND))
    whole_days_ago = F.floor(seconds_ago / timedelta(days=1).total_seconds())
    # A user's events at or after the cutoff are grouped into one row with a null days_ago.
    daily_counts = (
        events.filter(
            in_time_range(
                since=cutoff - timedelta(max(LOOKBACK_DAYS)), before=cutoff + PERIOD
            )
        )
        .groupBy(
            "user_id",
            F.when(in_time_range(before=cutoff), whole_days_ago).alias("days_ago"),
        )
        .count()
    )
    feature_exprs = {
        "silence": F.min(days_ago),
        "overdue": F.min(days_ago) * F.count(days_ago) / max(LOOKBACK_DAYS),
        "events": coalesce_zero(F.sum(F.when(days_ago.isNotNull(), F.col("count")))),
        **{f"active_in_{days}": F.count_if(days_ago < days) for days in LOOKBACK_DAYS},
    }
    return (
        daily_counts.groupBy("user_id")
        .agg(
            F.every(days_ago.isNotNull()).alias("churned"),
            *[F.log1p(expr).alias(name) for name, expr in feature_exprs.items()],
        )
        .filter(F.col(f"active_in_{CHURN_DAYS}") > 0)
        .join(users, "user_id", "left_semi")
    )


def train_churn_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression, aggregating identical examples into one weighted row."""
    # One all-zero example per class keeps the fit well defined when a class is missing.
    dummy_examples = create_small_dataframe(
        examples.sparkSession, [(0, 1), (1, 1)], "label INT, count BIGINT"
    )
    training_df = materialize(
        examples.groupBy(F.col("churned").cast("int").alias("label"), *FEATURES)
        .count()
        .unionByName(dummy_examples, allowMissingColumns=True)
        .fillna(0)
    )
    classifier = LogisticRegression(
        weightCol="count",
        regParam=SHRINKAGE / training_df.agg(F.sum("count")).first()[0],
        maxIter=MAX_ITERATIONS,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, classifier]).fit(training_df)


def score_churn(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return ``user_id, churned, churn_probability`` for each example."""
    probability = vector_to_array(F.col("probability"))[1].alias("churn_probability")
    return model.transform(examples).select("user_id", "churned", probability)


def save_churn_model(model: PipelineModel, store: Store) -> None:
    """Save the model to a new directory, then record its path in the ``churn_model`` table."""
    model_path = f"{store.location}/models/churn-{uuid.uuid4().hex}"
    model.save(model_path)
    store.table("churn_model").replace(
        create_small_dataframe(store.spark, [[model_path]], "location STRING")
    )


def load_churn_model(store: Store) -> PipelineModel:
    """Load the most recently saved churn model."""
    return PipelineModel.load(store.table("churn_model").read().first().location)


def run_churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the churn model, and score the users who were active before the cutoff.

    Training examples are built as of one period earlier, so all of their labels are known by the
    cutoff.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    events = dataset.events_between(
        cutoff - PERIOD - timedelta(max(LOOKBACK_DAYS)), cutoff + PERIOD
    )
    model = train_churn_model(
        build_churn_examples(dataset.users, events, cutoff - PERIOD)
    )
    test_examples = build_churn_examples(dataset.users, events, cutoff)
    scores, _ = execute_in_parallel(
        spark,
        lambda: store.table("churn_scores").replace(score_churn(model, test_examples)),
        lambda: save_churn_model(model, store),
    )
    metrics = evaluate_predictions(scores, "churned", "churn_probability")
    store.table("churn_model_quality").replace(metrics)
    return scores
