"""Click prediction: the probability that an impression is clicked."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.audience.response import CLICK_WINDOW, label_impressions
from adtally.audience.targeting import with_targeting_matches
from adtally.defaults import AS_OF, TRAINING_CUTOFF
from adtally.functions.times import daypart_name, in_time_range
from adtally.models.evaluation import evaluate_predictions
from adtally.models.rate_model import RateModel
from adtally.session import execute_in_parallel
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store

# Feature groups of the click model, ordered from coarsest to most granular.
LEVELS = (
    ("daypart",),
    ("age_group", "interest_match"),
    ("ad_platform", "ad_type"),
    ("campaign_id",),
    ("ad_id",),
    ("user_id",),
)
FEATURES = tuple(name for level in LEVELS for name in level)


def click_examples(users: DataFrame, ads: DataFrame, events: DataFrame) -> DataFrame:
    """Return labelled impressions of known users and ads, with the click model's features."""
    examples = with_targeting_matches(
        label_impressions(events), users, ads, keys_like=events
    )
    examples = examples.withColumn("daypart", daypart_name(F.col("timestamp")))
    return examples.select("event_id", "timestamp", "clicked", *FEATURES)


def train_click_model(examples: DataFrame, store: Store) -> RateModel:
    """Fit the model and save it to the ``click_model`` table."""
    counts = examples.groupBy(*FEATURES).agg(
        F.count("*").alias("impressions"), F.count_if("clicked").alias("clicks")
    )
    model = RateModel.fit(materialize(counts), LEVELS)
    model.save(store.table("click_model", partition_by=["level"]))
    return model


def load_click_model(store: Store) -> RateModel:
    """Load the saved model, whose ``predict`` scores :func:`click_examples` without retraining."""
    return RateModel.load(store.table("click_model"), LEVELS)


def run_click_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train and save the click model, and score every impression in ``[cutoff, as_of)``."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    train_events = dataset.ad_events.filter(in_time_range(before=cutoff))
    test_events = dataset.ad_events.filter(
        in_time_range(since=cutoff, before=as_of + CLICK_WINDOW)
    )
    build_examples = partial(click_examples, dataset.users, dataset.ads)
    model, test_examples = execute_in_parallel(
        spark,
        lambda: train_click_model(build_examples(train_events), store),
        lambda: materialize(
            build_examples(test_events).filter(in_time_range(before=as_of))
        ),
    )
    eval_cols = ("clicked", "click_probability")
    scores = model.predict(test_examples, "click_probability").select(
        "event_id", *eval_cols
    )
    scores = store.table("click_scores").replace(scores)
    store.table("click_model_quality").replace(evaluate_predictions(scores, *eval_cols))
    return scores
