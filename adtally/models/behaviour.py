"""Behavioural segmentation: k-means clustering of users by engagement volume and type."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import COUNTERS
from adtally.reports.performance import user_engagement
from adtally.session import execute_in_parallel
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store

NUM_SEGMENTS = 5
COUNT_COLUMNS = ("ads_seen", *COUNTERS)
FEATURES = tuple(f"log_{name}" for name in COUNT_COLUMNS)

# K-means only finds a local optimum, so keep the best of several restarts.
NUM_RESTARTS = 4
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def build_engagement_features(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per user with their log1p-transformed engagement counts."""
    log_counts = [
        F.log1p(count_col).alias(name)
        for count_col, name in zip(COUNT_COLUMNS, FEATURES, strict=True)
    ]
    return user_engagement(users, events).select("user_id", *log_counts)


def fit_centroids(
    features: DataFrame, segments: int = NUM_SEGMENTS
) -> list[list[float]]:
    """Fit k-means centroids on distinct points weighted by count, as most points are duplicates."""
    point_counts = materialize(features.groupBy(*FEATURES).count())
    sample_points = [
        list(point) for point in point_counts.drop("count").take(segments + 1)
    ]
    if len(sample_points) <= segments:
        return sorted(sample_points, key=sum) or [[0.0] * len(FEATURES)]
    training_df = point_counts.select(
        array_to_vector(F.array(*FEATURES)).alias("features"), "count"
    )
    # With fewer initialization steps than segments, extreme outliers could yield too few centroids.
    make_kmeans = partial(
        KMeans, k=segments, initSteps=segments, weightCol="count", tol=TOLERANCE
    )
    estimators = [
        make_kmeans(seed=seed, maxIter=MAX_ITERATIONS) for seed in range(NUM_RESTARTS)
    ]
    models = execute_in_parallel(
        features.sparkSession,
        *[partial(kmeans.fit, training_df) for kmeans in estimators],
    )
    # Restarts that reach the same optimum differ only by floating-point error; keep the first.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )


def assign_segments(
    features: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add a ``segment`` column with the index of each row's nearest centroid."""
    distances = [
        F.struct(
            _squared_distance(centroid).alias("gap"), F.lit(index).alias("segment")
        )
        for index, centroid in enumerate(centroids)
    ]
    return features.withColumn("segment", F.array_min(F.array(*distances))["segment"])


def _squared_distance(centroid: Sequence[float | Column]) -> Column:
    diffs = [
        F.col(name) - value for name, value in zip(FEATURES, centroid, strict=True)
    ]
    return reduce(operator.add, [diff * diff for diff in diffs])


def run_user_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster all users, numbering segments from least to most engaged, and save the centroids."""
    dataset = Dataset(spark, data_dir)
    features = materialize(build_engagement_features(dataset.users, dataset.ad_events))
    assignments = assign_segments(features, fit_centroids(features, segments))
    feature_means = F.struct(*[F.avg(name).alias(name) for name in FEATURES])
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("users"), feature_means.alias("centre")
    )
    centroids = Store(spark, output_dir).table("segment_centres").replace(centroids)
    distance = F.sqrt(_squared_distance([F.col("centre")[name] for name in FEATURES]))
    return assignments.join(F.broadcast(centroids), "segment").select(
        "user_id", "segment", distance.alias("distance")
    )
