"""Evaluation metrics for binary classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.sources.scratch import create_small_dataframe

# Probabilities are ranked in this many equal-width bins to avoid a global sort.
NUM_BINS = 10_000


def evaluate_predictions(
    scores: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of ``examples, observed_share, mean_probability, area_under_roc``."""
    bins = scores.groupBy(F.floor(F.col(probability_col) * NUM_BINS)).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col)), F.sum(probability_col)
    )
    positives = negatives = prob_sum = concordant_pairs = 0
    for _, bin_positives, bin_negatives, bin_prob_sum in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        prob_sum = prob_sum + bin_prob_sum

    num_examples = positives + negatives
    metrics = (
        num_examples,
        _safe_divide(positives, num_examples),
        _safe_divide(prob_sum, num_examples),
        _safe_divide(concordant_pairs, positives * negatives),
    )
    schema = "examples LONG, observed_share DOUBLE, mean_probability DOUBLE, area_under_roc DOUBLE"
    return create_small_dataframe(scores.sparkSession, [metrics], schema)


def _safe_divide(numerator: float, denominator: int) -> float | None:
    return numerator / denominator if denominator else None
