"""Multiplicative click rate model with per-group factors that are shrunk towards 1.

Factors are stored as tables rather than an in-memory vector, so the model scales to one factor per
user and ad.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.metrics import CTR_COUNTERS, sum_counters
from adtally.operators.joins import skew_safe_join, union_all
from adtally.operators.skew import is_broadcastable
from adtally.sources.scratch import materialize, create_small_dataframe
from adtally.sources.tables import Table

# The grouping columns for one set of factors. Null is treated as a value of its own.
Level = tuple[str, ...]

# Initial estimate and lower bound for the between-group variance of a level.
TYPICAL_VARIANCE, MIN_VARIANCE = 0.1, 0.005

# Predictions are clipped to [EPSILON, 1 - EPSILON].
EPSILON = 1e-6

_OVERALL = "overall"


@dataclass(frozen=True)
class RateModel:
    """An empirical Bayes gamma-Poisson model: an overall rate, and factors per level and group."""

    overall_rate: float
    factors: dict[Level, DataFrame]

    @classmethod
    def fit(cls, counts: DataFrame, levels: Sequence[Level]) -> RateModel:
        """Fit the model to a materialized DataFrame of ``impressions`` and ``clicks``.

        Each level is fitted to the residuals of the previous ones, so pass the coarsest first.
        """
        impressions, clicks = counts.agg(*sum_counters(CTR_COUNTERS)).first()
        overall_rate = (clicks + 1) / (impressions + 2)
        df = counts.withColumn("expected", F.col("impressions") * overall_rate)
        factors = {}
        for prev_level, level in pairwise([None, *levels]):
            if prev_level:
                df = _apply_factors(
                    df, "expected", prev_level, factors[prev_level], like=counts
                )
                # Later levels can afford to recompute a broadcast join, but not a shuffle.
                df = df if is_broadcastable(factors[prev_level]) else materialize(df)
            totals = df.groupBy(_group_hash(level)).agg(
                *sum_counters(["clicks", "expected"])
            )
            factors[level] = _estimate_shrunk_factors(materialize(totals))
        return cls(overall_rate, factors)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted rate as ``output_col``. Unseen groups get a factor of 1."""
        predictions = df.withColumn(output_col, F.lit(self.overall_rate))
        for level, factors in self.factors.items():
            predictions = _apply_factors(
                predictions, output_col, level, factors, like=df
            )
        clipped = F.least(F.greatest(output_col, F.lit(EPSILON)), F.lit(1 - EPSILON))
        return predictions.withColumn(output_col, clipped)

    def save(self, table: Table) -> None:
        """Overwrite ``table`` with the full model, as rows of ``group, factor, level``."""
        schema = "group BIGINT, factor DOUBLE, level STRING"
        overall_df = create_small_dataframe(
            table.spark, [(None, self.overall_rate, _OVERALL)], schema
        )
        level_dfs = [
            df.withColumn("level", _level_name(level))
            for level, df in self.factors.items()
        ]
        table.replace(union_all([overall_df, *level_dfs]))

    @classmethod
    def load(cls, table: Table, levels: Sequence[Level]) -> RateModel:
        """Load the model saved in ``table``."""
        model_df, level_col = table.read(), F.col("level")
        factors = {
            level: model_df.filter(level_col == _level_name(level)).drop("level")
            for level in levels
        }
        return cls(model_df.filter(level_col == _OVERALL).first().factor, factors)


def _group_hash(level: Level) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*level, *[F.col(name).isNull() for name in level]).alias("group")


def _level_name(level: Level) -> Column:
    return F.lit(",".join(level))


def _apply_factors(
    df: DataFrame, column: str, level: Level, factors: DataFrame, like: DataFrame
) -> DataFrame:
    """Multiply ``column`` by each row's factor; ``like`` holds the same rows before any join."""
    keyed_df = df.select("*", _group_hash(level))
    group_keys = like.select(_group_hash(level))
    joined = skew_safe_join(
        keyed_df,
        factors,
        "group",
        spread_by=F.struct(*like.columns),
        keys_like=group_keys,
    )
    scaled = F.col(column) * F.coalesce("factor", F.lit(1.0))
    return joined.withColumn(column, scaled).select(*df.columns)


def _estimate_shrunk_factors(totals: DataFrame) -> DataFrame:
    """Estimate each group's ratio of actual to expected clicks, shrinking sparse groups towards 1.

    The prior strength is the inverse of the between-group variance in excess of Poisson noise.
    """
    clicks = F.col("clicks")
    expected = F.col("expected")
    weight = F.pow(expected + 1 / TYPICAL_VARIANCE, -2)
    overdispersion = F.sum(weight * (F.pow(clicks - expected, 2) - expected))
    variance = totals.agg(
        F.try_divide(overdispersion, F.sum(weight * expected * expected))
    ).first()[0]
    prior_strength = 1 / max(variance or 0, MIN_VARIANCE)
    return totals.select(
        "group",
        ((clicks + prior_strength) / (expected + prior_strength)).alias("factor"),
    )
