"""Document quality scoring that combines a text classifier with a site-level prior.

Scores follow a hierarchical model: documents are nested in paths, and paths in hosts. The three
variance components are estimated from the corpus by the method of moments, following Jewell's
hierarchical credibility model. They control how far a sparse path is shrunk towards its host mean,
and a sparse host towards the corpus mean. With no variance between sites, the score depends only on
the classifier.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import coalesce_zero
from adtally.llm.columns import url_host, url_path
from adtally.llm.corpus import Corpus, held_out, sample_labels
from adtally.llm.frames import staged
from adtally.llm.quality_signals import measure, ratio_columns
from adtally.operators.joins import skew_safe_join
from adtally.sources.scratch import materialize

SAMPLE_SIZE = 100_000
MIN_SCORE = 0.5

_SITE = ["host", "path"]
_RIDGE = 1.0
_NEWTON_STEPS = 30

# Probabilities are clipped to [margin, 1 - margin] before they are combined. The site margin is
# wider so that a confident document score can outweigh even the worst site prior.
_DOCUMENT_MARGIN = 1e-9
_SITE_MARGIN = 0.01


class VarianceComponents(NamedTuple):
    """The corpus mean score and the variances at the host, path and document levels."""

    mean: float
    hosts: float
    paths: float
    documents: float


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    sites: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the :func:`shrink_by_site` columns and a ``kept`` flag for each row of ``docs``.

    The classifier is a logistic regression on full-text quality signals, fitted on at most
    ``sample_size`` documents with a ``quality`` label. Without labels it predicts 0.5, so all rows
    are kept at the default threshold. ``sites`` has columns ``doc_id, host, path``; if an id has
    several sites, the lexicographically first is used. Rows with a null id or no site are grouped
    under an empty host and path. Null text is treated as empty, and duplicate rows each count.
    """
    site = F.struct(*[F.coalesce(name, F.lit("")).alias(name) for name in _SITE])
    sites = sites.groupBy("doc_id").agg(F.min(site).alias("site"))
    with staged(docs.sparkSession) as materialize_result:
        # Skip the most expensive signal; vocabulary size also captures repetition.
        signals = materialize(measure(docs).drop("n_repeat_words"))
        score = _fit_classifier(signals, sample_labels(labels, "quality", sample_size))
        scored = signals.select("doc_id", score.alias("document_score"))
        scored = scored.join(sites, "doc_id", "left").select(
            "doc_id",
            *[F.coalesce(F.col("site")[name], F.lit("")).alias(name) for name in _SITE],
            "document_score",
        )
        adjusted = shrink_by_site(materialize(scored))
        return materialize_result(
            adjusted.withColumn("kept", F.col("score") >= min_score)
        )


def shrink_by_site(scored: DataFrame) -> DataFrame:
    """Add ``host_quality``, ``path_quality`` and the site-adjusted ``score`` to each document.

    ``scored`` has columns ``doc_id, host, path, document_score``; only ``doc_id`` may be null.
    ``host_quality`` is the posterior mean of the host. ``path_quality`` is the leave-one-out
    posterior mean of the path, given the host's other documents, so no document is counted twice.
    ``score`` is the document score with ``path_quality`` replacing the corpus mean as its prior.
    """
    doc_score = F.col("document_score")
    paths = materialize(
        scored.groupBy(*_SITE).agg(
            F.count("*").cast("double").alias("n"),
            F.avg(doc_score).alias("mean"),
            (F.var_pop(doc_score) * F.count("*")).alias("squares"),
        )
    )
    model = _estimate_variances(paths)
    paths = _with_precision(paths, model.paths, model.documents)

    def host_posterior(
        precision: Column, weighted_sum: Column
    ) -> tuple[Column, Column]:
        normalizer = 1 + model.hosts * precision
        return (
            model.mean + model.hosts * weighted_sum
        ) / normalizer, model.hosts / normalizer

    host_quality, _ = host_posterior(F.col("host_precision"), F.col("host_sum"))
    loo_host_mean, loo_host_var = host_posterior(
        F.col("host_precision") - F.col("precision"),
        F.col("host_sum") - F.col("precision") * F.col("mean"),
    )
    variance_ratio = (model.paths + loo_host_var) / model.documents
    loo_count = F.col("n") - 1
    loo_sum = F.col("n") * F.col("mean") - doc_score
    path_quality = (loo_host_mean + variance_ratio * loo_sum) / (
        1 + variance_ratio * loo_count
    )
    shift = _log_odds(path_quality, _SITE_MARGIN) - _log_odds(
        F.lit(model.mean), _SITE_MARGIN
    )
    sites = materialize(
        skew_safe_join(paths, _aggregate_by_host(paths), "host", spread_by="path")
    )
    return skew_safe_join(scored, sites, _SITE, spread_by="doc_id").select(
        *scored.columns,
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
        _probability(_log_odds(doc_score, _DOCUMENT_MARGIN) + shift).alias("score"),
    )


def _estimate_variances(paths: DataFrame) -> VarianceComponents:
    """Estimate each level's variance as its dispersion minus the part lower levels explain."""
    n, mean = F.col("n"), F.col("mean")
    per_host = paths.groupBy("host").agg(
        F.sum(n).alias("count"),
        F.sum(n * mean).alias("total"),
        F.sum("squares").alias("squares"),
        F.sum(n - 1).alias("freedom"),
        *_dispersion_aggregates(n, mean),
    )
    totals = per_host.agg(
        *[coalesce_zero(F.sum(name)) for name in per_host.columns[1:]]
    )
    count, total, ss_within, dof_within, ss_between, dof_between, scale = totals.first()
    doc_var = max(ss_within / max(dof_within, 1), 1e-6)
    path_var = (
        max((ss_between - dof_between * doc_var) / scale, 0.0) if dof_between else 0.0
    )

    hosts = _aggregate_by_host(_with_precision(paths, path_var, doc_var))
    precision = F.col("host_precision")
    ss_between, dof_between, scale = hosts.agg(
        *_dispersion_aggregates(precision, F.col("host_sum") / precision)
    ).first()
    host_var = max((ss_between - dof_between) / scale, 0.0) if dof_between > 0 else 0.0
    return VarianceComponents(
        total / count if count else 0.5, host_var, path_var, doc_var
    )


def _dispersion_aggregates(weight: Column, value: Column) -> list[Column]:
    """Return the weighted sum of squared deviations, degrees of freedom and effective weight."""
    total = F.sum(weight)
    return [
        (F.sum(weight * value**2) - F.sum(weight * value) ** 2 / total).alias("spread"),
        (F.count("*") - 1).alias("parts"),
        (total - F.sum(weight**2) / total).alias("scale"),
    ]


def _with_precision(paths: DataFrame, path_var: float, documents: float) -> DataFrame:
    """Add the ``precision`` (inverse variance) of each path mean as an estimate of its host mean.

    ``path_var`` is the between-path variance and ``documents`` is the within-path variance.
    """
    return paths.withColumn("precision", 1 / (path_var + documents / F.col("n")))


def _aggregate_by_host(paths: DataFrame) -> DataFrame:
    return paths.groupBy("host").agg(
        F.sum("precision").alias("host_precision"),
        F.sum(F.col("precision") * F.col("mean")).alias("host_sum"),
    )


def _log_odds(probability: Column, margin: float) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(margin)), F.lit(1 - margin))
    return -F.log(1 / clipped - 1)


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_classifier(signals: DataFrame, sample: DataFrame) -> Column:
    """Fit a ridge logistic regression on the bounded sample and return a P(label = 1) column."""
    ratios = [
        ratio
        for name, ratio in ratio_columns().items()
        if name != "repeated_word_share"
    ]
    features = [F.log1p(coalesce_zero(value)) for value in ["n_words", *ratios]]
    examples = (
        signals.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(
            *[
                F.max(feature).alias(f"feature_{i}")
                for i, feature in enumerate(features)
            ]
        )
        .toArrow()
        .sort_by("doc_id")
    )
    if not examples.num_rows:
        return F.lit(0.5)
    _, labels, *columns = (column.to_numpy() for column in examples.columns)
    values = np.column_stack(columns)
    means = values.mean(axis=0)
    scales = np.maximum(values.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(values)), (values - means) / scales])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * fitted * (1 - fitted)) @ design + _RIDGE * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, design.T @ (labels - fitted) - _RIDGE * weights
        )
    coefs = weights[1:] / scales
    terms = [
        feature * coef for feature, coef in zip(features, coefs.tolist(), strict=True)
    ]
    return _probability(sum(terms, F.lit(float(weights[0] - coefs @ means))))


def get_document_sites(corpus: Corpus) -> DataFrame:
    """Return each document's URL host and top-level directory.

    Documents without a URL fall back to their source and language.
    """
    top_level_dir = F.regexp_extract(url_path(), "^/([^/]*)/", 1)
    urls = corpus.document_urls.groupBy("doc_id").agg(F.min("url").alias("url"))
    has_url = F.col("url").isNotNull()
    return (
        corpus.documents.select("doc_id", "source", "lang")
        .join(urls, "doc_id", "left")
        .select(
            "doc_id",
            F.when(has_url, url_host())
            .otherwise(F.col("source").cast("string"))
            .alias("host"),
            F.when(has_url, top_level_dir)
            .otherwise(F.col("lang").cast("string"))
            .alias("path"),
        )
    )


def run_quality_classifier(
    spark: SparkSession, data_dir: str, *, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Score every document by its text and its site, training on two thirds of the labels."""
    corpus = Corpus(spark, data_dir)
    sites = get_document_sites(corpus)
    scored = classify_quality(
        corpus.documents, corpus.training_labels, sites, sample_size
    )
    return scored.select("*", held_out())
