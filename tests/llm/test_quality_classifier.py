"""Tests for the quality classifier, with site-level shrinkage checked against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest

from adtally.llm import quality_classifier
from adtally.llm.corpus import Corpus, sample_labels
from adtally.llm.quality_classifier import (
    classify_quality,
    run_quality_classifier,
    shrink_by_site,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    junk,
    generate_prose,
    table_of,
)
from tests.support import bag

SCORED_DOCS_SCHEMA = "doc_id BIGINT, host STRING, path STRING, document_score DOUBLE"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_recovers_variances_and_priors_match_exact_posteriors(
    spark, at_scale, monkeypatch
):
    models = []
    original_estimate = quality_classifier._estimate_variances

    def spy_estimate_variances(paths):
        models.append(original_estimate(paths))
        return models[-1]

    monkeypatch.setattr(
        quality_classifier, "_estimate_variances", spy_estimate_variances
    )
    rng = np.random.default_rng(0)
    rows = [
        (f"h{host}", f"p{path}", score)
        for host, host_mean in enumerate(rng.normal(0.5, 0.08, 400))
        for path, path_mean in enumerate(
            rng.normal(host_mean, 0.05, rng.integers(1, 6))
        )
        for score in rng.normal(path_mean, 0.07, rng.integers(1, 9)).tolist()
    ]
    scored_df = table_of(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCORED_DOCS_SCHEMA
    )
    rows_by_id, (model,) = collect_by_id(shrink_by_site(scored_df)), models
    assert model == pytest.approx((0.5, 0.08**2, 0.05**2, 0.07**2), rel=0.2)

    hosts, paths, scores = map(np.array, zip(*rows, strict=True))
    for doc_id in range(60):
        same_host_ids = np.flatnonzero(hosts == hosts[doc_id])
        other_ids = same_host_ids[same_host_ids != doc_id]
        covariance = model.hosts + model.paths * (
            paths[other_ids, None] == paths[other_ids]
        )
        cross_covariance = model.hosts + model.paths * (
            paths[other_ids] == paths[doc_id]
        )
        weights = np.linalg.solve(
            covariance + model.documents * np.eye(len(other_ids)), cross_covariance
        )
        expected = model.mean + weights @ (scores[other_ids] - model.mean)
        assert rows_by_id[doc_id].path_quality == pytest.approx(expected)


def test_site_prior_shifts_borderline_scores_more_with_more_samples(spark):
    scores_by_host = {
        "good": [0.99, 0.7] * 30,
        "bad": [0.01, 0.3] * 30,
        "sparse": [0.15],
        "new": [],
    }
    rows = [
        (None, host, "", score)
        for host, scores in scores_by_host.items()
        for score in scores
    ]
    rows += [(doc_id, host, "", 0.5) for doc_id, host in enumerate(scores_by_host)]
    rows += [(4, "bad", "", 0.999)]
    rows_by_id = collect_by_id(
        shrink_by_site(table_of(spark, rows, SCORED_DOCS_SCHEMA)).dropna()
    )
    good, bad, sparse, new, confident = (
        rows_by_id[doc_id].score for doc_id in range(5)
    )
    assert bad < sparse < new < good < confident
    assert new == pytest.approx(0.5)


def test_handles_edge_case_documents_labels_and_sites(spark):
    texts = [
        *map(junk, range(40)),
        *[generate_prose(seed, 60 + seed) for seed in range(160)],
    ]
    edge_cases = [
        (300, generate_prose(0, 100_000)),
        (None, junk(1)),
        (1, junk(1)),
        *[(400, t) for t in EDGE_CASE_TEXTS],
    ]
    labels = [(doc_id, int(doc_id >= 40)) for doc_id in range(20, 180)] + [
        (None, 0),
        (5, None),
    ]
    sites = [(1, "b", "x"), (1, "a", None), (None, "c", "x"), (999, "d", "x")]
    result_rows = classify_quality(
        make_docs_df(spark, [*enumerate(texts), *edge_cases]),
        table_of(spark, labels * 2, LABELS_SCHEMA),
        table_of(spark, sites, "doc_id BIGINT, host STRING, path STRING"),
    ).collect()
    assert bag((row.host, row.path) for row in result_rows) == {
        ("a", ""): 2,
        ("", ""): 198 + len(edge_cases),
    }
    assert all(0 <= row.score <= 1 for row in result_rows)
    assert {row.doc_id for row in result_rows if row.kept} - {400} == {
        *range(40, 200),
        300,
    }


def test_label_sample_is_bounded_and_deterministic(spark):
    labels_df = spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS quality")
    sample = bag(sample_labels(labels_df, "quality", 100))
    assert 70 < len(sample) <= 100
    assert sample == bag(sample_labels(labels_df.repartition(3), "quality", 100))


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scored_df = run_quality_classifier(spark, sample_dir).filter("held_out")
    labelled_df = scored_df.join(Corpus(spark, sample_dir).labels, "doc_id")
    confusion_matrix = bag(labelled_df.select("quality", "kept"))
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
