"""Quality filtering by weak supervision, combining heuristic rule votes with a label model.

Votes are assumed to be conditionally independent given a document's latent quality, and each rule's
accuracy is estimated without labels by expectation-maximisation (Dawid and Skene, 1979). A document
that fails one rule but passes the others is therefore kept.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.corpus import Corpus
from adtally.llm.quality_signals import measure, ratio_columns
from adtally.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard limits: documents that violate either one are rejected regardless of the votes.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

MIN_PROBABILITY = 0.5


class Rule(NamedTuple):
    """A labelling function that thresholds a ratio.

    Votes good at or beyond ``good``, votes bad at or beyond ``bad``, and abstains in between.
    """

    ratio: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN``; always abstain on text with no words."""
        scaled_ratio = (ratio_columns()[self.ratio] - self.good) / (
            self.bad - self.good
        )
        return (
            F.when(scaled_ratio <= 0, GOOD)
            .when(scaled_ratio >= 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols_per_word", good=0.02, bad=0.1),
    Rule("punctuation_share", good=0.08, bad=0.12),
    Rule("capital_share", good=0.15, bad=0.4),
    Rule("exclamations_per_word", good=0.02, bad=0.2),
    Rule("repeated_word_share", good=0.05, bad=0.2),
    Rule("repeated_line_share", good=0.1, bad=0.3),
    Rule("word_length", good=9, bad=12),
    Rule("vocabulary_growth", good=0.85, bad=0.75),
    Rule("stop_word_variety", good=1.0, bad=0.4),
)


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good documents and on bad documents, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's log-likelihood ratio of good to bad, clamped to the vote's sign."""
        if vote == GOOD:
            return max(0.0, math.log(self.on_good / (1 - self.on_bad)))
        return (
            min(0.0, math.log((1 - self.on_good) / self.on_bad)) if vote == BAD else 0.0
        )


# Priors: most documents are good, and a rule rarely rejects a good document but detects only some
# kinds of low-quality text. The priors are weighted as a pseudo-count of a few documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY = RuleAccuracy(on_good=0.99, on_bad=0.3)
_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model parameters: the share of good documents and each rule's accuracy."""

    good_share: float
    accuracies: Sequence[RuleAccuracy]

    @classmethod
    def fit(
        cls, vote_counts: Mapping[tuple[int, ...], int], rule_count: int
    ) -> LabelModel:
        """Fit the model by EM from the document count for each combination of votes."""
        model, posteriors = cls(_PRIOR_GOOD_SHARE, [_PRIOR_ACCURACY] * rule_count), {}
        for _ in range(_MAX_ITERATIONS):
            previous, posteriors = posteriors, {
                votes: model.probability(votes) for votes in vote_counts
            }
            if all(
                abs(p - previous.get(votes, -1)) < _TOLERANCE
                for votes, p in posteriors.items()
            ):
                break
            good_counts = {
                votes: count * posteriors[votes] for votes, count in vote_counts.items()
            }
            bad_counts = {
                votes: count - good_counts[votes]
                for votes, count in vote_counts.items()
            }
            accuracies = [
                RuleAccuracy(
                    _estimate_accuracy(
                        good_counts, rule_idx, GOOD, _PRIOR_ACCURACY.on_good
                    ),
                    _estimate_accuracy(
                        bad_counts, rule_idx, BAD, _PRIOR_ACCURACY.on_bad
                    ),
                )
                for rule_idx in range(rule_count)
            ]
            good_share = _smoothed_rate(
                math.fsum(good_counts.values()),
                sum(vote_counts.values()),
                _PRIOR_GOOD_SHARE,
            )
            model = cls(good_share, accuracies)
        return model

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        evidence = sum(map(RuleAccuracy.evidence, self.accuracies, votes))
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-evidence))

    def probability_column(self, votes: Column) -> Column:
        """Return :meth:`probability` as a Spark expression over an array column of votes."""
        evidence = sum(
            F.lit([accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)])[
                votes[rule_idx] - BAD
            ]
            for rule_idx, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + (1 / self.good_share - 1) * F.exp(-evidence))


def _estimate_accuracy(
    vote_counts: Mapping[tuple, float], rule_idx: int, label: int, prior: float
) -> float:
    correct = math.fsum(
        count for votes, count in vote_counts.items() if votes[rule_idx] == label
    )
    total = math.fsum(
        count for votes, count in vote_counts.items() if votes[rule_idx] != ABSTAIN
    )
    return _smoothed_rate(correct, total, prior)


def _smoothed_rate(count: float, total: float, prior: float) -> float:
    return (count + prior * _PRIOR_DOCUMENTS) / (total + _PRIOR_DOCUMENTS)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's signals, ``votes``, ``quality_probability``, ``base_failed`` and ``kept``.

    A row is kept if it passes both hard limits and its probability of being good is at least
    ``min_probability``. The model is fitted on all rows, aggregated into counts of at most
    ``3 ** len(rules)`` vote combinations. Each row is scored and counted separately, regardless of
    its id. Null or empty text fails the hard limits, and all rules abstain on it.
    """
    signals = materialize(measure(docs))
    with_votes = signals.withColumn("votes", F.array(*[rule.vote() for rule in rules]))
    vote_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    probability = LabelModel.fit(vote_counts, len(rules)).probability_column(
        F.col("votes")
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored = with_votes.withColumns(
        {"quality_probability": probability, "base_failed": failed}
    )
    is_likely_good = F.col("quality_probability") >= min_probability
    return scored.withColumn("kept", ~F.col("base_failed") & is_likely_good)


def run_quality_rules(
    spark: SparkSession, data_dir: str, *, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Score every document by the votes of quality rules, weighted by their estimated accuracy."""
    scored = apply_rules(Corpus(spark, data_dir).documents, RULES, min_probability)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )
