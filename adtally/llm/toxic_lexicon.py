"""Insult lexicon for the toxicity grammar: built-in seed terms plus terms learned from labels."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from adtally.llm import ragged
from adtally.llm.batches import make_batch_udf
from adtally.llm.columns import document_text
from adtally.llm.corpus import sample_labels
from adtally.llm.frames import deduplicate_by_doc_id, staged, with_struct_fields
from adtally.llm.words import tokenize_on_punctuation
from adtally.sources.scratch import materialize

# Common English insults, and the prior probability that a document containing one is toxic.
SEED_INSULTS = (
    "asshole bastard bitch cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid vermin worthless"
).split()
SEED_TOXIC_SHARE = 0.75

SAMPLE_SIZE = 30_000
STEM_LENGTH = 6

# Minimum share of a learned term's documents that must be toxic. The terms with the highest
# log-likelihood ratio are kept, up to the size limit.
MIN_TOXIC_SHARE = 0.8
LEXICON_SIZE = 100_000

_PRIOR_DOCUMENTS = 3


def insult_weight(toxic_share: float) -> float:
    """Return a term's weight in a clause.

    Only a term that is almost always toxic can flag a document on its own.
    """
    return max(0.0, 0.5 + 0.2 * math.log(toxic_share / (1 - toxic_share)))


class Lexicon(NamedTuple):
    """Weights for lowercase insults and for stems (the first ``STEM_LENGTH`` letters of a word)."""

    words: Mapping[str, float]
    stems: Mapping[str, float]


DEFAULT_LEXICON = Lexicon(
    dict.fromkeys(SEED_INSULTS, insult_weight(SEED_TOXIC_SHARE)), {}
)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    lexicon_size: int = LEXICON_SIZE,
) -> Lexicon:
    """Learn insults in any language from at most ``sample_size`` documents with a ``toxic`` label.

    A word is selected if its documents are toxic significantly more often than the base rate,
    correcting for vocabulary size. The remaining words are grouped by stem and retested to catch
    rare inflections. The labels also reweight the seed insults. Returns the default lexicon unless
    the sample contains both toxic and non-toxic documents.
    """
    with staged(docs.sparkSession):
        counts = materialize(
            _count_document_frequencies(
                docs, sample_labels(labels, "toxic", sample_size)
            )
        )
        vocab_size, total_count, toxic_count = counts.agg(
            F.count("*"), *_sum_counts()
        ).first()
        if not toxic_count or toxic_count == total_count:
            return DEFAULT_LEXICON
        base_rate = toxic_count / total_count
        llr = _log_likelihood_ratio(base_rate)
        is_seed = F.col("term").isin(SEED_INSULTS)
        is_insult = (llr >= math.log(vocab_size)) & (
            F.col("toxic_uses") >= F.col("uses") * max(MIN_TOXIC_SHARE, base_rate)
        )
        stem_counts = (
            counts.filter(~is_insult & ~is_seed & (F.length("term") >= STEM_LENGTH))
            .groupBy(F.substring("term", 1, STEM_LENGTH).alias("term"))
            .agg(*_sum_counts())
        )

        def compute_weight(row: Row) -> float:
            pseudo_count = _PRIOR_DOCUMENTS * (
                SEED_TOXIC_SHARE if row.term in SEED_INSULTS else base_rate
            )
            return insult_weight(
                (row.toxic_uses + pseudo_count) / (row.uses + _PRIOR_DOCUMENTS)
            )

        def collect_weights(terms: DataFrame) -> dict[str, float]:
            top_terms = terms.orderBy(is_seed.desc(), llr.desc(), "term").take(
                lexicon_size
            )
            return {row.term: compute_weight(row) for row in top_terms}

        word_weights = {
            **DEFAULT_LEXICON.words,
            **collect_weights(counts.filter(is_insult | is_seed)),
        }
        return Lexicon(word_weights, collect_weights(stem_counts.filter(is_insult)))


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("uses", "toxic_uses")]


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic share against the base rate of all terms."""

    def class_contribution(count: Column, expected_share: float) -> Column:
        ratio = count / (F.col("uses") * expected_share)
        return F.when(count > 0, count * F.log(ratio)).otherwise(0.0)

    toxic_count = F.col("toxic_uses")
    return class_contribution(toxic_count, base_rate) + class_contribution(
        F.col("uses") - toxic_count, 1 - base_rate
    )


def _extract_words_and_signatures(texts: pa.Array) -> dict:
    words = tokenize_on_punctuation(texts)
    return {
        "words": ragged.to_lists(words.strings(), words.offsets),
        "marks": pc.list_slice(ragged.to_lists(*words.shingle_sets(5)), 0, 3),
    }


def _count_document_frequencies(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Count the sampled documents that contain each ``term``, and how many of them are toxic.

    Duplicates of one toxic document would make all its rare words look like insults, so a document
    is dropped if its signature (its three lowest shingle hashes) overlaps an earlier document's.
    Every broadcast here is bounded by the sample size.
    """
    tokenize_udf = make_batch_udf(
        _extract_words_and_signatures, "words ARRAY<STRING>, marks ARRAY<BIGINT>"
    )
    labelled = deduplicate_by_doc_id(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    )
    examples = materialize(
        with_struct_fields(labelled, tokenize_udf(document_text())).select(
            "doc_id", "label", "marks", F.array_distinct("words").alias("words")
        )
    )
    signatures = examples.select("doc_id", F.explode("marks").alias("mark"))
    first_ids = signatures.groupBy("mark").agg(F.min("doc_id").alias("doc_id"))
    duplicate_ids = signatures.join(
        F.broadcast(first_ids), ["mark", "doc_id"], "left_anti"
    ).select("doc_id")
    return (
        examples.join(F.broadcast(duplicate_ids), "doc_id", "left_anti")
        .select("label", F.explode("words").alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("label") == 1).alias("toxic_uses"),
        )
    )
