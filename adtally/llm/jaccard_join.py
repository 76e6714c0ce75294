"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses a token-group matrix, where each token is a hashed shingle:

1. Deduplicate documents with identical shingle sets, and prune sets with too many unique tokens to
   reach the threshold.
2. Partition the remaining sets into size-bounded groups of similar sets, and store the union of
   each group's tokens.
3. Generate candidate group pairs by prefix filtering on the members' rarest tokens.
4. Use each query's overlap with the union as an upper bound on its similarity to every member.
   Only groups whose bound reaches the threshold are verified by exact comparison.

No step produces false negatives, barring 64-bit hash collisions. Large families of near duplicates
are linked without comparing all their groups; see :mod:`adtally.llm.group_join`.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import coalesce_zero
from adtally.llm import ragged
from adtally.llm.batches import make_batch_udf
from adtally.llm.columns import document_text
from adtally.llm.corpus import Corpus
from adtally.llm.frames import (
    filter_by_keys,
    deduplicate_by_doc_id,
    staged,
    with_struct_fields,
)
from adtally.llm.group_join import assign_components, min_required_overlap, link_sets
from adtally.llm.words import mix64, tokenize_on_whitespace
from adtally.operators.joins import skew_safe_join
from adtally.session import execute_in_parallel
from adtally.sources.scratch import materialize, scratch_scope

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

_FINGERPRINT_COLUMNS = ["sum_high", "sum_low"]
_SUMMARY_SCHEMA = (
    "n_shingles BIGINT, sum_high BIGINT, sum_low BIGINT, low_tokens ARRAY<BIGINT>"
)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document's set contains its distinct n-grams of ``shingle_words`` words, split on whitespace
    and ignoring ASCII case; a shorter text forms a single shingle. Two documents are linked if their
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` is the number of directly linked documents. If ``count_links`` is
    false, that column is omitted, which avoids comparing near duplicates that are already connected.

    Texts that are null or contain no words have no shingles and no links. Rows are deduplicated by
    id, keeping the lowest text hash. Rows with a null id are dropped.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and a threshold above 0 and up to 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    with staged(docs.sparkSession) as persist_result:
        fingerprints, sets = _deduplicate_sets(docs, shingle_words, ratio)
        ranked_sets = _rank_set_tokens(
            docs, sets.filter("may_link"), shingle_words, ratio
        )
        links = link_sets(ranked_sets, ratio, count_links)
        link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        linked_sets = assign_components(links).join(link_counts, "set_id")
        set_components = sets.join(linked_sets, "set_id", "left").select(
            *_FINGERPRINT_COLUMNS,
            F.coalesce("component", "set_id").alias("component_id"),
            (F.col("copies") - 1 + coalesce_zero("n_links")).alias("n_links"),
        )
        doc_components = persist_result(
            skew_safe_join(
                fingerprints, set_components, _FINGERPRINT_COLUMNS, spread_by="doc_id"
            ).select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                coalesce_zero("n_links").alias("n_links"),
            )
        )
    return doc_components if count_links else doc_components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all rows with a null id."""
    components = jaccard_components(docs, shingle_words, threshold, count_links=False)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    deduplicated_df = deduplicate_by_doc_id(
        docs.join(canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi")
    )
    return deduplicated_df.union(docs.filter(F.col("doc_id").isNull()))


def _summarize(shingle_words: int, ratio: Fraction, texts: pa.Array) -> dict:
    tokens, offsets = tokenize_on_whitespace(texts).shingle_sets(shingle_words)
    is_sampled = tokens <= np.uint64(int(min(2 * (1 - ratio), 1) * (2**64 - 1)))
    return {
        "n_shingles": np.diff(offsets),
        "sum_high": ragged.segment_sums(tokens, offsets).view(np.int64),
        "sum_low": ragged.segment_sums(mix64(tokens), offsets).view(np.int64),
        "low_tokens": ragged.to_lists(*ragged.select(tokens, offsets, is_sampled)),
    }


def _tokenize(shingle_words: int, texts: pa.Array) -> dict:
    return {
        "tokens": ragged.to_lists(
            *tokenize_on_whitespace(texts).shingle_sets(shingle_words)
        )
    }


def _deduplicate_sets(
    docs: DataFrame, shingle_words: int, ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return document fingerprints and the distinct sets with ``copies > 1`` or ``may_link``.

    A set cannot link if more than ``1 - ratio`` of its tokens are unique to it. Sampling the tokens
    in the lowest ``2 * (1 - ratio)`` of the hash range is usually enough to prove this, and keeps
    the largest shuffle small. Sets that cannot be pruned this way continue to the next step.
    """
    summarize_udf = make_batch_udf(
        partial(_summarize, shingle_words, ratio), _SUMMARY_SCHEMA
    )
    with scratch_scope() as persist_result:
        summaries = with_struct_fields(docs, summarize_udf(document_text()))
        summaries = materialize(
            summaries.withColumn("text_hash", F.xxhash64("text")).drop("text")
        )
        fingerprints = deduplicate_by_doc_id(
            summaries.drop("low_tokens"), F.col("text_hash")
        ).drop("text_hash")
        unshared_counts = (
            summaries.select("sum_high", F.explode("low_tokens").alias("token"))
            .groupBy("token")
            .agg(
                F.min("sum_high").alias("sum_high"),
                F.max("sum_high").alias("last_holder"),
            )
            .filter(F.col("sum_high") == F.col("last_holder"))
            .groupBy("sum_high")
            .agg(F.count("*").alias("n_unshared"))
        )
        fingerprints, unshared_counts = execute_in_parallel(
            docs.sparkSession,
            partial(persist_result, fingerprints),
            partial(materialize, unshared_counts),
        )
        size = F.col("n_shingles")
        sets = (
            fingerprints.filter(size > 0)
            .groupBy(*_FINGERPRINT_COLUMNS, "n_shingles")
            .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
            .join(unshared_counts, "sum_high", "left")
            .withColumn(
                "may_link",
                size - coalesce_zero("n_unshared") >= min_required_overlap(size, ratio),
            )
        )
        return fingerprints, persist_result(
            sets.filter(F.col("may_link") | (F.col("copies") > 1))
        )


def _rank_set_tokens(
    docs: DataFrame, sets: DataFrame, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Return each set's shared ``tokens``, sorted by ascending frequency, and its ``family``.

    With all tokens ordered from rare to common, two linked sets must share a token among the first
    ``size - min_overlap + 1`` of each (prefix filtering). These prefix tokens are the set's probes.
    Near duplicates have the suffix in common, so sorting by its minimum and maximum hash
    (``family`` and ``branch``) co-locates them.
    """
    tokenize_udf = make_batch_udf(
        partial(_tokenize, shingle_words), "tokens ARRAY<BIGINT>"
    )
    texts = filter_by_keys(docs, F.col("doc_id"), sets.select("set_id"), "left_semi")
    with scratch_scope() as persist_result:
        token = F.explode(tokenize_udf(document_text())["tokens"]).alias("token")
        set_tokens = materialize(
            deduplicate_by_doc_id(texts).select(F.col("doc_id").alias("set_id"), token)
        )
        token_counts = (
            set_tokens.groupBy("token")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        tokens_by_frequency = F.sort_array(
            F.collect_list(F.struct("holders", "token"))
        )["token"]
        n_probes = (
            F.size("tokens") - min_required_overlap(F.col("n_shingles"), ratio) + 1
        )
        suffix = F.slice(
            "tokens", F.col("n_probes"), F.size("tokens") - F.col("n_probes") + 1
        )
        return persist_result(
            skew_safe_join(
                set_tokens, token_counts, "token", "inner", spread_by="set_id"
            )
            .groupBy("set_id")
            .agg(tokens_by_frequency.alias("tokens"))
            .join(sets.select("set_id", "n_shingles", "copies"), "set_id")
            .withColumn("n_probes", n_probes.cast("int"))
            .filter(F.col("n_probes") > 0)
            .withColumns({"family": F.array_min(suffix), "branch": F.array_max(suffix)})
        )


def run_jaccard_join(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Link near-duplicate documents by shingle similarity and assign each a component id."""
    return jaccard_components(
        Corpus(spark, data_dir).documents, shingle_words, threshold
    )
