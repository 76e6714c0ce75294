"""Class association rule mining (tokens -> verdict) with FP-growth, for examples of any length.

FP-growth enumerates all ``2 ** n`` subsets of ``n`` frequently co-occurring tokens, so a few long
examples can make it intractable. Two steps prevent this without losing any rules:

- Equivalent tokens, which occur in exactly the same examples (the ``twins`` column), are mined as
  a single item.
- A long example is split into several short baskets, so that any tokens that could form a short
  rule co-occur in at least one. This can only overestimate counts, so candidates are recounted.

Short rules are then extended one token at a time, until no remaining rule can be improved.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import skew_safe_join, union_all
from adtally.session import get_shuffle_partitions
from adtally.sources.scratch import materialize, scratch_scope

_CHUNK_TOKENS = 3
_SHORT_RULE_TOKENS = 3


class RuleThresholds(NamedTuple):
    """Minimum support, example count and confidence of a rule, and an optional maximum length."""

    min_support: float
    min_examples: int
    min_confidence: float
    rule_tokens: int | None


def mine_class_rules(examples_df: DataFrame, thresholds: RuleThresholds) -> DataFrame:
    """Mine all rules that meet the thresholds and outperform each sub-rule with one token removed.

    ``examples_df`` must have a unique ``example`` hash, distinct ``tokens`` and a ``verdict`` that
    differs from every token. Returns ``tokens, verdict, confidence, support``, the least frequent
    token as ``index_token``, and the fraction of examples that contain it as ``index_share``.
    """
    max_length = math.inf if thresholds.rule_tokens is None else thresholds.rule_tokens
    if max_length < 1:
        raise ValueError("A rule needs at least one token")
    with scratch_scope() as materialize_result:
        examples_df = materialize(examples_df.select("example", "tokens", "verdict"))
        num_examples = max(examples_df.count(), 1)
        min_count = max(
            math.ceil(thresholds.min_support * num_examples), thresholds.min_examples, 1
        )
        postings_df = examples_df.select(
            "example", "verdict", F.explode("tokens").alias("token")
        )
        items_df = materialize(_frequent_items(postings_df, min_count))
        reduced_examples_df = materialize(
            skew_safe_join(
                postings_df, items_df, "token", "left_semi", spread_by="example"
            )
            .groupBy("example", "verdict")
            .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        )

        def filter_frequent_rules(candidates_df: DataFrame) -> DataFrame:
            counts_df = _with_match_counts(
                materialize(_with_items(candidates_df, items_df)), reduced_examples_df
            )
            return materialize(counts_df.filter(F.col("hits") >= min_count))

        rule_length = min(_SHORT_RULE_TOKENS, max_length)
        frequent_rule_dfs = [
            filter_frequent_rules(
                _generate_candidate_rules(reduced_examples_df, min_count, rule_length)
            )
        ]
        while rule_length < max_length:
            extendable_df = materialize(
                _filter_extendable_rules(union_all(frequent_rule_dfs[-2:]), rule_length)
            )
            # A longer rule requires rule_length + 1 extendable sub-rules, one per omitted token.
            if extendable_df.count() <= rule_length:
                break
            frequent_rule_dfs.append(
                filter_frequent_rules(_extend_rules(extendable_df, rule_length))
            )
            rule_length += 1
        rules_df = materialize(
            union_all(frequent_rule_dfs)
            .withColumn("confidence", F.col("hits") / F.col("fits"))
            .filter(F.col("confidence") >= thresholds.min_confidence)
            .withColumn("support", F.col("hits") / num_examples)
            .withColumn("index_share", F.col("items")[0]["uses"] / num_examples)
        )
        return materialize_result(
            _expand_equivalent_tokens(_prune_redundant_rules(rules_df), rule_length)
        )


def _frequent_items(postings_df: DataFrame, min_count: int) -> DataFrame:
    """Return one ``token`` per set of equivalent tokens (``twins``) with ``uses >= min_count``."""
    return (
        postings_df.groupBy("token")
        .agg(F.count("*").alias("uses"), F.bit_xor("example").alias("users"))
        .filter(F.col("uses") >= min_count)
        .groupBy("uses", "users")
        .agg(F.min("token").alias("token"), F.collect_list("token").alias("twins"))
        .drop("users")
    )


def _build_baskets(examples_df: DataFrame, max_length: int) -> DataFrame:
    """Build a basket per combination of ``max_length`` token chunks; short examples are not split."""
    chunk_count = F.greatest(
        F.ceil(F.size("tokens") / _CHUNK_TOKENS), F.lit(max_length)
    )
    chunk = F.slice(
        "tokens", (F.col("chunk") * _CHUNK_TOKENS + 1).cast("int"), _CHUNK_TOKENS
    )
    baskets_df = examples_df.select(
        "tokens", F.array("verdict").alias("items"), F.lit(-1).alias("chunk")
    )
    for remaining_chunks in range(max_length, 0, -1):
        next_chunk_indices = F.sequence(
            F.col("chunk") + 1, chunk_count - remaining_chunks
        )
        baskets_df = baskets_df.withColumn("chunk", F.explode(next_chunk_indices))
        baskets_df = baskets_df.withColumn("items", F.concat("items", chunk))
    return baskets_df.select("items")


def _generate_candidate_rules(
    examples_df: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Return the ``tokens, verdict`` candidates that co-occur in at least ``min_count`` baskets."""
    baskets_df = materialize(_build_baskets(examples_df, max_length))
    model = FPGrowth(
        minSupport=min((min_count - 0.5) / max(baskets_df.count(), 1), 1.0),
        numPartitions=get_shuffle_partitions(examples_df.sparkSession),
    ).fit(baskets_df)
    return (
        model.freqItemsets.filter(F.size("items").between(2, max_length + 1))
        .withColumn("verdict", F.explode("items"))
        .join(materialize(examples_df.select("verdict").distinct()), "verdict")
        .select(
            F.sort_array(F.array_remove("items", F.col("verdict"))).alias("tokens"),
            "verdict",
        )
    )


def _with_items(rules_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add the ``items`` for each rule's tokens, sorted by ascending frequency."""
    exploded_df = rules_df.withColumn("token", F.explode("tokens")).join(
        items_df, "token"
    )
    items_by_frequency = F.sort_array(
        F.collect_list(F.struct("uses", "token", "twins"))
    )
    return exploded_df.groupBy("tokens", "verdict").agg(
        items_by_frequency.alias("items")
    )


def _with_match_counts(rules_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Add the number of examples each rule matches (``fits``) and predicts correctly (``hits``)."""
    postings_df = (
        examples_df.groupBy(
            F.col("tokens").alias("present"), F.col("verdict").alias("label")
        )
        .count()
        .withColumn("token", F.explode("present"))
    )
    indexed_rules_df = rules_df.select(
        "tokens", "verdict", F.col("items")[0]["token"].alias("token")
    )
    hits = F.when(F.col("label") == F.col("verdict"), F.col("count")).otherwise(0)
    return (
        skew_safe_join(
            postings_df, indexed_rules_df, "token", "inner", spread_by="present"
        )
        .filter(F.size(F.array_except("tokens", "present")) == 0)
        .groupBy("tokens", "verdict")
        .agg(F.sum("count").alias("fits"), F.sum(hits).alias("hits"))
        .join(rules_df, ["tokens", "verdict"])
    )


def _explode_leave_one_out(rules_df: DataFrame) -> DataFrame:
    """Explode each rule into one row per ``token``, with the remaining tokens in ``others``."""
    exploded_df = rules_df.withColumn("token", F.explode("tokens"))
    return exploded_df.withColumn("others", F.array_remove("tokens", F.col("token")))


def _filter_extendable_rules(rules_df: DataFrame, rule_length: int) -> DataFrame:
    """Return ``tokens, verdict`` for rules of this length that can be part of a longer, unpruned rule.

    An extendable rule still misclassifies some example, and each of its tokens reduces its error
    count. A token that removes no errors cannot remove any in a longer rule, so it is redundant
    there too.
    """
    rules_df = rules_df.select(
        "tokens", "verdict", (F.col("fits") - F.col("hits")).alias("errors")
    )
    rules_with_errors_df = rules_df.filter(
        (F.size("tokens") == rule_length) & (F.col("errors") > 0)
    )
    subrules_df = rules_df.withColumnRenamed("tokens", "others")
    redundant_df = _explode_leave_one_out(rules_with_errors_df).join(
        subrules_df, ["others", "verdict", "errors"]
    )
    return rules_with_errors_df.join(
        redundant_df, ["tokens", "verdict"], "left_anti"
    ).drop("errors")


def _extend_rules(rules_df: DataFrame, rule_length: int) -> DataFrame:
    """Generate ``tokens, verdict`` candidates one token longer than ``rule_length``.

    As in Apriori, a candidate is kept only if all its leave-one-out sub-rules are in ``rules_df``.
    """
    prefixes_df = rules_df.select(
        F.slice("tokens", 1, rule_length - 1).alias("stem"),
        "verdict",
        F.element_at("tokens", rule_length).alias("last"),
    )
    candidates_df = (
        prefixes_df.join(
            prefixes_df.withColumnRenamed("last", "added"), ["stem", "verdict"]
        )
        .filter(F.col("last") < F.col("added"))
        .select(F.concat("stem", F.array("last", "added")).alias("tokens"), "verdict")
    )
    return (
        _explode_leave_one_out(candidates_df)
        .join(rules_df.withColumnRenamed("tokens", "others"), ["others", "verdict"])
        .groupBy("tokens", "verdict")
        .count()
        .filter(F.col("count") > rule_length)
        .drop("count")
    )


def _prune_redundant_rules(rules_df: DataFrame) -> DataFrame:
    subrules_df = rules_df.select(
        F.col("tokens").alias("others"),
        "verdict",
        F.col("confidence").alias("without_token"),
    )
    redundant_df = (
        _explode_leave_one_out(rules_df.select("tokens", "verdict", "confidence"))
        .join(subrules_df, ["others", "verdict"])
        .filter(F.col("without_token") >= F.col("confidence"))
    )
    return rules_df.join(redundant_df, ["tokens", "verdict"], "left_anti")


def _expand_equivalent_tokens(rules_df: DataFrame, max_length: int) -> DataFrame:
    """Expand each rule into one row per combination of equivalent tokens."""
    choice_columns = [f"choice_{position}" for position in range(max_length)]
    for position, name in enumerate(choice_columns):
        rules_df = rules_df.withColumn(
            name, F.explode_outer(F.get("items", position)["twins"])
        )
    return rules_df.select(
        F.sort_array(F.array_compact(F.array(*choice_columns))).alias("tokens"),
        "verdict",
        "confidence",
        "support",
        F.col(choice_columns[0]).alias("index_token"),
        "index_share",
    )
