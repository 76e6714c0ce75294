"""Generate candidate pairs of token groups and verify them by exact comparison.

A family of near duplicates that spans many groups would need an all-pairs comparison of those
groups. To avoid that, its links are precomputed at a cost linear in the family size:

- A *cluster* (the ``crowd`` column) contains the sets connected through one pivot group per family.
- When links are counted, a cluster is reduced to a *clique*, in which every pair provably links.

Pairs of groups in the same cluster add no information and are skipped. All other candidate pairs
are verified.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.batches import map_rows
from adtally.llm.token_groups import (
    GROUP_SCHEMA,
    LINK_SCHEMA,
    MAX_ENTRIES,
    MAX_MEMBERS,
    form_groups,
    link_groups,
)
from adtally.operators.graph import connected_components
from adtally.operators.joins import skew_safe_join
from adtally.session import get_shuffle_partitions
from adtally.sources.scratch import materialize, scratch_scope, create_small_dataframe

# Families that span fewer groups are cheaper to compare pairwise. The result is the same.
MIN_SETTLED_GROUPS = 32


def min_required_overlap(size: Column, ratio: Fraction) -> Column:
    """Return ``ceil(size * ratio)``, the fewest tokens a set must share with another to link."""
    ceil_numerator = size * ratio.numerator + ratio.denominator - 1
    return F.call_function("div", ceil_numerator, F.lit(ratio.denominator))


def link_sets(sets: DataFrame, ratio: Fraction, count_links: bool) -> DataFrame:
    """Return edges ``set_id, lowest_reached, n_links`` with the full link graph's connectivity.

    ``sets`` must be materialized, with columns ``set_id, tokens, n_probes, n_shingles, copies,
    family, branch``. With ``count_links``, a set's ``n_links`` values sum to the total ``copies``
    of the sets it links to.
    """
    with scratch_scope() as persist_result:
        cluster_links = _build_cluster_links(sets, ratio, count_links)
        clusters = cluster_links.select(
            "set_id", F.col("lowest_reached").alias("crowd")
        )
        groups = _build_groups(sets.join(clusters, "set_id", "left"))
        return persist_result(
            _open(_find_candidate_pairs(groups, ratio), groups, ratio).unionByName(
                cluster_links
            )
        )


def assign_components(links: DataFrame) -> DataFrame:
    """Map each linked ``set_id`` to its connected ``component``, labeled by the lowest id in it."""
    edges = links.select("set_id", "lowest_reached").toDF("a", "b")
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _build_cluster_links(
    sets: DataFrame, ratio: Fraction, count_links: bool
) -> DataFrame:
    """Return one edge per cluster member, pointing to the lowest id in its cluster."""
    with scratch_scope() as persist_result:
        estimated_groups = F.greatest(
            F.count("*") / MAX_MEMBERS, F.sum("n_shingles") / MAX_ENTRIES
        )
        family_sizes = sets.groupBy("family").agg(
            F.least(estimated_groups, F.count("*")).alias("groups")
        )
        large_families = materialize(
            family_sizes.filter(F.col("groups") >= MIN_SETTLED_GROUPS)
        )
        if large_families.isEmpty():
            return create_small_dataframe(sets.sparkSession, [], LINK_SCHEMA)
        members = skew_safe_join(
            sets, large_families, "family", "left_semi", spread_by="set_id"
        )
        clusters = _find_pivot_clusters(members, ratio)
        if count_links:
            return persist_result(_find_clique_links(members, clusters, ratio))
        uncounted_links = clusters.withColumn("n_links", F.lit(None).cast("long"))
        return persist_result(
            uncounted_links.withColumnRenamed("crowd", "lowest_reached")
        )


def _find_pivot_clusters(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``set_id, crowd`` by comparing each family's largest group (its pivot) with the rest.

    Pivots are also compared with each other, since near duplicates can span several families.
    """
    groups = _build_groups(sets.withColumn("crowd", F.lit(None).cast("long")))
    largest_group_id = F.max_by(
        "group_id", F.struct(F.size("set_ids"), "group_id")
    ).alias("query_id")
    pivots = materialize(groups.groupBy("family").agg(largest_group_id))
    targets = groups.select("family", F.col("group_id").alias("target_id"))
    family_pairs = (
        skew_safe_join(targets, pivots, "family", "inner", spread_by="target_id")
        .filter(F.col("query_id") != F.col("target_id"))
        .drop("family")
    )
    pivot_groups = groups.join(
        pivots, F.col("group_id") == F.col("query_id"), "left_semi"
    )
    pairs = _find_candidate_pairs(pivot_groups, ratio).unionByName(family_pairs)
    links = materialize(_open(pairs, groups, ratio))
    return assign_components(links).withColumnRenamed("component", "crowd")


def _find_clique_links(
    sets: DataFrame, clusters: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the links among members that are close to their cluster's consensus set.

    The consensus set contains the tokens found in a majority of members, so it is at most twice
    their mean size. Two sets with ``a`` and ``b`` of its ``width`` tokens share at least
    ``a + b - width`` tokens. A set joins the clique if its contribution to that bound,
    ``a - width / 2``, covers its share of the overlap required for a link.
    """
    set_tokens = sets.join(clusters, "set_id").select(
        "set_id", "crowd", "n_shingles", "copies", F.explode("tokens").alias("token")
    )
    token_counts = set_tokens.groupBy("crowd", "token").agg(
        F.count("*").alias("holders")
    )
    cluster_sizes = materialize(
        clusters.groupBy("crowd").agg(F.count("*").alias("members"))
    )
    consensus = materialize(
        skew_safe_join(
            token_counts,
            cluster_sizes,
            "crowd",
            "inner",
            spread_by="token",
            keys_like=clusters,
        )
        .filter(2 * F.col("holders") > F.col("members"))
        .select(
            "crowd",
            "token",
            F.count("*").over(Window.partitionBy("crowd")).alias("width"),
        )
    )
    scaled_contribution = (2 * F.col("agreeing") - F.col("width")) * (
        ratio.numerator + ratio.denominator
    )
    clique_members = materialize(
        skew_safe_join(
            set_tokens, consensus, ["crowd", "token"], "inner", spread_by="set_id"
        )
        .groupBy("set_id", "crowd", "n_shingles", "copies", "width")
        .agg(F.count("*").alias("agreeing"))
        .filter(scaled_contribution >= 2 * ratio.numerator * F.col("n_shingles"))
    )
    cliques = clique_members.groupBy("crowd").agg(
        F.min("set_id").alias("lowest_reached"), F.sum("copies").alias("documents")
    )
    return skew_safe_join(
        clique_members, cliques, "crowd", "inner", spread_by="set_id"
    ).select(
        "set_id",
        "lowest_reached",
        (F.col("documents") - F.col("copies")).alias("n_links"),
    )


def _build_groups(sets: DataFrame) -> DataFrame:
    # Use set_id as the last sort key so that range partitioning can split a very large family.
    sort_keys = ["crowd", "family", "branch", "set_id"]
    sorted_sets = sets.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(map_rows(sorted_sets, form_groups, GROUP_SCHEMA))


def _find_candidate_pairs(groups: DataFrame, ratio: Fraction) -> DataFrame:
    """Return distinct ``query_id, target_id`` group pairs that share a probe but not a cluster.

    The ``party`` column is a block id: the cluster, or the group itself if it is unclustered.
    Queries are joined to the other blocks of a probe first and only then to their groups, so pairs
    within a cluster are never generated.
    """
    columns = {
        "id": F.col("group_id"),
        "is_crowd": F.col("crowd").isNotNull(),
        "party": F.coalesce("crowd", "group_id"),
        "least": F.array_min("sizes"),
        "most": F.array_max("sizes"),
    }
    group_metadata = groups.select(
        "probes", *[column.alias(name) for name, column in columns.items()]
    )
    probes = materialize(
        group_metadata.select(*columns, F.explode("probes").alias("probe"))
    )
    queries, targets = (
        probes.toDF(*[f"{side}_{name}" for name in columns], "probe")
        for side in ("query", "target")
    )
    # Rank clusters last so that their many groups end up on the salted side of the join.
    query_rank, target_rank = (
        F.struct(
            F.col(f"{side}_is_crowd").alias("is_crowd"),
            F.col(f"{side}_party").alias("party"),
        )
        for side in ("query", "target")
    )
    block_keys = ["probe", "target_is_crowd", "target_party"]
    target_blocks = targets.select(*block_keys).distinct()
    query_block_pairs = skew_safe_join(
        queries, target_blocks, "probe", "inner", spread_by="query_id"
    )
    query_block_pairs = query_block_pairs.filter(query_rank < target_rank)
    self_join_groups = groups.filter(F.col("crowd").isNull() & (F.size("set_ids") > 1))
    return (
        skew_safe_join(
            targets, query_block_pairs, block_keys, "inner", spread_by="target_id"
        )
        .filter(
            F.col("query_most") >= min_required_overlap(F.col("target_least"), ratio)
        )
        .filter(
            F.col("target_most") >= min_required_overlap(F.col("query_least"), ratio)
        )
        .select("query_id", "target_id")
        .distinct()
        .union(self_join_groups.select("group_id", "group_id"))
    )


def _open(pairs: DataFrame, groups: DataFrame, ratio: Fraction) -> DataFrame:
    """Verify each candidate pair of groups and return the links between their sets."""
    pairs = materialize(pairs)
    group_structs = groups.select(
        "group_id", F.struct(*groups.drop("probes", "crowd", "family").columns)
    )
    joined_df = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), *pairs.columns
    )
    for side, other_id in (("query", "target_id"), ("target", "query_id")):
        side_df = group_structs.toDF(f"{side}_id", side)
        joined_df = skew_safe_join(
            joined_df,
            side_df,
            f"{side}_id",
            "inner",
            spread_by=other_id,
            keys_like=pairs,
        )
    return map_rows(
        joined_df.select("query", "target"), partial(link_groups, ratio), LINK_SCHEMA
    )
