"""Exact set intersections and similarity joins over distinct ``(set_id, member)`` rows.

These functions scan their input several times, so pass a materialized DataFrame.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import skew_safe_join
from adtally.operators.timeline import RowNumber, Timeline
from adtally.session import get_shuffle_partitions
from adtally.sources.scratch import materialize

# Target number of sets per block when splitting up the sets that contain a given member.
BLOCK_SIZE = 128


def compute_intersection_sizes(
    memberships: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the ``shared`` members of every intersecting pair ``set_a < set_b``.

    A member of many sets produces a quadratic number of pairs. Its sets are therefore hashed into
    blocks, and each pair of blocks forms a tile of bounded size that can be processed
    independently. Counts are partially aggregated before the shuffle.
    """
    required_blocks = F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    frequent_members = (
        memberships.groupBy("member").agg(required_blocks).filter(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_assignments = skew_safe_join(
        memberships, materialize(frequent_members), "member", spread_by="set_id"
    ).select(
        "member",
        "set_id",
        F.pmod(F.hash("set_id"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    tile_keys = ["member", "low", "high"]

    def collect_set_ids(block_col: str) -> Column:
        return F.collect_list(F.when(F.col("own") == F.col(block_col), F.col("set_id")))

    # Tiles grow when exploded, so fix the partition count to stop AQE coalescing small partitions.
    tiles = (
        block_assignments.withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        .repartition(get_shuffle_partitions(memberships.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_set_ids("low").alias("low_sets"),
            collect_set_ids("high").alias("high_sets"),
        )
    )
    return (
        tiles.withColumn("x", F.explode("low_sets"))
        .withColumn("y", F.explode("high_sets"))
        .filter((F.col("low") != F.col("high")) | (F.col("x") < F.col("y")))
        .groupBy(F.least("x", "y").alias("set_a"), F.greatest("x", "y").alias("set_b"))
        .agg(F.count("*").alias("shared"))
    )


def with_set_sizes(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``size_a`` and ``size_b`` to materialized ``pairs``, which may be skewed by set."""
    set_sizes = materialize(memberships.groupBy("set_id").count())
    result = pairs
    for side, other_side in ("ab", "ba"):
        side_sizes = set_sizes.toDF(f"set_{side}", f"size_{side}")
        result = skew_safe_join(
            result,
            side_sizes,
            f"set_{side}",
            spread_by=f"set_{other_side}",
            keys_like=pairs,
        )
    return result


def find_similar_sets(
    memberships: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return all pairs ``set_a < set_b`` that meet both thresholds, with their ``shared`` count.

    The result is exact. Only pairs from :func:`generate_candidate_pairs` are verified, by looking
    up the members of the smaller set in the larger one.
    """
    candidate_pairs = materialize(
        generate_candidate_pairs(memberships, min_shared, min_jaccard)
    )
    smaller_members = memberships.withColumnRenamed("set_id", "smaller")
    return (
        skew_safe_join(
            smaller_members, candidate_pairs, "smaller", "inner", spread_by="member"
        )
        .join(
            memberships.withColumnRenamed("set_id", "larger"),
            ["larger", "member"],
            "left_semi",
        )
        .groupBy(
            F.least("smaller", "larger").alias("set_a"),
            F.greatest("smaller", "larger").alias("set_b"),
            "needed",
        )
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= F.col("needed"))
        .drop("needed")
    )


def generate_candidate_pairs(
    memberships: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the ``smaller`` and ``larger`` set pairs that could reach the ``needed`` overlap.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). With members ordered
    globally from rarest to most frequent, two similar sets must both have enough members remaining
    from their first shared one. Each set is therefore indexed on the prefix required to match a set
    of its own size, and probes with the prefix required for its smallest possible match. Very
    frequent members sort last and only generate candidates where they alone could make two sets
    similar.
    """

    def required_overlap(size: Column, other_size: Column) -> Column:
        return _ceil_fraction(
            size + other_size, min_jaccard / (1 + min_jaccard), min_shared
        )

    member_counts = memberships.groupBy("member").count().filter(F.col("count") > 1)
    member_rarity = member_counts.select("member", (-F.col("count")).alias("rarity"))
    shared_members = skew_safe_join(
        memberships, member_rarity, "member", "inner", spread_by="set_id"
    )
    # Numbering from the most frequent member gives the suffix length at each position.
    ranked = Timeline.of(materialize(shared_members), ["set_id"], ["rarity", "member"])
    ranked = ranked.measure(remaining=RowNumber()).rows
    set_sizes = memberships.groupBy("set_id").agg(F.count("*").alias("size"))
    size = F.col("size")
    remaining = F.col("remaining")
    probe_prefixes = materialize(
        skew_safe_join(
            ranked,
            set_sizes,
            "set_id",
            "inner",
            spread_by="member",
            keys_like=memberships,
        )
        .filter(remaining >= _ceil_fraction(size, min_jaccard, min_shared))
        .select("member", "set_id", "size", "remaining")
    )
    prefix_index = probe_prefixes.filter(remaining >= required_overlap(size, size))
    prefix_index = prefix_index.toDF(
        "member", "smaller", "smaller_size", "smaller_remaining"
    )
    smaller_size = F.col("smaller_size")
    has_lower_id = F.col("smaller") < F.col("set_id")
    is_ordered_pair = (smaller_size < size) | (smaller_size == size) & has_lower_id
    return (
        skew_safe_join(
            probe_prefixes, prefix_index, "member", "inner", spread_by="set_id"
        )
        .withColumn("needed", required_overlap(size, smaller_size))
        .filter(
            is_ordered_pair
            & (F.least(remaining, "smaller_remaining") >= F.col("needed"))
        )
        .select("smaller", F.col("set_id").alias("larger"), "needed")
        .distinct()
    )


def _ceil_fraction(total: Column, fraction: Fraction, minimum: int) -> Column:
    """Return ``max(ceil(total * fraction), minimum)`` using exact integer arithmetic."""
    dividend = total * fraction.numerator + fraction.denominator - 1
    return F.greatest(
        F.call_function("div", dividend, F.lit(fraction.denominator)), F.lit(minimum)
    )
