"""Joins between large, skewed fact tables and dimension tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.skew import HotKeys, is_broadcastable
from adtally.sources.scratch import materialize, create_small_dataframe


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def skew_safe_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str = "event_id",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key, salting hot keys to avoid skew.

    A dimension within the broadcast threshold is broadcast. A larger one uses a shuffle join in
    which the fact rows of each hot key, including null, are salted by a hash of ``spread_by``.
    Only the dimension rows for those keys are replicated.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. When ``facts`` is expensive to
    compute, pass a cheaper DataFrame with the same hot keys as ``keys_like``. The fact columns come
    first in the result, in their original order.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if how in ("left_semi", "left_anti"):
        dimension = dimension.select(*join_keys)
    elif how not in ("left", "inner"):
        raise ValueError(f"A lookup cannot be a {how} join")
    output_cols = [
        *facts.columns,
        *[name for name in dimension.columns if name not in join_keys],
    ]
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how).select(*output_cols)

    hot_keys = HotKeys.of(facts if keys_like is None else keys_like, join_keys)
    if not hot_keys:
        return facts.join(dimension, join_keys, how).select(*output_cols)

    hot_keys_df = create_small_dataframe(
        facts.sparkSession, hot_keys.pieces.items(), "_hash BIGINT, _pieces INT"
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.join(
            F.broadcast(hot_keys_df), hot_keys.key_hash == F.col("_hash"), "left"
        )
        return with_bucket_counts.select(*df.columns, salt.alias("_salt"))

    salted_facts = add_salt(facts, F.pmod(F.hash(spread_by), num_buckets))
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_dimension, [*join_keys, "_salt"], how).select(
        *output_cols
    )


def aggregate_joined(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    merge_exprs: Sequence[Column],
) -> DataFrame:
    """Compute ``agg_exprs`` over an inner join, grouped by columns from either table.

    Unless the dimension is small enough to broadcast, the facts are pre-aggregated by join key, and
    ``merge_exprs`` combine the partial aggregates after the join.
    """
    if is_broadcastable(dimension):
        return (
            facts.join(F.broadcast(dimension), key).groupBy(*group_cols).agg(*agg_exprs)
        )
    fact_group_cols = [name for name in group_cols if name not in dimension.columns]
    partial_aggs = facts.groupBy(key, *fact_group_cols).agg(*agg_exprs)
    return partial_aggs.join(dimension, key).groupBy(*group_cols).agg(*merge_exprs)


def flag_known_keys(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: str = "event_id",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a ``known_<key>`` flag for whether a fact's key is among ``dimension``'s unique keys.

    Nearly all keys usually match. For a large dimension, the distinct unmatched keys are computed
    first, from ``keys_from`` if given. If those can be broadcast, the facts are not shuffled.
    """
    key_source = facts if keys_from is None else keys_from
    lookup_keys = dimension.select(key)
    is_known = F.col("_listed").isNotNull()
    if not is_broadcastable(lookup_keys):
        unmatched_keys = (
            key_source.select(key)
            .distinct()
            .join(lookup_keys.distinct(), key, "left_anti")
        )
        lookup_keys = materialize(unmatched_keys)
        is_known = F.col(key).isNotNull() & ~is_known
    lookup_keys = lookup_keys.withColumn("_listed", F.lit(True))
    flagged = skew_safe_join(
        facts, lookup_keys, key, spread_by=spread_by, keys_like=key_source
    )
    return flagged.select(*facts.columns, is_known.alias(f"known_{key}"))


def find_unmatched_rows(
    facts: DataFrame, dimension: DataFrame, key: str, *, spread_by: str = "event_id"
) -> DataFrame:
    """Return facts whose key is null or missing from ``dimension``, which may repeat keys."""
    if is_broadcastable(dimension.select(key)):
        return skew_safe_join(facts, dimension, key, "left_anti")
    flagged = flag_known_keys(facts, dimension, key, spread_by=spread_by)
    return flagged.filter(~F.col(f"known_{key}")).select(*facts.columns)


def find_existing_keys(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values in the much larger ``existing`` that also occur in ``incoming``.

    Existing keys are first filtered to the incoming key range, which enables file skipping. The
    semi join then needs no shuffle as long as the incoming keys are small enough to broadcast.
    """
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    keys_in_range = existing.select(key).filter(F.col(key).between(min_key, max_key))
    return keys_in_range.join(incoming.select(key).distinct(), key, "left_semi")


def filter_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the distinct incoming rows with a new ``key``, without shuffling all existing keys."""
    existing_keys = find_existing_keys(incoming, existing, key)
    return (
        incoming.distinct()
        .join(existing_keys, key, "left_anti")
        .select(*incoming.columns)
    )
