"""DataFrame helpers for staging intermediate results and adding columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.batches import SMALL_BATCH_CONF
from adtally.operators.skew import get_broadcast_threshold, is_broadcastable
from adtally.session import settings
from adtally.sources.scratch import scratch_scope

# Broadcasting this many fixed-width keys takes about 100 MB, far cheaper than shuffling the texts.
MAX_BROADCAST_KEYS = 2_000_000

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_CONF,
}


@contextmanager
def staged(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope with small Arrow batches and eager shuffle file cleanup."""
    with settings(spark, _LOW_RESOURCE_CONF), scratch_scope() as persist_result:
        yield persist_result


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    struct_col = unique_column_name(df, "_fields")
    # Wrap the struct in a generator to evaluate it once; otherwise a later filter would recompute it.
    struct_df = df.withColumn(struct_col, F.explode(F.array(struct)))
    fields = {
        field: F.col(struct_col)[field]
        for field in struct_df.schema[struct_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(struct_col)


def with_lookup_results(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_results: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup_df`` and add the fields of the struct returned by ``build_results``.

    ``lookup_df`` must be materialized and unique on its ``key`` column. ``build_results`` receives
    the matching lookup row as a struct, or null if there is no match. The wide rows of ``df`` are
    never sorted, and are only shuffled if ``lookup_df`` cannot be broadcast.
    """
    key_col = unique_column_name(df, "_key")
    lookup_col = unique_column_name(df, "_finding")
    struct_df = lookup_df.select(F.struct(*lookup_df.columns).alias(lookup_col))
    struct_df = struct_df.hint(
        "broadcast" if is_broadcastable(lookup_df) else "shuffle_hash"
    )
    keyed_df = df.withColumn(key_col, key)
    joined_df = keyed_df.join(
        struct_df, F.col(key_col) == F.col(lookup_col)["key"], "left"
    )
    return with_struct_fields(joined_df, build_results(F.col(lookup_col))).drop(
        key_col, lookup_col
    )


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter ``df`` with a ``left_semi`` or ``left_anti`` join against ``keys_df``.

    ``keys_df`` must be materialized and have a single fixed-width column. Up to
    ``MAX_BROADCAST_KEYS`` keys are broadcast; beyond that, ``df`` is shuffled once.
    """
    can_broadcast = (
        get_broadcast_threshold(df.sparkSession) >= 0
        and keys_df.count() <= MAX_BROADCAST_KEYS
    )
    key_col = unique_column_name(df, "_key")
    hinted_keys = keys_df.toDF(key_col).hint(
        "broadcast" if can_broadcast else "shuffle_hash"
    )
    return df.join(hinted_keys, key == F.col(key_col), how)


def deduplicate_by_doc_id(df: DataFrame, text_hash: Column | None = None) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the lowest text hash."""
    sort_key = F.xxhash64("text") if text_hash is None else text_hash
    row_number_col = unique_column_name(df, "_number")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(sort_key))
    return (
        df.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name``, which must be lowercase, until no column of ``df`` has it."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name
