"""Primary key changes: validate ID mappings and cascade them to referencing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.logic import first_match
from adtally.functions.metrics import coalesce_zero
from adtally.operators.graph import find_terminal_nodes
from adtally.operators.joins import skew_safe_join
from adtally.operators.timeline import Following, Timeline
from adtally.quality.constraints import filter_valid_rows, rejected
from adtally.schemas import PRIMARY_KEYS, CoreTables
from adtally.session import execute_in_parallel
from adtally.sources.dataset import Dataset
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store

REKEYED_TABLES = ("users", "campaigns", "ads")
CHANGE_ORDER = ("changed_at", "change_id")


def get_id_changes_for_key(id_changes: DataFrame, key: str) -> DataFrame:
    """Return the changes that modify ``key``, with its values as ``old_id`` and ``new_id``."""
    old_id = F.col(f"old_{key}").alias("old_id")
    new_id = F.col(f"new_{key}").alias("new_id")
    return id_changes.filter(old_id != new_id).select(*CHANGE_ORDER, old_id, new_id)


def validate_id_changes(df: DataFrame, key: str, id_changes: DataFrame) -> DataFrame:
    """Return distinct ``old_id, new_id`` mappings for ``key``, with a ``reason`` on invalid ones.

    The valid mappings can be applied in a single pass without creating duplicate keys in ``df``.
    """
    mappings = validated = (
        get_id_changes_for_key(id_changes, key).select("old_id", "new_id").distinct()
    )
    for id_col, other_id_col in (("old_id", "new_id"), ("new_id", "old_id")):
        existing_ids = df.select(
            F.col(key).alias(id_col), F.lit(True).alias(f"{id_col}_stored")
        )
        id_counts = mappings.groupBy(id_col).agg(F.count("*").alias(f"{id_col}_uses"))
        id_stats = materialize(id_counts.join(existing_ids, id_col, "left"))
        validated = skew_safe_join(
            validated, id_stats, id_col, spread_by=other_id_col, keys_like=mappings
        )
    rejection_rules = {
        "unknown_old_id": F.col("old_id_stored").isNull(),
        "new_id_taken": F.col("new_id_stored"),
        "old_id_split": F.col("old_id_uses") > 1,
        "new_id_shared": F.col("new_id_uses") > 1,
    }
    return validated.select(
        "old_id", "new_id", first_match(rejection_rules).alias("reason")
    )


def apply_id_mappings(
    tables: CoreTables, mappings_by_key: dict[str, DataFrame]
) -> CoreTables:
    """Apply each key's ID mappings to every table that contains that key column."""
    rekeyed = {}
    for table_name, source_df in tables.by_name().items():
        df = source_df
        for key in [name for name in mappings_by_key if name in source_df.columns]:
            mappings = mappings_by_key[key].withColumnRenamed("old_id", key)
            df = skew_safe_join(
                df,
                mappings,
                key,
                spread_by=PRIMARY_KEYS[table_name],
                keys_like=source_df,
            )
            df = df.withColumn(key, F.coalesce("new_id", key)).drop("new_id")
        rekeyed[table_name] = df
    return CoreTables(**rekeyed)


def cascade_rekey(
    tables: CoreTables, id_changes: DataFrame, store: Store
) -> CoreTables:
    """Write the rekeyed tables, and write invalid mappings to ``rejected/<key>_changes``."""

    def validate_table_changes(table_name: str) -> tuple[str, DataFrame]:
        key = PRIMARY_KEYS[table_name]
        return key, materialize(
            validate_id_changes(getattr(tables, table_name), key, id_changes)
        )

    validated = dict(
        execute_in_parallel(
            store.spark,
            *[partial(validate_table_changes, name) for name in REKEYED_TABLES],
        )
    )
    outputs = apply_id_mappings(
        tables, {key: filter_valid_rows(df) for key, df in validated.items()}
    ).by_name()
    rejected_outputs = {
        f"rejected/{key}_changes": rejected(df) for key, df in validated.items()
    }
    written = store.replace_all(outputs | rejected_outputs)
    return CoreTables(*[written[name] for name in outputs])


def resolve_final_user_ids(users: DataFrame, id_changes: DataFrame) -> DataFrame:
    """Return ``user_id, final_user_id, hops`` for users whose ID changes at least once.

    A change applies to every user who has its old ID at that time. Those users all share the same
    next change: the earliest later one whose old ID is their new ID. The changes therefore form
    time-ordered paths, so the traversal runs over changes rather than over individual users.
    """
    changes = get_id_changes_for_key(id_changes, "user_id").distinct()
    endpoints = F.array(
        F.struct(F.col("old_id").alias("user_id"), F.lit(True).alias("leaves")),
        F.struct(F.col("new_id").alias("user_id"), F.lit(False).alias("leaves")),
    )
    transitions = Timeline.of(
        changes.select(*CHANGE_ORDER, F.inline(endpoints)), ["user_id"], CHANGE_ORDER
    )
    transitions = transitions.measure(
        next=Following(F.when(F.col("leaves"), F.col("change_id")))
    ).rows
    paths = find_terminal_nodes(
        transitions.filter(~F.col("leaves")).withColumnRenamed("change_id", "node")
    )

    first_changes = changes.groupBy(F.col("old_id").alias("user_id")).agg(
        F.min_by("change_id", F.struct(*CHANGE_ORDER)).alias("node")
    )
    user_paths = first_changes.join(users, "user_id", "left_semi").join(paths, "node")
    new_ids = changes.select("change_id", "new_id").toDF("last", "final_user_id")
    return skew_safe_join(
        user_paths, new_ids, "last", "inner", spread_by="node", keys_like=paths
    ).select("user_id", "final_user_id", (F.col("steps") + 1).alias("hops"))


def resolve_user_id_chains(
    users: DataFrame, events: DataFrame, id_changes: DataFrame
) -> DataFrame:
    """Extend :func:`resolve_final_user_ids` with counts of users per final ID and events to remap."""
    changed_users = materialize(resolve_final_user_ids(users, id_changes))
    unchanged_users = users.join(changed_users, "user_id", "left_anti").select(
        "user_id"
    )
    final_ids = changed_users.select("final_user_id").union(unchanged_users)
    final_ids = final_ids.groupBy("final_user_id").agg(
        F.count("*").alias("merged_users")
    )
    event_counts = events.groupBy("user_id").count()
    return (
        skew_safe_join(
            changed_users, final_ids, "final_user_id", "inner", spread_by="user_id"
        )
        .join(event_counts, "user_id", "left")
        .select(
            *changed_users.columns,
            "merged_users",
            coalesce_zero("count").alias("events"),
        )
    )


def run_cascade_rekey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade campaign, ad and user ID changes, rejecting collisions, and return each event's IDs.

    The output must not overwrite the input: a rejected change could become valid once its new ID
    has been freed, so an in-place run would not be idempotent.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    if store.location == Store(spark, data_dir).location:
        raise ValueError(
            "Write rekeyed tables to another folder than the one they are read from"
        )
    tables = cascade_rekey(dataset.core, dataset.id_changes, store)
    events = tables.ad_events.select("event_id", "ad_id", "user_id")
    return skew_safe_join(events, tables.ads.select("ad_id", "campaign_id"), "ad_id")


def run_resolve_user_id_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of user ID changes to each user's final ID."""
    dataset = Dataset(spark, data_dir)
    return resolve_user_id_chains(dataset.users, dataset.ad_events, dataset.id_changes)
