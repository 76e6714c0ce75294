"""Enforce schema constraints on whole tables.

Each check adds a ``reason`` column with the first rule a row violates, or null. Invalid rows are
quarantined rather than failing the job, and valid plus rejected rows always equal the input.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.logic import any_of, first_match
from adtally.functions.text import standard_gender
from adtally.operators.joins import flag_known_keys, skew_safe_join, union_all
from adtally.quality.checks import find_duplicate_keys
from adtally.schemas import PRIMARY_KEYS, CoreTables
from adtally.session import execute_in_parallel
from adtally.sources.dataset import Dataset, get_core_table
from adtally.sources.scratch import materialize
from adtally.sources.tables import Store

# Schema constraints: non-null columns, allowed genders, maximum string lengths and foreign keys.
REQUIRED_COLUMNS = {
    "campaigns": ["name"],
    "ads": ["campaign_id"],
    "ad_events": ["ad_id"],
}
GENDERS = ("Male", "Female", "Other")
MAX_LENGTHS = {
    "users": {
        "user_id": 50,
        "age_group": 20,
        "country": 50,
        "location": 100,
        "interests": 255,
    },
    "campaigns": {"name": 150},
    "ads": {
        "ad_platform": 50,
        "ad_type": 50,
        "target_gender": 50,
        "target_age_group": 50,
        "target_interests": 255,
    },
    "ad_events": {
        "user_id": 50,
        "day_of_week": 20,
        "time_of_day": 20,
        "event_type": 30,
    },
}
PARENT_TABLES = {"ads": ["campaigns"], "ad_events": ["ads", "users"]}


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that satisfy all constraints."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that violate a constraint, with their rejection reason."""
    return validated.filter(F.col("reason").isNotNull())


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates, then flag every row whose key is null or still duplicated.

    Only the key column is shuffled to find duplicates; full rows are compared only for null or
    duplicate keys.
    """
    row_struct = F.struct(*df.columns)
    with_key_counts = skew_safe_join(
        df, materialize(find_duplicate_keys(df, key)), key, spread_by=row_struct
    )
    is_null_or_duplicate = F.col(key).isNull() | F.col("cnt").isNotNull()
    deduplicated = materialize(
        with_key_counts.filter(is_null_or_duplicate).drop("cnt").distinct()
    )
    recounted = skew_safe_join(
        deduplicated, find_duplicate_keys(deduplicated, key), key, spread_by=row_struct
    )
    rules = {"null_id": F.col(key).isNull(), "repeated_id": F.col("cnt").isNotNull()}
    return _with_rejection_reason(
        with_key_counts.filter(~is_null_or_duplicate).unionByName(recounted), rules
    ).drop("cnt")


def check_rules(
    table: str, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Flag rows of a core table that violate a column constraint or a foreign key to ``parents``."""
    flagged, orphan_conditions = df, []
    for parent in PARENT_TABLES.get(table, []):
        foreign_key = PRIMARY_KEYS[parent]
        primary_key = PRIMARY_KEYS[table]
        flagged = flag_known_keys(
            flagged, parents[parent], foreign_key, spread_by=primary_key, keys_from=df
        )
        orphan_conditions.append(
            F.col(foreign_key).isNotNull() & ~F.col(f"known_{foreign_key}")
        )
    rules = {
        "null_required": any_of(
            F.col(name).isNull() for name in REQUIRED_COLUMNS.get(table, [])
        ),
        "bad_enum": _is_unknown_gender() if table == "users" else F.lit(False),
        "too_long": any_of(
            _cleaned_length(name) > limit for name, limit in MAX_LENGTHS[table].items()
        ),
        "no_parent": any_of(orphan_conditions),
    }
    return _with_rejection_reason(flagged, rules).select(
        *df.drop("reason").columns, "reason"
    )


def enforce_constraints(
    tables: CoreTables, store: Store
) -> tuple[CoreTables, CoreTables]:
    """Write valid rows to ``<table>`` and invalid rows to ``rejected/<table>``; return both.

    Parent tables are validated first, so rejections cascade to child rows and the valid tables
    contain no orphans.
    """
    valid_tables: dict[str, DataFrame] = {}
    rejected_tables: dict[str, DataFrame] = {}

    def validate_and_write(table: str) -> None:
        validated = check_rules(table, getattr(tables, table), valid_tables)
        valid_tables[table], rejected_tables[table] = execute_in_parallel(
            store.spark,
            partial(get_core_table(store, table).replace, filter_valid_rows(validated)),
            partial(store.table(f"rejected/{table}").replace, rejected(validated)),
        )

    execute_in_parallel(
        store.spark,
        partial(validate_and_write, "users"),
        partial(validate_and_write, "campaigns"),
    )
    validate_and_write("ads")
    validate_and_write("ad_events")
    return CoreTables(**valid_tables), CoreTables(**rejected_tables)


def run_enforce_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the stored tables into valid and rejected rows, and list the rejections."""
    _, rejected_tables = enforce_constraints(
        Dataset(spark, data_dir).core, Store(spark, output_dir)
    )
    return union_all(
        df.select(
            F.lit(table).alias("table_name"),
            F.col(PRIMARY_KEYS[table]).cast("string").alias("row_id"),
            "reason",
        )
        for table, df in rejected_tables.by_name().items()
    )


def _with_rejection_reason(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Set ``reason`` to the first violated rule, preserving any reason from an earlier check."""
    existing_reason = [F.col("reason")] if "reason" in df.columns else []
    return df.withColumn("reason", F.coalesce(*existing_reason, first_match(rules)))


def _is_unknown_gender() -> Column:
    gender = standard_gender(F.trim("user_gender"))
    return ~F.lower(gender).isin(*[allowed.lower() for allowed in GENDERS])


def _cleaned_length(column: str) -> Column:
    """Return the value's length after cleaning, which trims all string columns except ids."""
    return F.length(column if column == "user_id" else F.trim(column))
