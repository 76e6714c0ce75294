"""Persistent catalog views over stored tables, so BI tools can query by name instead of path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from adtally.sources.scratch import create_small_dataframe
from adtally.sources.tables import Store

_PUBLISHED_AS = "published_as"


def resolve_published_database(store: Store, database: str | None = None) -> str | None:
    """Save and return ``database`` if given; otherwise return the store's last saved database."""
    metadata_table = store.table(_PUBLISHED_AS)
    if database:
        metadata_table.replace(
            create_small_dataframe(store.spark, [[database]], "database STRING")
        )
    return database or (
        metadata_table.read().first().database if metadata_table.exists() else None
    )


def publish_table(store: Store, name: str, database: str) -> None:
    """Atomically point the view ``database.name`` at the table's current version."""
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    table = store.table(name)
    if table.layout().key:
        table.compact()
    dtypes = table.read().dtypes
    data_dirs = sorted(set().union(*table.layout().parts.values()))
    select_list = ", ".join(_quote_identifier(column) for column, _ in dtypes)
    scans = [
        f"SELECT {select_list} FROM {_quote_identifier('parquet', f'{table.location}/{d}')}"
        for d in data_dirs
    ]
    typed_nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {_quote_identifier(column)}"
        for column, dtype in dtypes
    )
    query = " UNION ALL ".join(scans) or f"SELECT {typed_nulls} WHERE false"
    _replace_view(store.spark, _quote_identifier(database, name), ["*"], f"({query})")


def republish(store: Store, name: str) -> None:
    """Point the table's catalog view at its current version, if the store has been published."""
    if database := resolve_published_database(store):
        publish_table(store, name, database)


def create_view(
    spark: SparkSession, database: str, name: str, table: str, columns: Sequence[str]
) -> None:
    """Create or replace the view ``database.name`` as a projection of a published table."""
    _replace_view(
        spark,
        _quote_identifier(database, name),
        columns,
        _quote_identifier(database, table),
    )


def _replace_view(
    spark: SparkSession, view: str, columns: Sequence[str], source: str
) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} FROM {source}"
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
