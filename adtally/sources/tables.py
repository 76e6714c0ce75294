"""Versioned output tables with atomic commits.

Overwriting a directory in place loses the table if the job fails halfway. Instead, every write goes
to a new subdirectory, which is committed once Spark writes its ``_SUCCESS`` marker::

    campaign_risk_flags/
        00000001-full-3f9c01aa/          superseded
        00000002-full-b27d5e10/          latest full write
        00000003-delta-77c0d4e2-batch/   rows inserted or updated since

Each commit records the directories it depends on, so the latest commit is enough to resolve the
current snapshot. Nothing is deleted, so writes never affect concurrent readers and a job can
overwrite a table that it reads. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from adtally.session import execute_in_parallel
from adtally.sources import files
from adtally.sources.scratch import create_small_dataframe, new_scratch_path

FULL, DELTA, FOLD = "full", "delta", "fold"
LAYOUT_FILE = "_layout.json"

# Tombstone column: upserting a row with this set to true deletes its key from the table.
REMOVED = "_removed"

# Compact a partition once it spans more than this many commits, to keep reads cheap.
FOLD_AFTER = 16

_PART = "part"
_WRITE_NAME = re.compile(rf"[0-9]+-({FULL}|{DELTA}|{FOLD})-")


class TableSnapshot(NamedTuple):
    """Table metadata as of a commit: each partition's commits and each writer's last tagged one."""

    schema: dict
    key: list[str]
    partition: str | None
    parts: dict[str, list[str]]
    tagged: dict[str, str]


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of commits.

    With a ``key``, a later row replaces an earlier one with the same key. ``partition`` is a SQL
    expression for a date or number that must never change for a key; upserts and lookups use it for
    partition pruning. Alternatively, ``partition_by`` partitions an overwrite-only table by its own
    columns. With a ``schema``, the table always has those columns and reads as empty before its
    first commit.

    Every write returns the rows it wrote, read back from storage. A ``tag`` of the form
    ``writer.number`` makes a write idempotent: retrying a writer's last write, as a restarted
    stream does, is a no-op.
    """

    spark: SparkSession
    location: str
    key: Sequence[str] = ()
    schema: str | None = None
    partition: str | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has at least one successful commit."""
        return self._latest() is not None

    def layout(self) -> TableSnapshot | None:
        """Return the current snapshot, or None before the first commit."""
        latest = self._latest()
        return self._layout_after(latest) if latest else None

    def current_folders(self) -> list[str]:
        """Return the paths of the latest commit and the earlier commits it still references."""
        if not (latest := self._latest()):
            return []
        commits = {latest}.union(*self._layout_after(latest).parts.values())
        return [f"{self.location}/{name}" for name in sorted(commits)]

    def superseded_folders(self) -> list[str]:
        """Return the paths of old versions and failed writes, safe to expire once readers finish.

        A stream's last upsert is excluded because a restart may need to read it again.
        """
        if not (latest := self._latest()):
            return []
        snapshot = self._layout_after(latest)
        retained = set(snapshot.tagged.values() if snapshot.key else ()).union(
            *snapshot.parts.values()
        )
        candidates = {
            name for name in self._write_names() if _number(name) <= _number(latest)
        }
        return [
            f"{self.location}/{name}"
            for name in sorted(candidates - retained - {latest})
        ]

    def read(self, partition_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the current rows, optionally pruning partitions by their string value."""
        return self._read(self.layout(), partition_filter)

    def read_matching(
        self, df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current rows that match ``df`` on the table key, or on the ``on`` columns."""
        snapshot = self.layout()
        partition_filter = (
            self._partitions_of(snapshot, df).__contains__ if snapshot else None
        )
        return self._read(
            snapshot, partition_filter, df.select(*(on or self.key)).distinct()
        )

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._write(df, FULL, tag)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append ``df`` to the table."""
        if self.partition_by:
            raise ValueError(
                "A table that is laid out by its columns can only be replaced"
            )
        return self._write(df, DELTA, tag)

    def upsert(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Insert, update or delete rows by key; ``df`` must not contain duplicate keys."""
        if not self.key:
            raise ValueError("An upsert needs a table with a key")
        written_df = self.append(df, tag)
        parts = self.layout().parts
        if to_compact := {
            part for part, commits in parts.items() if len(commits) > FOLD_AFTER
        }:
            self._write(self.read(to_compact.__contains__), FOLD, "", to_compact)
        return written_df

    def compact(self) -> str:
        """Compact the table into one directory that any Parquet reader can use; return its path."""
        if len(self.current_folders()) != 1:
            self._write(self.read(), FOLD, "", self.layout().parts)
        return self.current_folders()[0]

    def combined_with(self, updates: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate ``updates`` by key, together with each key's existing row, if any."""
        if self.exists():
            updates = self.read_matching(updates).unionByName(
                updates, allowMissingColumns=True
            )
        return updates.groupBy(*self.key).agg(*aggregates)

    def _write_names(self) -> list[str]:
        return list(
            filter(_WRITE_NAME.match, files.list_directory(self.spark, self.location))
        )

    def _latest(self) -> str | None:
        for name in reversed(self._write_names()):
            if files.exists(self.spark, f"{self.location}/{name}/_SUCCESS"):
                return name
        return None

    def _layout_after(self, name: str) -> TableSnapshot:
        """Load a commit's base snapshot and add the partitions that the commit wrote."""
        snapshot_json = files.read_text(
            self.spark, f"{self.location}/{name}/{LAYOUT_FILE}"
        )
        snapshot = TableSnapshot(**json.loads(snapshot_json))
        for part in self._parts_in(snapshot, name):
            snapshot.parts.setdefault(part, []).append(name)
        return snapshot

    def _parts_in(self, snapshot: TableSnapshot, name: str) -> list[str]:
        if not snapshot.partition:
            return [""]
        entries = files.list_directory(self.spark, f"{self.location}/{name}")
        return [
            entry.partition("=")[2]
            for entry in entries
            if entry.startswith(f"{_PART}=")
        ]

    def _partitions_of(self, snapshot: TableSnapshot, df: DataFrame) -> set[str]:
        if not snapshot.partition:
            return {""}
        return {
            part
            for (part,) in df.select(_partition_value(snapshot)).distinct().collect()
        }

    def _read(
        self,
        snapshot: TableSnapshot | None,
        partition_filter: Callable[[str], bool] | None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        if not snapshot and self.schema:
            return create_small_dataframe(self.spark, [], self.schema)
        if not snapshot:
            raise FileNotFoundError(f"No complete table at {self.location}")
        parts = {
            p: names
            for p, names in snapshot.parts.items()
            if not partition_filter or partition_filter(p)
        }
        scan_only = {
            p: names
            for p, names in parts.items()
            if len(names) == 1 or not snapshot.key
        }
        dfs = [_filter_by_keys(self._scan(snapshot, scan_only), keys)]
        if to_merge := {
            part: names for part, names in parts.items() if part not in scan_only
        }:
            df = self._scan(snapshot, to_merge)
            # Commit directories are numbered, so a key's latest version has the greatest file path.
            latest = F.max_by(F.struct(*df.columns), "_file").alias("row")
            versions = _filter_by_keys(
                df.withColumn("_file", F.col("_metadata.file_path")), keys
            )
            dfs.append(versions.groupBy(*snapshot.key).agg(latest).select("row.*"))
        df = reduce(DataFrame.unionByName, dfs)
        return df.filter(f"{REMOVED} IS NOT TRUE").drop(REMOVED) if snapshot.key else df

    def _scan(
        self, snapshot: TableSnapshot, parts: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        declared_schema = self.schema and StructType.fromDDL(self.schema)
        schema = declared_schema or StructType.fromJson(snapshot.schema)
        if snapshot.key:
            schema = schema.add(REMOVED, BooleanType())
        paths = [
            f"{self.location}/{name}"
            + (f"/{_PART}={part}" if snapshot.partition else "")
            for part, names in parts.items()
            for name in names
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        df = self.spark.read.load(paths, self.file_format, schema, **self.options)
        return df.select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        commit_type: str,
        tag: str,
        compacted_parts: Collection[str] = (),
    ) -> DataFrame:
        latest = self._latest()
        empty_snapshot = TableSnapshot(
            df.drop(REMOVED).schema.jsonValue(), [*self.key], self.partition, {}, {}
        )
        base_snapshot = self._layout_after(latest) if latest else empty_snapshot
        writer_id = tag.partition(".")[0]
        if tag and (name := base_snapshot.tagged.get(writer_id, "")).endswith(
            f"-{tag}"
        ):
            commit_exists = files.exists(self.spark, f"{self.location}/{name}")
            return self._rows_of_write(base_snapshot, name) if commit_exists else df

        version = _number(latest) + 1 if latest else 1
        name = "-".join(
            filter(None, [f"{version:08d}", commit_type, uuid.uuid4().hex[:8], tag])
        )
        snapshot = empty_snapshot if commit_type == FULL else base_snapshot
        snapshot = snapshot._replace(
            schema=empty_snapshot.schema,
            parts={
                part: names
                for part, names in snapshot.parts.items()
                if part not in compacted_parts
            },
            tagged=base_snapshot.tagged | ({writer_id: name} if tag else {}),
        )
        path = f"{self.location}/{name}"
        partition_by = list(self.partition_by)
        files.create_text_file(
            self.spark, f"{path}/{LAYOUT_FILE}", json.dumps(snapshot._asdict())
        )
        if snapshot.partition:
            df = df.withColumn(_PART, _partition_value(snapshot)).hint(
                "rebalance", _PART
            )
            partition_by = [_PART]
        options = {
            **self.options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        df.write.save(path, self.file_format, "append", partition_by, **options)
        return self._rows_of_write(snapshot, name)

    def _rows_of_write(self, snapshot: TableSnapshot, name: str) -> DataFrame:
        parts = {part: [name] for part in self._parts_in(snapshot, name)}
        return self._scan(snapshot, parts).drop(REMOVED)


def _number(commit_name: str) -> int:
    return int(commit_name.partition("-")[0])


def _partition_value(snapshot: TableSnapshot) -> Column:
    return F.coalesce(F.expr(snapshot.partition).cast("string"), F.lit("none"))


def _filter_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    if keys is None:
        return df
    lookup_keys = keys.toDF(*[f"_wanted_{name}" for name in keys.columns])
    conditions = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
    ]
    return df.join(lookup_keys, conditions, "left_semi")


class Store:
    """The output directory for a job's tables; defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = (
            str(location).rstrip("/") if location else new_scratch_path(spark, "output")
        )

    def table(self, name: str, **table_options) -> Table:
        """Return the named table; ``table_options`` sets the optional fields of :class:`Table`."""
        return Table(self.spark, f"{self.location}/{name}", **table_options)

    def section(self, name: str) -> Store:
        """Return a store in a subdirectory, for grouping related tables."""
        return Store(self.spark, f"{self.location}/{name}")

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables in parallel."""
        writes = [partial(self.table(name).replace, df) for name, df in tables.items()]
        return dict(zip(tables, execute_in_parallel(self.spark, *writes), strict=True))
