"""Tests for output tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from adtally.sources import scratch, tables
from tests.support import bag


@pytest.fixture
def pairs(spark):
    return lambda *rows: scratch.create_small_dataframe(
        spark, rows, "key STRING, value BIGINT"
    )


def test_failed_write_preserves_existing_rows(spark, store, pairs):
    table = store.table("t")
    table.replace(pairs(("a", 1)))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "'b' AS key", "if(id = 7, raise_error('lost'), id)"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert bag(table.read()) == bag([("a", 1)])

    table.replace(pairs(("c", 3)))
    assert bag(table.read()) == bag([("c", 3)])
    assert len(table.superseded_folders()) == 2


def test_overwriting_table_from_itself_preserves_reader_snapshot(store, pairs):
    table = store.table("t")
    snapshot_df = table.replace(pairs(("a", 1)))
    original_folders = table.current_folders()
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert (bag(snapshot_df), bag(table.read())) == (bag([("a", 1)]), bag([("a", 2)]))
    assert table.superseded_folders() == original_folders


def test_tagged_write_is_idempotent(store, pairs):
    table = store.table("t")
    table.append(pairs(("a", 1)), "first-batch")
    retry_df = table.append(pairs(("b", 2)), "first-batch")
    assert bag(retry_df) == bag(table.read()) == bag([("a", 1)])


def test_upserts_replace_by_key_and_are_compacted(store, pairs, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_AFTER", 2)
    table = store.table("t", key=["key"])
    table.upsert(pairs(("a", 1), ("b", 1), (None, 1)), "one")
    table.upsert(pairs(("a", None), (None, 2)), "two")
    assert bag(store.table("t").read()) == bag([("a", None), ("b", 1), (None, 2)])

    table.upsert(pairs(("c", 3)), "three")
    table.upsert(pairs(("a", 1)), "one")
    assert len(table.current_folders()) == 1
    assert bag(table.read()) == bag([("a", None), ("b", 1), ("c", 3), (None, 2)])


def test_repeated_upserts_do_not_rewrite_unaffected_partition(store, pairs):
    table = store.table("t", key=["key"], partition="length(key)")
    table.replace(pairs(("a", 0), ("untouched", 0)))
    unaffected_files = table.read("9".__eq__).inputFiles()
    for batch_id in range(40):
        table.upsert(pairs(("a", batch_id)), f"stream.{batch_id}")
    assert bag(table.read()) == bag([("a", 39), ("untouched", 0)])
    assert table.read("9".__eq__).inputFiles() == unaffected_files
    assert len(table.layout().parts["1"]) <= tables.FOLD_AFTER


def test_upsert_can_delete_key(store, pairs):
    table = store.table("t", key=["key"], partition="length(key)")
    table.replace(pairs(("a", 1), ("b", 1)))
    changes_df = pairs(("a", 0), ("b", 2), ("new", 0))
    table.upsert(changes_df.withColumn(tables.REMOVED, F.expr("value = 0")))
    assert bag(table.read()) == bag([("b", 2)])
    table.compact()
    assert bag(table.read()) == bag([("b", 2)])


def test_combined_with_aggregates_only_changed_keys(store, pairs):
    table = store.table("t", key=["key"])
    table.replace(pairs(("a", 1), ("b", 10)))
    combined_df = table.combined_with(
        pairs(("a", 2), ("a", 4), ("c", 5)), F.sum("value")
    )
    assert bag(combined_df) == bag([("a", 7), ("c", 5)])


def test_empty_partitioned_table_preserves_schema(store, pairs):
    store.table("t", partition_by=["key"]).replace(pairs())
    assert store.table("t").read().dtypes == [("key", "string"), ("value", "bigint")]


def test_reading_missing_table_fails_without_schema(store):
    assert store.table("t", schema="key STRING").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        store.table("t").read()


def test_scratch_scope_deletes_only_its_own_tables(pairs):
    outer_df = scratch.materialize(pairs(("a", 1)))
    with scratch.scratch_scope():
        scoped_file = Path(urlparse(scratch.materialize(outer_df).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.parent.exists()
    assert bag(outer_df) == bag([("a", 1)])


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session({}))
