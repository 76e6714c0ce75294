"""Scratch space on the cluster's shared storage, where intermediate data survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from adtally.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/adtally-{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them.

    This truncates the lineage, freezes non-deterministic results, and gives the planner accurate
    size statistics. Unlike a checkpoint, the copy is columnar, so it supports column pruning.
    The files are deleted when the enclosing :func:`scratch_scope` or the application exits.
    The result is bound to ``spark``, which defaults to the session of ``rows``.
    """
    return _write_scratch(_scope.get(), rows, spark, partition_by)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the data materialized inside the block on exit.

    Yields a function that materializes in the outer scope, for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(_write_scratch, _scope.get())
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield materialize_in_outer_scope


def _write_scratch(
    scope: ExitStack | None,
    rows: DataFrame,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    spark = spark or rows.sparkSession
    temp_dir = files.TemporaryFolder(spark, get_shared_folder(spark))
    if scope:
        scope.callback(temp_dir.release)
    rows.write.save(temp_dir.location, "parquet", "append", partition_by)
    return spark.read.schema(rows.schema).parquet(temp_dir.location)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients.

    The rows are converted through Arrow, so reading them does not need a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
