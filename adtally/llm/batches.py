"""Helpers for running NumPy and Arrow code on batches of rows with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Intermediate arrays are several times the size of a batch and should fit in the CPU cache.
MAX_BATCH_BYTES = 2**20
# Each batch is copied off-heap several times during transfer from the JVM to Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


def make_batch_udf(
    kernel: Callable[..., Mapping],
    output_ddl: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that returns a struct with the schema ``output_ddl``.

    The kernel receives one Arrow array per input column, totaling at most ``max_batch_bytes`` unless
    the batch is a single row. It must map each output field name to an array of the same length.
    """
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _iter_bounded_batches(batches, max_batch_bytes):
            results = kernel(*chunk.flatten())
            yield pa.RecordBatch.from_pydict(results, arrow_schema).to_struct_array()

    kernel_udf = F.arrow_udf(apply_kernel, spark_schema)
    return lambda *columns: kernel_udf(
        F.struct(
            *[column.alias(f"argument_{index}") for index, column in enumerate(columns)]
        )
    )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    output_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform``, row by row and in order.

    Rows and nested structs are passed as dictionaries, and array columns as NumPy arrays.
    """
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = _iter_bounded_batches(
            (batch.to_struct_array() for batch in batches), MAX_BATCH_BYTES
        )
        buffer, buffer_size = [], 0
        for result in transform(
            row for chunk in chunks for row in _to_python_values(chunk)
        ):
            buffer.append(result)
            buffer_size += sum(
                len(value) if hasattr(value, "__len__") else 8
                for value in result.values()
            )
            if buffer_size >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(transform_partition, spark_schema)


def split_batch(batch: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split a batch into consecutive slices, each at most ``max_bytes`` in size or a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch[: len(batch) // 2], max_bytes)
        yield from split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _iter_bounded_batches(
    batches: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    for batch in batches:
        yield from split_batch(batch, max_bytes)
        # Workers are reused across tasks, so Arrow's pool would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def _to_python_values(array: pa.Array) -> list:
    if pa.types.is_struct(array.type):
        rows = zip(*map(_to_python_values, array.flatten()), strict=True)
        field_names = [field.name for field in array.type]
        return [dict(zip(field_names, values, strict=True)) for values in rows]
    if pa.types.is_list(array.type):
        end_offsets = np.cumsum(array.value_lengths().fill_null(0).to_numpy())
        return np.split(array.flatten().to_numpy(), end_offsets[:-1])
    return array.to_pylist()
