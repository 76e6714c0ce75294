"""Read and write WARC files (ISO 28500).

Each record is a row with a ``header`` (the lines from ``WARC/1.1`` up to the blank line) and a
binary content ``block``.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, takewhile
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.batches import MAX_BATCH_BYTES, map_rows
from adtally.session import clone_session

# Terminates both the header and the block.
SEPARATOR = "\r\n\r\n"

_RECORD_SCHEMA = (
    "archive STRING, offset BIGINT, header STRING, block BINARY, error STRING"
)
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_LENGTH_LINE = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,18})\s*$")
# Delimits records, but may also occur inside a block.
_RECORD_BOUNDARY = "\nWARC/"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def header_field(name: str) -> Column:
    """Return the value of the first ``header`` field with this name (case-insensitive), or null."""
    value = F.regexp_extract("header", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into ``archive, offset, header, block, error`` rows.

    Files are streamed, so only one record needs to fit in memory. Each ``*.gz`` file is read by a
    single task, whether compressed as a whole or per record; other files are split across tasks.
    ``offset`` is measured in uncompressed bytes.
    For a corrupt record, ``error`` is ``no_length`` or ``truncated``, and parsing resumes at the
    next version line. Bytes outside any record are skipped.
    """
    # Split on the separator only to stream the bytes; records are parsed using Content-Length.
    gzip_chunks = spark.read.text(
        path, lineSep=SEPARATOR, pathGlobFilter="*.gz"
    ).select(
        F.col("_metadata.file_path").alias("archive"),
        F.lit(None).cast("long").alias("file_size"),
        F.lit(0).alias("start"),
        F.concat(F.col("value").cast("binary"), F.lit(SEPARATOR.encode())).alias(
            "chunk"
        ),
    )
    return map_rows(
        gzip_chunks.union(_read_uncompressed_chunks(spark, path)),
        _parse_archive_chunks,
        _RECORD_SCHEMA,
    )


def write_archives(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write one WARC file per partition to a new directory, ``output_dir``.

    Rows with a null header are dropped, and null blocks are written as empty.
    """
    header_bytes = F.concat("header", F.lit(SEPARATOR)).cast("binary")
    content = (
        F.concat(header_bytes, F.coalesce("block", F.lit(b"")))
        .cast("string")
        .alias("record")
    )
    writer = records.filter(F.col("header").isNotNull()).select(content).write
    writer.text(output_dir, compression=compression, lineSep=SEPARATOR)


def _read_uncompressed_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read the files not named ``*.gz`` into ``archive, file_size, start, chunk`` rows.

    A file's chunks with the same ``start`` are consecutive within one partition. They form a
    contiguous byte range beginning at that offset, and no record crosses either end of the range.
    """
    # Pin the split count so all scans use the same splits, even if executors or settings change.
    min_splits = spark.conf.get(
        _MIN_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
    )
    text_df = clone_session(spark, {_MIN_PARTITIONS_KEY: min_splits}).read.text(
        path, lineSep=_RECORD_BOUNDARY
    )
    chunks = text_df.filter(~F.col("_metadata.file_name").endswith(".gz")).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.concat(F.lit(_RECORD_BOUNDARY.encode()), F.col("value").cast("binary")).alias(
            "chunk"
        ),
        _is_single_record(F.col("value")).alias("is_record"),
    )
    # Safe to broadcast: one row per split, comparable to the file list Spark uses to plan the scan.
    with_offsets = chunks.join(
        F.broadcast(_resolve_split_offsets(chunks)), ["uri", "split"]
    )
    tail_chunks = (
        with_offsets.filter("in_tail")
        .withColumn("number", F.monotonically_increasing_id())
        .repartition("archive")
        .sortWithinPartitions("archive", "split", "number")
    )
    columns = ["archive", "file_size", "start", "chunk"]
    return (
        with_offsets.filter(~F.col("in_tail"))
        .select(columns)
        .union(tail_chunks.select(columns))
    )


def _is_single_record(text: Column) -> Column:
    """Check that the text between two boundaries is one header and a block of the declared length."""
    header = F.substring_index(text, SEPARATOR, 1)
    length = F.regexp_extract(
        header, f"(?d){_LENGTH_LINE.pattern.decode()}", 1
    ).try_cast("long")
    trailing_bytes = (
        F.octet_length(text) - F.octet_length(header) - len(SEPARATOR) - length
    )
    has_blank_line = header.rlike(r"(?dm)\n\s*$")
    return F.coalesce(
        trailing_bytes.between(0, len(SEPARATOR)) & ~has_blank_line, F.lit(False)
    )


def _resolve_split_offsets(chunks: DataFrame) -> DataFrame:
    """Return ``uri, split, archive, in_tail, start`` for each file split.

    After a chunk that is not exactly one record, only sequential parsing can determine which
    boundaries fall inside a block. That chunk's split and all later splits therefore form the
    file's tail and share one ``start`` offset.
    """
    splits = chunks.groupBy("uri", "split").agg(
        F.sum(F.length("chunk")).alias("size"), F.every("is_record").alias("is_regular")
    )
    file_window = Window.partitionBy("uri").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    bytes_before = F.sum(F.when(~F.col("in_tail"), F.col("size"))).over(
        preceding_window
    )
    return splits.withColumn(
        "in_tail", ~F.every("is_regular").over(file_window)
    ).select(
        "uri",
        "split",
        F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))).alias("archive"),
        "in_tail",
        (F.coalesce(bytes_before, F.lit(0)) - len(_RECORD_BOUNDARY)).alias("start"),
    )


class _ChunkStream(io.RawIOBase):
    """A read-only binary stream backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = chunks
        self._chunk = io.BytesIO()
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._chunk.readinto(buffer)):
            if (chunk := next(self._chunks, None)) is None:
                break
            self._chunk = io.BytesIO(chunk)
        self._position += bytes_read
        return bytes_read


def _parse_archive_chunks(chunks: Iterable[dict]) -> Iterator[dict]:
    for (archive, start), chunk_group in groupby(
        chunks, itemgetter("archive", "start")
    ):
        stream = io.BufferedReader(_ChunkStream(_iter_chunk_bytes(chunk_group, start)))
        # Skip the boundary prepended to the first chunk, which is not part of the file.
        stream.read(max(-start, 0))
        for line in stream:
            if _VERSION_LINE.fullmatch(line):
                location = {
                    "archive": archive,
                    "offset": start + stream.tell() - len(line),
                }
                yield location | _read_record(line, stream)


def _iter_chunk_bytes(chunks: Iterable[dict], position: int) -> Iterator[bytes]:
    for row in chunks:
        position += len(row["chunk"])
        yield row["chunk"]
    # A boundary at the end of the file produces no chunk, so restore it here.
    if position + len(_RECORD_BOUNDARY) == row["file_size"]:
        yield _RECORD_BOUNDARY.encode()


def _read_record(version_line: bytes, stream: io.BufferedReader) -> dict:
    header = b"".join([version_line, *takewhile(bytes.strip, stream)])
    length_match = _LENGTH_LINE.search(header)
    # A corrupt Content-Length may be huge, so read incrementally instead of allocating up front.
    parts = []
    remaining = int(length_match[1]) if length_match else 0
    while remaining and (part := stream.read(min(remaining, MAX_BATCH_BYTES))):
        parts.append(part)
        remaining -= len(part)
    return {
        "header": header.rstrip(b"\r\n").decode(errors="replace"),
        "block": b"".join(parts),
        "error": (
            "no_length" if not length_match else "truncated" if remaining else None
        ),
    }
