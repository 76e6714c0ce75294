"""Line-based CSV parsing, so malformed lines can be quarantined with their file and line number.

Fields are comma-separated, optionally in double quotes with inner quotes doubled, and mapped to
columns by position. Multiline records are not supported, which keeps files splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from adtally.functions.logic import first_match
from adtally.operators.skew import is_broadcastable
from adtally.schemas import CSV_LINES
from adtally.sources.scratch import materialize

# Broadcast line offsets (two longs per split) for up to this many splits, or about 256 TB of input.
MAX_BROADCAST_SPLITS = 2_000_000

# Field values parsed as null, whether quoted or not.
NULL_MARKERS = ("", r"\N")

# Required format per type. Casts alone would also accept padding, exponents and partial dates.
VALUE_PATTERNS = {
    IntegerType: r"[+-]?[0-9]+",
    LongType: r"[+-]?[0-9]+",
    DecimalType: r"[+-]?[0-9]+(\.[0-9]+)?",
    DateType: r"[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}",
    TimestampNTZType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Matches a comma followed by a quoted field or a field that contains no quotes.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``file_name, line_no, line_text``.

    Large files are read in parallel splits. A line's number is its position within its split plus
    the line count of the file's preceding splits, so no file has to go through a single task.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    first_line_no = F.sum("lines").over(cumulative_window) - F.col("lines") + 1
    split_id = F.xxhash64("file_name", "split").alias("split_id")
    offsets_df = materialize(
        lines_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.min("position").alias("first_position"))
        .select(split_id, (first_line_no - F.col("first_position")).alias("shift"))
    )
    if is_broadcastable(offsets_df) or offsets_df.count() <= MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    joined_df = lines_df.withColumn("split_id", split_id).join(offsets_df, "split_id")
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return joined_df.select("file_name", line_no, "line_text")


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into typed columns, keeping the raw line and adding a ``reason`` if malformed.

    Headers and empty lines are skipped. Text must be preserved verbatim, which rules out
    ``from_csv``: it drops some rare characters, and fails the job on a line with too many commas.
    """
    line = F.col("line_text")
    data_lines_df = lines_df.filter((F.col("line_no") != 1) & ~line.isin("", "\r"))
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    has_quotes = line.contains('"')
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN)
    )
    split_fields = F.when(has_quotes, quoted_fields).otherwise(F.split(record, ","))
    df = _with_columns_evaluated_once(data_lines_df, fields=split_fields)

    fields = F.col("fields")
    structure_errors = {
        "stray_quote": has_quotes & (F.array_join(fields, ",") != record),
        "wrong_field_count": F.size(fields) != len(schema),
    }
    raw_values = {
        name: _unquote_field(F.get(fields, index))
        for index, name in enumerate(schema.names)
    }
    df = _with_columns_evaluated_once(
        df, **raw_values, reason=first_match(structure_errors)
    )

    columns_to_validate = [
        field.name for field in schema if type(field.dataType) in VALUE_PATTERNS
    ]
    typed_values = {
        field.name: _parse_value(F.col(field.name), field.dataType) for field in schema
    }
    presence_flags = {
        f"has_{name}": ~F.col(name).isin(*NULL_MARKERS) for name in columns_to_validate
    }
    df = _with_columns_evaluated_once(
        df, **typed_values, **presence_flags, reason=F.col("reason")
    )

    value_errors = {
        f"bad_{name}": F.col(f"has_{name}") & F.col(name).isNull()
        for name in columns_to_validate
    }
    reason = F.coalesce("reason", first_match(value_errors))
    return df.select(*CSV_LINES.names, *schema.names, reason.alias("reason"))


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of the well-formed lines."""
    return parsed.filter(F.col("reason").isNull()).drop(*CSV_LINES.names, "reason")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, line number and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*CSV_LINES.names, "reason")


def _with_columns_evaluated_once(lines_df: DataFrame, **columns: Column) -> DataFrame:
    """Select the raw line columns plus ``columns``, evaluating each expression once per row.

    With a plain projection, predicate pushdown would copy a column's whole expression into every
    downstream filter on it. The generator acts as an optimization barrier.
    """
    struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return lines_df.select(*CSV_LINES.names, F.inline(F.array(struct)))


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; return null if it is malformed, invalid or out of range."""
    if isinstance(data_type, StringType):
        return F.when(~text.isin(*NULL_MARKERS), text)
    matches_format = text.rlike(rf"\A{VALUE_PATTERNS[type(data_type)]}\z")
    if isinstance(data_type, DateType):
        text = F.array_join(F.reverse(F.split(text, "-")), "-")
    return F.when(matches_format, text.try_cast(data_type))
