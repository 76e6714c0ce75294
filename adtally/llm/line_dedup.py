"""Line-level deduplication to remove boilerplate such as menus, footers and licence notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import coalesce_zero
from adtally.llm.columns import WHITESPACE, ascii_lower, document_text, let, row_key
from adtally.llm.corpus import Corpus
from adtally.llm.frames import staged, unique_column_name, with_lookup_results
from adtally.operators.joins import skew_safe_join
from adtally.sources.scratch import materialize

MIN_DOCUMENTS = 3
MIN_LINE_LENGTH = 20

# Use a 128-bit hash because 64 bits would cause collisions at web-crawl scale.
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def dedup_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LINE_LENGTH,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text`` and add ``n_lines`` and ``n_dropped``.

    Text is split on line feeds, and ``n_lines`` is the line count before deduplication. Lines are
    compared after trimming whitespace and ASCII lowercasing. A line of at least ``min_length``
    characters that appears in at least ``min_documents`` documents is kept only in the document
    with the largest ``doc_id``, which retains every occurrence.

    Null or empty text counts as one line and is unchanged. Rows with the same id count as one
    document, and all are returned. Rows with a null id are not counted and pass through unchanged.
    """

    def build_result(dropped: Column) -> Column:
        return F.struct(
            _remove_lines(dropped["positions"]).alias("text"),
            F.size(_split_lines()).cast("long").alias("n_lines"),
            coalesce_zero(F.array_size(dropped["positions"]))
            .cast("long")
            .alias("n_dropped"),
        )

    return with_lookup_results(
        docs,
        row_key(),
        _find_lines_to_drop(docs, min_documents, min_length),
        build_result,
    )


def drop_duplicate_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LINE_LENGTH,
) -> DataFrame:
    """Deduplicate lines like :func:`dedup_lines`, without adding columns.

    Rows that lose all their words are dropped. If present, ``n_chars`` is recomputed for rows whose
    text changed.
    """
    changed_col = unique_column_name(docs, "_changed")

    def build_result(dropped: Column) -> Column:
        text = _remove_lines(dropped["positions"])
        return F.struct(text.alias("text"), dropped.isNotNull().alias(changed_col))

    dropped_lines = _find_lines_to_drop(docs, min_documents, min_length)
    cleaned = with_lookup_results(docs, row_key(), dropped_lines, build_result)
    if "n_chars" in docs.columns:
        length = F.when(F.col(changed_col), F.length("text")).otherwise(
            F.col("n_chars")
        )
        cleaned = cleaned.withColumn("n_chars", length)
    has_words = F.btrim("text", F.lit(WHITESPACE)) != ""
    return cleaned.filter(~F.col(changed_col) | has_words).drop(changed_col)


def _split_lines() -> Column:
    return F.split(document_text(), "\n")


def _find_lines_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``positions`` of the lines to drop for each affected row ``key``."""
    with staged(docs.sparkSession) as materialize_result:
        line_hashes = materialize(
            docs.select(row_key().alias("key"), "text")
            .select("key", F.posexplode(_split_lines()).alias("position", "line"))
            .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
            .filter(F.length("line") >= min_length)
            .withColumn("line", ascii_lower(F.col("line")))
            .withColumns(
                {name: F.xxhash64(F.lit(name), "line") for name in _LINE_HASH_COLUMNS}
            )
            .drop("line")
        )
        duplicates = materialize(
            line_hashes.select(*_LINE_HASH_COLUMNS, "key.doc_id")
            .distinct()
            .groupBy(*_LINE_HASH_COLUMNS)
            .agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
            .filter(F.col("documents") >= min_documents)
        )
        return materialize_result(
            skew_safe_join(
                line_hashes, duplicates, _LINE_HASH_COLUMNS, "inner", spread_by="key"
            )
            .filter(F.col("key.doc_id") != F.col("keeper"))
            .groupBy("key")
            .agg(F.collect_set("position").alias("positions"))
        )


def _remove_lines(positions: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    original_text = F.col("text").cast("string")
    return F.when(positions.isNull(), original_text).otherwise(
        let(_split_lines(), rebuild_text)
    )


def run_line_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LINE_LENGTH,
) -> DataFrame:
    """Count the duplicate lines dropped from each document and hash the remaining text."""
    cleaned = dedup_lines(Corpus(spark, data_dir).documents, min_documents, min_length)
    digest = F.sha2(document_text(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


# DuckDB SQL equivalent of run_line_dedup.
LINE_DEDUP_SQL = r"""
WITH parts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM parts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
), judged AS (
    SELECT *, length(line_key) >= 20
              AND count(DISTINCT doc_id) OVER same_line >= 3
              AND doc_id < max(doc_id) OVER same_line AS dropped
    FROM keyed WINDOW same_line AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
