"""Corpus table readers, the train/test split and label sampling."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.columns import url_path


@dataclass(frozen=True)
class Corpus:
    """Reader for the ``<name>.parquet`` tables in a data directory."""

    spark: SparkSession
    location: str

    @cached_property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id, text, lang, source, n_chars``."""
        return self._read("documents")

    @cached_property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) labels for a subset of the documents: ``doc_id, quality, toxic``."""
        return self._read("labels")

    @cached_property
    def pages(self) -> DataFrame:
        """The pages table: ``page_id, url, html``."""
        return self._read("pages")

    @cached_property
    def benchmark(self) -> DataFrame:
        """The benchmark table: ``item_id, text``."""
        return self._read("benchmark")

    @property
    def training_labels(self) -> DataFrame:
        """The labels, excluding the held-out test set."""
        return self.labels.filter(~held_out())

    @property
    def document_urls(self) -> DataFrame:
        """``doc_id, url`` for pages whose URL path ends in a document id, e.g. /en/17.html."""
        doc_id = F.regexp_extract(url_path(), r"/([0-9]+)(/|\.html)?$", 1).try_cast(
            "long"
        )
        return self.pages.select(doc_id.alias("doc_id"), "url").dropna()

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the held-out test set (one third of the documents)."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def sample_labels(labels: DataFrame, label_col: str, max_size: int) -> DataFrame:
    """Return ``doc_id, label`` for a deterministic sample of at most ``max_size`` documents.

    ``label`` is ``label_col`` as 0 or 1; conflicting labels for a document resolve to 1. Rows with
    a null id or label are ignored.
    """
    labeled_df = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    return (
        labeled_df.filter(uniform_hash * labeled_df.count() < max_size)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(uniform_hash, "doc_id")
        .limit(max_size)
    )
