"""Pipeline that turns raw documents into a tokenized training corpus, with stages listed in order.

Each stage takes the session, the previous stage's output and the data directory. All stages
except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import bpe
from adtally.llm.columns import document_text
from adtally.llm.corpus import Corpus
from adtally.llm.decontamination import drop_contaminated
from adtally.llm.jaccard_join import drop_near_duplicates
from adtally.llm.line_dedup import drop_duplicate_lines
from adtally.llm.toxic_lexicon import learn_lexicon
from adtally.llm.toxicity import drop_toxic
from adtally.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels. Null and empty texts are kept."""
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(docs, learn_lexicon(corpus.documents, corpus.training_labels))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and drop documents left empty."""
    return drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Texts without words are never clustered and are kept. Rows with the same id are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and whether they decode to the original."""
    return bpe.round_trip(docs, bpe.Vocabulary.load()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == document_text().cast("binary")).alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor
    recomputes at most part of one stage. A stage's input and scratch tables are cleaned up once
    its output is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return Corpus(spark, sf_dir).documents
        *upstream_stages, (_, stage) = stages
        with scratch_scope() as persist_result:
            return persist_result(stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)
