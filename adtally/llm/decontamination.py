"""Detect benchmark items in training documents, including edited or reordered copies.

A seed is an n-gram of ``min_match`` words. Documents and items that share enough seeds are compared
with greedy string tiling, and an item counts as leaked if the tiles cover enough of its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import coalesce_zero
from adtally.llm import ragged
from adtally.llm.batches import make_batch_udf, map_rows
from adtally.llm.columns import count_covered_words, document_text, row_key
from adtally.llm.corpus import Corpus
from adtally.llm.frames import (
    filter_by_keys,
    staged,
    with_struct_fields,
    with_lookup_results,
)
from adtally.llm.tiling import UnmarkedWords, greedy_string_tiling
from adtally.llm.words import RollingHash, TokenizedTexts, tokenize_on_punctuation
from adtally.operators.joins import skew_safe_join
from adtally.sources.scratch import materialize

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# Seeds that occur more often than this in the benchmark are treated as template text, e.g. a prompt.
TEMPLATE_USES = 20

# The seed filter uses roughly a thousand bits per seed, capped at 32 MB in total.
_FILTER_SPARSITY_BITS = 10
_MAX_FILTER_ADDRESS_BITS = 28

_ITEM = "item_words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
_EXCERPT = "doc_words ARRAY<BIGINT>, positions ARRAY<INT>, seeds ARRAY<BIGINT>"
_TILING = (
    "coverage DOUBLE, tiles ARRAY<STRUCT<item_start INT, doc_start INT, length INT>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` for pairs with at least ``min_coverage``.

    Coverage is the fraction of the item's words covered by tiles. Matching ignores case and
    punctuation, and a tile spans at least ``min_match`` words, so null texts and shorter items never
    match. Duplicate rows count once; rows with a null or shared id are evaluated on their own text.
    """
    leaks = _compute_leaks(docs, benchmark, min_match, min_coverage)
    return leaks.select("key.doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``contaminated`` and ``n_leaked_items`` to every row, based on :func:`find_leaks`.

    Also adds the ``item_id`` and ``coverage`` of the item with the highest coverage, breaking ties
    by lowest id. These are null and 0 for uncontaminated rows.
    """
    ranked_item = F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage")
    leak_stats = materialize(
        _compute_leaks(docs, benchmark, min_match, min_coverage)
        .groupBy("key")
        .agg(F.count("*").alias("items"), F.min(ranked_item).alias("best"))
    )

    def build_results(stats: Column) -> Column:
        return F.struct(
            stats.isNotNull().alias("contaminated"),
            coalesce_zero(stats["items"]).alias("n_leaked_items"),
            stats["best"]["item_id"].alias("item_id"),
            coalesce_zero(stats["best"]["coverage"]).alias("coverage"),
        )

    return with_lookup_results(docs, row_key(), leak_stats, build_results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds an item, leaving the rest unchanged."""
    contaminated_keys = _compute_leaks(docs, benchmark, min_match, min_coverage).select(
        "key"
    )
    return filter_by_keys(docs, row_key(), contaminated_keys, "left_anti")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    with staged(docs.sparkSession) as persist_result:
        item_udf = make_batch_udf(partial(_tokenize_items, min_match), _ITEM)
        items = with_struct_fields(
            benchmark.select("item_id", "text").distinct(), item_udf(document_text())
        )
        items = materialize(
            items.withColumn("item", F.xxhash64("item_id", "text")).drop("text")
        )
        seed_index = materialize(_build_seed_index(items, min_match, min_coverage))

        # Prune to the words of candidate seeds during the scan; no other word can be in a tile.
        excerpt_udf = make_batch_udf(
            partial(_extract_excerpts, min_match, _SeedFilter(items)), _EXCERPT
        )
        texts = docs.select(row_key().alias("key"), "text")
        excerpts = with_struct_fields(texts, excerpt_udf(document_text())).drop("text")
        excerpts = materialize(excerpts.filter(F.size("seeds") > 0))

        doc_seeds = excerpts.select(
            "key", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        max_covered_words = F.col("template_words") + F.col("seeded") * min_match
        candidates = materialize(
            skew_safe_join(doc_seeds, seed_index, "seed", "inner", spread_by="key")
            .groupBy("key", "item", "n_words", "template_words")
            .agg(F.sum("uses").alias("seeded"))
            .filter(max_covered_words / F.col("n_words") >= min_coverage)
            .select("key", "item")
        )
        pairs = skew_safe_join(
            candidates, items.drop("seeds"), "item", "inner", spread_by="key"
        )
        pairs = pairs.join(excerpts.drop("seeds").dropDuplicates(["key"]), "key")
        leak_schema = f"{pairs.select('key', 'item_id').schema.toDDL()}, {_TILING}"
        return persist_result(
            map_rows(
                pairs,
                partial(_tile_candidate_pairs, min_match, min_coverage),
                leak_schema,
            )
        )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from ``seed`` to ``item``, with the occurrence count in ``uses``.

    Template seeds would join every document containing the template to every item that uses it. If
    the template is too short to reach ``min_coverage`` on its own, its seeds are excluded and its
    ``template_words`` are assumed to match.
    """
    seeds = items.select(
        "item",
        F.size("item_words").alias("n_words"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    template_seeds = (
        seeds.groupBy("seed").count().filter(F.col("count") > TEMPLATE_USES)
    )
    is_template = F.col("count").isNotNull()
    item_seeds = (
        skew_safe_join(seeds, template_seeds, "seed", spread_by="item")
        .groupBy("item", "n_words")
        .agg(
            F.collect_list("seed").alias("all_seeds"),
            F.collect_list(F.when(~is_template, F.col("seed"))).alias("own_seeds"),
            F.collect_list(F.when(is_template, F.col("start"))).alias(
                "template_starts"
            ),
        )
        .withColumn("covered", count_covered_words(F.col("template_starts"), min_match))
    )
    is_short_template = F.col("covered") / F.col("n_words") < min_coverage
    seed_index = item_seeds.select(
        "item",
        "n_words",
        F.when(is_short_template, F.col("covered"))
        .otherwise(0)
        .alias("template_words"),
        F.when(is_short_template, F.col("own_seeds"))
        .otherwise(F.col("all_seeds"))
        .alias("seed"),
    ).withColumn("seed", F.explode("seed"))
    return seed_index.groupBy(*seed_index.columns).agg(F.count("*").alias("uses"))


class _SeedFilter:
    """A size-capped, single-hash Bloom filter of benchmark seeds, with few false positives."""

    def __init__(self, items: DataFrame) -> None:
        seeds = items.select(F.explode("seeds").alias("seed"))
        address_bits = min(
            seeds.count().bit_length() + _FILTER_SPARSITY_BITS, _MAX_FILTER_ADDRESS_BITS
        )
        self._shift = 64 - address_bits
        cells = (
            seeds.select(F.shiftrightunsigned("seed", self._shift).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS value"))
            .toArrow()
        )
        self._cells = np.zeros(2**address_bits // 64, np.int64)
        self._cells[cells["cell"].to_numpy()] = cells["value"].to_numpy()

    def passes(self, seeds: np.ndarray) -> np.ndarray:
        bit_indices = (seeds >> self._shift).view(np.int64)
        return (self._cells[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


def _extract_seeds(
    words: TokenizedTexts, hashes: np.ndarray, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and the hash of every seed in a batch."""
    seed_counts = np.maximum(np.diff(words.offsets) - min_match + 1, 0)
    starts = ragged.concat_ranges(words.offsets[:-1], seed_counts)
    return starts, RollingHash(hashes).between(starts, starts + min_match)


def _tokenize_items(min_match: int, texts: pa.Array) -> dict:
    words = tokenize_on_punctuation(texts)
    hashes = words.hashes()
    starts, seeds = _extract_seeds(words, hashes, min_match)
    return {
        "item_words": ragged.to_lists(hashes, words.offsets),
        "seeds": ragged.to_lists(seeds, np.searchsorted(starts, words.offsets)),
    }


def _extract_excerpts(
    min_match: int, seed_filter: _SeedFilter, texts: pa.Array
) -> dict:
    words = tokenize_on_punctuation(texts)
    hashes = words.hashes()
    starts, seeds = _extract_seeds(words, hashes, min_match)
    is_candidate = seed_filter.passes(seeds)
    word_indices = np.unique(starts[is_candidate][:, None] + np.arange(min_match))
    offsets = np.searchsorted(word_indices, words.offsets)
    positions = word_indices - words.offsets[ragged.owners(offsets)]
    return {
        "doc_words": ragged.to_lists(hashes[word_indices], offsets),
        "positions": ragged.to_lists(positions.astype(np.int32), offsets),
        "seeds": ragged.to_lists(
            seeds[is_candidate], np.searchsorted(starts[is_candidate], words.offsets)
        ),
    }


def _tile_candidate_pairs(
    min_match: int, min_coverage: float, pairs: Iterable[dict]
) -> Iterator[dict]:
    for pair in pairs:
        item = UnmarkedWords(pair["item_words"], np.arange(len(pair["item_words"])))
        tiles = greedy_string_tiling(
            item, UnmarkedWords(pair["doc_words"], pair["positions"]), min_match
        )
        coverage = sum(tile.length for tile in tiles) / len(item.words)
        if coverage >= min_coverage:
            pair_keys = {"key": pair["key"], "item_id": pair["item_id"]}
            yield pair_keys | {
                "coverage": coverage,
                "tiles": [tile._asdict() for tile in tiles],
            }


def run_decontamination(
    spark: SparkSession,
    data_dir: str,
    *,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Report each document's contamination status and best-matching benchmark item."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    return flag_contaminated(docs, corpus.benchmark, min_match, min_coverage).drop(
        "text"
    )
