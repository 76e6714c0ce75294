"""Document toxicity scoring based on the clauses matched by the toxicity grammar."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.batches import make_batch_udf
from adtally.llm.columns import document_text
from adtally.llm.corpus import Corpus, held_out
from adtally.llm.frames import with_struct_fields
from adtally.llm.toxic_grammar import CUE_WORDS, Grammar, Symbol
from adtally.llm.toxic_lexicon import (
    DEFAULT_LEXICON,
    SAMPLE_SIZE,
    STEM_LENGTH,
    Lexicon,
    learn_lexicon,
)
from adtally.llm.words import TokenizedTexts, tokenize_on_punctuation

TOXICITY_THRESHOLD = 0.7

_RESULT_SCHEMA = "score DOUBLE, n_matched_clauses BIGINT, worst_clause STRING"


def score_toxicity(docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_matched_clauses`` and ``worst_clause`` columns.

    Clauses end at ``. ! ? ;`` and line feeds. They are treated as independent evidence of toxicity,
    so the score is ``1 - exp(-total weight)`` and surrounding clean text does not dilute it. A
    threat or an insult aimed at the reader scores above 0.7; an isolated, negated or reported one
    normally does not.

    Each row is scored from its own text in a single scan. Null or empty text scores 0.
    ``worst_clause`` is lowercased, and is null if nothing matches.
    """
    return with_struct_fields(
        docs, make_batch_udf(_Scorer(lexicon), _RESULT_SCHEMA)(document_text())
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = DEFAULT_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    results = make_batch_udf(_Scorer(lexicon), _RESULT_SCHEMA)(document_text())
    return docs.filter(results["score"] < threshold)


class _Scorer:
    """Scores a batch of texts, running the grammar only on clauses with an insult or harm verb."""

    def __init__(self, lexicon: Lexicon) -> None:
        insults = {
            word: (Symbol.INSULT, weight) for word, weight in lexicon.words.items()
        }
        cues = {
            word: (symbol, 1)
            for symbol, words in CUE_WORDS.items()
            for word in words.split()
        }
        vocabulary = insults | cues
        stems = [(Symbol.INSULT, weight) for weight in lexicon.stems.values()]
        # Out-of-vocabulary words get index -1, which selects the last entry.
        self._meanings = [*vocabulary.values(), *stems, (Symbol.WORD, 1)]
        symbols = [symbol for symbol, _ in self._meanings]
        self._is_suspect = np.isin(symbols, (Symbol.INSULT, Symbol.HARM))
        self._words = pa.array(list(vocabulary), pa.string())
        self._stems = pa.array(list(lexicon.stems), pa.string())
        self._grammar = Grammar()

    def __call__(self, texts: pa.Array) -> dict:
        words = tokenize_on_punctuation(texts)
        token_ids = self._entries(words)
        is_after_pause = words.follow(b",:")
        clause_bounds = np.append(0, np.flatnonzero(words.follow(b".!?;\n")))
        trigger_positions = np.flatnonzero(self._is_suspect[token_ids])

        total_weights = np.zeros(len(texts))
        max_weights = np.zeros(len(texts))
        match_counts = np.zeros(len(texts), np.int64)
        worst_clauses = [None] * len(texts)
        for clause_idx in np.unique(
            np.searchsorted(clause_bounds, trigger_positions, "right")
        ):
            start = clause_bounds[clause_idx - 1]
            end = clause_bounds[clause_idx]
            weight = self._weigh(token_ids[start:end], is_after_pause[start:end])
            text_idx = np.searchsorted(words.offsets, start, "right") - 1
            total_weights[text_idx] += weight
            match_counts[text_idx] += weight > 0
            if weight > max_weights[text_idx]:
                clause_bytes = words.data[words.starts[start] : words.ends[end - 1]]
                max_weights[text_idx], worst_clauses[text_idx] = (
                    weight,
                    clause_bytes.tobytes().decode(),
                )
        return {
            "score": 1 - np.exp(-total_weights),
            "n_matched_clauses": match_counts,
            "worst_clause": worst_clauses,
        }

    def _entries(self, words: TokenizedTexts) -> np.ndarray:
        tokens = words.strings()
        token_ids = pc.index_in(tokens, self._words)
        if len(self._stems):
            stem_ids = pc.index_in(
                pc.utf8_slice_codeunits(tokens, 0, STEM_LENGTH), self._stems
            )
            token_ids = pc.coalesce(token_ids, pc.add(stem_ids, len(self._words)))
        return token_ids.fill_null(-1).to_numpy()

    def _weigh(self, token_ids: np.ndarray, is_after_pause: np.ndarray) -> float:
        clause = []
        for token_id, follows_pause in zip(
            token_ids.tolist(), is_after_pause.tolist(), strict=True
        ):
            if follows_pause:
                clause.append((Symbol.PAUSE, 1))
            clause.append(self._meanings[token_id])
        return self._grammar.weigh(clause)


def run_toxicity(
    spark: SparkSession, data_dir: str, *, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Score every document for toxicity, using a lexicon learned from two thirds of the labels."""
    corpus = Corpus(spark, data_dir)
    lexicon = learn_lexicon(corpus.documents, corpus.training_labels, sample_size)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(corpus.documents, lexicon).select(
        "doc_id", held_out(), "score", predicted, "n_matched_clauses", "worst_clause"
    )
