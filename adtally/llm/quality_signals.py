"""Measurements that tell prose from junk, made with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.columns import WHITESPACE, count_covered_words, document_text, let
from adtally.llm.frames import with_struct_fields

WINDOW_WORDS = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as be by for from in is it of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el las los no para por se su una y"
).split()

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def measure(docs: DataFrame) -> DataFrame:
    """Per row, ``doc_id`` and these counts over its whole text, all 0 if that is null or empty.

    ==================  ====================================================================
    ``n_words``         runs of characters other than ASCII whitespace
    ``word_chars``      characters in words
    ``n_symbols``       characters of ``#*$%&|<>``
    ``n_dup_lines``     lines with a word that equal an earlier line
    ``n_repeat_words``  words in any window of eight words that the text holds more than once
    ``n_distinct``      different words
    ``n_stop_words``    different function words
    ``n_other_chars``   characters in words that are neither letters nor digits
    ``n_capitals``      capital letters
    ``n_exclamations``  exclamation marks
    ``n_lines``         lines with a word
    ==================  ====================================================================
    """
    text, words = F.col("text"), F.col("words")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_chars_not_in(text, r"[^#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            _may_have_repeats(words), _count_repeated_words(words)
        ).otherwise(0),
        "n_distinct": F.size(F.array_distinct("words")),
        "n_stop_words": F.size(F.array_intersect("words", F.lit(STOP_WORDS))),
        "n_other_chars": _count_chars_not_in(text, r"[\p{L}\s\p{M}\p{N}]"),
        "n_capitals": _count_chars_not_in(text, r"\P{Lu}"),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_lines": F.size("lines"),
    }
    texts = docs.select("doc_id", document_text().alias("text"))
    found_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    split = with_struct_fields(
        texts, F.struct(found_words.alias("words"), lines.alias("lines"))
    )
    return split.select(
        "doc_id", *[n.cast("long").alias(name) for name, n in counts.items()]
    )


def ratio_columns() -> dict[str, Column]:
    """The counts of :func:`measure` relative to the length of the text; null without words."""
    words = F.col("n_words")
    characters = F.col("word_chars")
    return {
        "symbols_per_word": F.try_divide("n_symbols", words),
        "punctuation_share": F.try_divide("n_other_chars", characters),
        "capital_share": F.try_divide("n_capitals", characters),
        "exclamations_per_word": F.try_divide("n_exclamations", words),
        "repeated_word_share": F.try_divide("n_repeat_words", words),
        "repeated_line_share": F.try_divide("n_dup_lines", F.col("n_lines")),
        "word_length": F.try_divide(characters, words),
        # Vocabulary grows like a power of the length, and function words like its logarithm.
        "vocabulary_growth": F.try_divide(F.log1p("n_distinct"), F.log1p(words)),
        "stop_word_variety": F.try_divide("n_stop_words", F.log1p(words)),
    }


def _count_chars_not_in(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _may_have_repeats(words: Column) -> Column:
    """Whether two windows hash alike. Most texts have none, and are spared the exact comparison."""

    def doubled(hashes: Column, width: int) -> Column:
        return let(
            hashes,
            lambda h: F.zip_with(h, F.slice(h, width + 1, F.size(h)), _hash_pair),
        )

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while 2 * width <= WINDOW_WORDS:
        hashes, width = doubled(hashes, width), 2 * width
    return F.size(F.array_distinct(hashes)) < F.size(words)


def _hash_pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _count_repeated_words(words: Column) -> Column:
    """The words in windows that occur more than once; sorting brings equal windows together."""

    def entry(_: Column, start: Column) -> Column:
        window = F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            previous, following = (
                F.get(ordered, place + step)["window"] for step in (-1, 1)
            )
            return (own["window"] == previous) | (own["window"] == following)

        return F.filter(ordered, has_twin)["start"]

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    ordered = F.sort_array(F.transform(first_words, entry))
    return count_covered_words(let(ordered, starts_of_repeats), WINDOW_WORDS)
