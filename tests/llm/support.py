"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from adtally.sources.scratch import materialize, create_small_dataframe

# Texts that are null, blank, or contain characters easily mistaken for separators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  WORDS",
    "É é İ ẞ \x00 \x1c \x85 \xa0 \u2028 \ufeff \U0001f600",
    "日本語の文章です。次の文。",
]

_ID, _TEXT = pa.int64(), pa.string()
CORPUS_SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "benchmark": {"item_id": _ID, "text": _TEXT},
}

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_FUNCTION_WORDS = "the of and to in is that it for with as on by".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmprstvz" for vowel in "aeiou"]


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, leaving other characters unchanged."""
    return (text or "").translate(_ASCII_LOWER)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate ``num_words`` words in sentences of about ten words, ending with a period."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).rstrip(".") + "."
    )


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, a keyword list or repeated words."""
    words = generate_prose(seed, 120).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " | ".join(word for word in words if len(word) > 5),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 4]


def table_of(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, backed by multiple Parquet files."""
    return materialize(create_small_dataframe(spark, rows, schema).repartition(3))


make_docs_df = partial(table_of, schema="doc_id BIGINT, text STRING")


def write_corpus(
    data_dir: Path, extra_columns: Sequence[str] = (), **tables: list[dict]
) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in CORPUS_SCHEMAS.items():
        extra_fields = {
            column: _TEXT for column in extra_columns if column not in columns
        }
        rows = [
            dict.fromkeys(extra_fields, "extra") | row for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, pa.schema(columns | extra_fields))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
