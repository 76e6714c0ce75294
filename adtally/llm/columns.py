"""Column expressions for text and URL processing."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def document_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Return a non-null composite key of ``doc_id`` and the hash of ``text``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    # translate() is correct for any text, but many times slower than lower().
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def count_covered_words(starts: Column, width: int) -> Column:
    """Count the words in the union of the ``width``-word windows at the distinct ``starts``."""

    def sum_covered_words(sorted_starts: Column) -> Column:
        covered_lengths = F.transform(
            sorted_starts,
            lambda start, i: F.least(F.get(sorted_starts, i + 1) - start, F.lit(width)),
        )
        return F.aggregate(covered_lengths, F.lit(0), lambda acc, length: acc + length)

    return let(F.sort_array(starts), sum_covered_words)


def url_host() -> Column:
    """Extract the ASCII-lowercased host of ``url``: after the first ``://``, up to any of ``/?#``.

    Like the other URL parts, it is empty if the URL is null or has no ``://``.
    """
    return ascii_lower(_extract_url_part(1))


def url_path() -> Column:
    """Extract the path of ``url``: after the host, up to ``?`` or ``#``."""
    return _extract_url_part(2)


def url_query() -> Column:
    """Extract the query string of ``url``, including the leading ``?``, up to ``#``."""
    return _extract_url_part(3)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), _URL_PARTS_PATTERN, group
    )
