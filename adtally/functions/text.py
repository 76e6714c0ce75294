"""Normalization of free-text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each canonical gender label to its accepted spellings.
GENDER_SPELLINGS = {"Male": ("m", "male"), "Female": ("f", "female")}


def label(column: Column | str) -> Column:
    """Normalize a label for comparison and grouping by trimming spaces and lowercasing it."""
    return F.lower(F.trim(column))


def labels(*names: str) -> list[Column]:
    """Apply :func:`label` to each column, preserving the column names."""
    return [label(name).alias(name) for name in names]


def parse_label_list(column: Column | str) -> Column:
    """Split a comma-separated list into distinct, non-empty labels; null yields an empty array."""
    items = F.transform(F.split(F.coalesce(column, F.lit("")), ","), label)
    return F.array_distinct(F.array_remove(items, ""))


def standard_gender(
    gender: Column, canonical_labels: tuple[str, ...] = tuple(GENDER_SPELLINGS)
) -> Column:
    """Map known spellings to ``canonical_labels``, ignoring case; other values are unchanged."""
    replacements = [
        F.when(
            F.lower(gender).isin(*GENDER_SPELLINGS[canonical_label]), canonical_label
        )
        for canonical_label in canonical_labels
    ]
    return F.coalesce(*replacements, gender)
