"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR; an empty iterable evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none matches."""
    matches = [F.when(condition, name) for name, condition in rules.items()]
    return F.coalesce(*matches, F.lit(None).cast("string"))
