"""Skew-safe window functions that spread hot keys across multiple tasks.

A window partitioned by user or ad sends all rows of a hot key to a single task. A :class:`Timeline`
instead range-partitions the rows of hot keys into similarly sized chunks, evaluates the window
within each chunk, and carries one summary row across each chunk boundary. All other keys use a
regular window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.functions.metrics import coalesce_zero
from adtally.operators.joins import union_all
from adtally.operators.skew import HotKeys, is_broadcastable
from adtally.sources.scratch import materialize

_CHUNK = "_chunk"


@dataclass(frozen=True, eq=False)
class Previous:
    """The last non-null ``value`` before the current row within the same key."""

    value: Column
    looks_ahead = False

    def over_rows(self, values: Column) -> Column:
        return F.last(values, ignorenulls=True)

    def of_chunk(self, sort_key: Column) -> Column:
        agg_fn = F.min_by if self.looks_ahead else F.max_by
        return agg_fn(self.value, F.when(self.value.isNotNull(), sort_key))

    def combine(self, within_chunk: Column, across_chunks: Column) -> Column:
        return F.coalesce(within_chunk, across_chunks)


class Following(Previous):
    """The first non-null ``value`` after the current row within the same key."""

    looks_ahead = True


class RowNumber:
    """The 1-based row number within each key."""

    looks_ahead = False

    @property
    def value(self) -> Column:
        return F.lit(1)

    def over_rows(self, values: Column) -> Column:
        return F.sum(values)

    def of_chunk(self, sort_key: Column) -> Column:
        return F.count(sort_key)

    def combine(self, within_chunk: Column, across_chunks: Column) -> Column:
        return coalesce_zero(within_chunk) + coalesce_zero(across_chunks) + 1


Measure = Previous | RowNumber


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows partitioned by key and totally ordered within each key. Keys must not be null."""

    parts: Sequence[DataFrame]
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        keys_like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from ``df``, splitting hot keys into chunks.

        ``keys_like`` is an optional cheaper DataFrame with the same size and hot keys as ``df``.
        """
        key_source = df if keys_like is None else keys_like
        if is_broadcastable(key_source) or not (
            hot_keys := HotKeys.of(key_source, keys)
        ):
            return cls([df], keys, order)
        regular_df, hot_df = hot_keys.split(df)
        # Range boundaries can change between evaluations, so materialize to keep chunk IDs stable.
        range_partitioned = hot_df.repartitionByRange(*keys, *order)
        chunks = materialize(
            range_partitioned.withColumn(_CHUNK, F.spark_partition_id())
        )
        return cls([regular_df, chunks], keys, order)

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame, including the measure columns added so far."""
        return union_all(part.drop(_CHUNK) for part in self.parts)

    def filter(self, condition: Column) -> Timeline:
        """Filter by ``condition``; subsequent measures see only the matching rows."""
        return replace(self, parts=[part.filter(condition) for part in self.parts])

    def measure(self, **measures: Measure) -> Timeline:
        """Add one column per measure, named after its keyword argument."""
        return replace(
            self, parts=[self._measured(part, measures) for part in self.parts]
        )

    def _measured(self, part: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        df, partition_cols = part, list(self.keys)
        carryover = dict.fromkeys(measures, F.lit(None))
        if _CHUNK in part.columns:
            partition_cols.append(_CHUNK)
            df = part.join(
                F.broadcast(self._across_cuts(part, measures)), partition_cols, "left"
            )
            carryover = {name: F.col(name) for name in measures}
        measure_cols = [
            measure.combine(
                measure.over_rows(measure.value).over(
                    _build_measure_window(partition_cols, self.order, measure)
                ),
                carryover[name],
            ).alias(name)
            for name, measure in measures.items()
        ]
        return df.select(*part.columns, *measure_cols)

    def _across_cuts(
        self, chunks: DataFrame, measures: dict[str, Measure]
    ) -> DataFrame:
        """Compute the values carried into each chunk for keys that span multiple chunks.

        Only the first and last key of a chunk can cross a boundary, so the result has at most two
        rows per chunk, regardless of the number of rows and keys.
        """
        sort_key = F.struct(*self.order)
        summaries = chunks.groupBy(*self.keys, _CHUNK).agg(
            *[
                measure.of_chunk(sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
        carryover_cols = [
            measure.over_rows(F.col(name))
            .over(_build_measure_window(self.keys, [_CHUNK], measure))
            .alias(name)
            for name, measure in measures.items()
        ]
        spans_chunks = F.count("*").over(Window.partitionBy(*self.keys)) > 1
        return (
            summaries.select(
                *self.keys, _CHUNK, *carryover_cols, spans_chunks.alias("_divided")
            )
            .filter("_divided")
            .drop("_divided")
        )


def _build_measure_window(
    partition: Sequence[str], order: Sequence[str], measure: Measure
) -> WindowSpec:
    """Build a window over all preceding rows, reversing the sort order for look-ahead measures."""
    direction = F.desc if measure.looks_ahead else F.asc
    window = Window.partitionBy(*partition).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def as_of_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    *,
    time: str = "timestamp",
    tie_break: str = "event_id",
    tolerance: timedelta | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest candidate with the same keys at or before its timestamp.

    The candidate's non-key columns are returned in the ``match`` struct, which is null if there is
    no candidate, if it is older than ``tolerance``, or if the row has a null key or timestamp. Ties
    on timestamp go to the highest ``tie_break``. Both inputs are unioned into one timeline, so the
    cost is that of a sort, regardless of how many candidates precede a row.
    """
    is_joinable = F.lit(True)
    for name in [*keys, time]:
        is_joinable &= F.col(name).isNotNull()
    payload = F.struct(*[name for name in candidates.columns if name not in keys])
    right_df = candidates.filter(is_joinable).select(
        *keys,
        time,
        tie_break,
        payload.alias("_candidate"),
        F.lit(False).alias("_is_row"),
    )
    left_df = df.filter(is_joinable).withColumn("_is_row", F.lit(True))
    unioned = left_df.unionByName(right_df, allowMissingColumns=True)
    timeline = Timeline.of(unioned, keys, [time, "_is_row", tie_break], keys_like)
    matched = timeline.measure(match=Previous(F.col("_candidate"))).rows.filter(
        "_is_row"
    )

    match = F.col("match")
    if tolerance is not None:
        match = F.when(match[time] >= F.col(time) - F.lit(tolerance), match)
    return matched.select(*df.columns, match.alias("match")).unionByName(
        df.filter(~is_joinable), allowMissingColumns=True
    )
