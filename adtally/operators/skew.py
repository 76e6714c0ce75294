"""Size estimation and hot key detection for choosing an execution strategy."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adtally.session import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the results.
PROBED_SHARE = 0.01

# A key is hot if it exceeds one bucket ("piece"), a quarter of an average shuffle partition.
PIECES_PER_PARTITION = 4
MIN_PIECE_ROWS = 2000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``; for a table, this is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Keys too frequent for one task. ``pieces`` maps each key hash to its number of buckets.

    Each hot key fills more than one of a fixed number of buckets, so the number of hot keys is
    bounded by a multiple of the shuffle partition count, regardless of the data.
    """

    key_hash: Column
    pieces: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling ``df``, reusing cached counts. Null counts as a key."""
        key_hash = F.xxhash64(
            *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
        )
        total_buckets = get_shuffle_partitions(df.sparkSession) * PIECES_PER_PARTITION
        sample = df.select(key_hash.alias("key_hash")).sample(
            fraction=PROBED_SHARE, seed=1
        )
        plan = sample._jdf.queryExecution().optimizedPlan()
        key_sample = _KeySample(
            plan.semanticHash(), estimate_size_bytes(sample), sample
        )
        counts = dict(_count_top_key_hashes(key_sample, total_buckets + 1))
        bucket_size = max(
            counts.pop(None, 0) / total_buckets, MIN_PIECE_ROWS * PROBED_SHARE
        )
        return cls(
            key_hash,
            {
                key: math.ceil(n / bucket_size)
                for key, n in counts.items()
                if n > bucket_size
            },
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        is_hot = self.key_hash.isin(list(self.pieces))
        return df.filter(~is_hot), df.filter(is_hot)


@dataclass(frozen=True)
class _KeySample:
    """A sample of key hashes, compared by plan hash and size so it can serve as a cache key."""

    plan_hash: int
    size: int
    sample: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _count_top_key_hashes(probe: _KeySample, count: int) -> list[Row]:
    """Return the most frequent hashes and their counts, with the grand total under a null hash."""
    return probe.sample.rollup("key_hash").count().orderBy(F.desc("count")).take(count)
