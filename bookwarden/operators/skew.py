"""Estimate table sizes and detect skewed (hot) keys that are too frequent for one task.

Both only affect the choice of physical plan, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_COLUMN = "_slice"

_SAMPLED_BYTES_PER_PARTITION = 64 * 1024
_MIN_SAMPLE_FRACTION = 0.001
_SLICES_PER_PARTITION = 4
# A row of IDs takes two or three bytes in a compressed file, but over a hundred in a join's hash table.
_MAX_BROADCAST_ROWS = 100_000
_MAX_BYTES_WITHOUT_COUNT = 256 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` from plan statistics without running a job. Unknown sizes count as very large.

    Spark estimates a join as the product of its sides. Lookup joins don't fan out, so the estimate is capped at the
    sum of the input sizes.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    inputs = plan.collectLeaves()
    input_bytes = sum(
        int(inputs.apply(index).stats().sizeInBytes()) for index in range(inputs.size())
    )
    return min(int(plan.stats().sizeInBytes()), input_bytes)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, so that any one task can hold it."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits in a broadcast hash table, which the driver builds and every executor holds.

    Plan statistics reflect compressed file size and are a poor guide to memory use, so all but tiny tables are counted.
    """
    size_bytes = estimate_size_bytes(df)
    return size_bytes <= _get_broadcast_threshold(df) and (
        size_bytes <= _MAX_BYTES_WITHOUT_COUNT or df.count() <= _MAX_BROADCAST_ROWS
    )


def has_small_partitions(df: DataFrame) -> bool:
    """Return whether each shuffle partition of ``df`` would be within the broadcast threshold, assuming no skew."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(
        df
    ) * get_shuffle_partitions(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that would overload a shuffle partition, and the number of salt buckets (``slices``) per key."""

    key: Sequence[str]
    hashes: Sequence[int]
    slices: int

    @property
    def is_hot(self) -> Column:
        return F.xxhash64(*self.key).isin(*self.hashes)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column, derived from the input partition ID for hot keys and 0 otherwise.

        Unlike a row hash, this also spreads exact duplicates. Unlike a random salt, it is stable across task
        retries.
        """
        return df.withColumn(
            SLICE_COLUMN,
            F.when(self.is_hot, F.spark_partition_id() % self.slices).otherwise(0),
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate hot-key lookup rows across all salt buckets so that every salted row still finds its matches."""
        max_salt = F.when(self.is_hot, self.slices - 1).otherwise(0)
        return lookup_df.withColumn(
            SLICE_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
        )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Return the keys, including null, that each exceed half an average shuffle partition, or None if there are none.

    This limits hot keys to twice the partition count regardless of table size, and a small sample of the key columns
    is enough to detect them. A small table has no hot keys because it fits in a single task.
    """
    if is_small(df):
        return None
    num_partitions = get_shuffle_partitions(df)
    sample_fraction = (
        _SAMPLED_BYTES_PER_PARTITION * num_partitions / max(estimate_size_bytes(df), 1)
    )
    sampled_df = df.select(*key).sample(
        min(1.0, max(sample_fraction, _MIN_SAMPLE_FRACTION)), seed=0
    )
    counts_df = sampled_df.select(F.xxhash64(*key).alias("hash")).rollup("hash").count()
    top_counts = dict(
        counts_df.orderBy(F.desc("count")).limit(2 * num_partitions + 1).collect()
    )
    rows_per_partition = top_counts.pop(None, 0) / num_partitions
    hot_counts = {
        key_hash: count
        for key_hash, count in top_counts.items()
        if count > max(rows_per_partition / 2, 1)
    }
    if not hot_counts:
        return None
    return HotKeys(
        key,
        list(hot_counts),
        math.ceil(
            _SLICES_PER_PARTITION * max(hot_counts.values()) / rows_per_partition
        ),
    )
