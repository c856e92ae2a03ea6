"""Skew-aware joins that salt hot keys and never duplicate left-side rows.

Adaptive query execution (AQE) can't split a skewed join whose other side comes directly from an aggregation, which is
how every one-row-per-key table in this project is built. These joins therefore handle skew themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookwarden.operators.skew import (
    SLICE_COLUMN,
    find_hot_keys,
    fits_broadcast,
    has_small_partitions,
    is_small,
)

# A Bloom filter of 32 million bits, with two set per key. The false positive rate is 2% at two million keys.
_FILTER_WORDS = 2**19


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key. Null keys never match.

    A small lookup table is broadcast. If only ``df`` is small, such as a micro-batch, its keys pre-filter the lookup
    table, which is then scanned but not shuffled; AQE plans the remaining join from runtime sizes. Otherwise both sides
    are shuffled with hot keys salted, and sort-merge is used only if a lookup partition is too large for a shuffled
    hash join.

    ``how`` is left, inner, left_semi or left_anti. If ``df`` is expensive to compute, pass a table containing all its
    keys as ``keys_from``; size and skew are then measured on that table instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_source_df = df if keys_from is None else keys_from
    if fits_broadcast(lookup_df):
        joined_df = df.join(F.broadcast(lookup_df), keys, how)
    elif fits_broadcast(key_source_df):
        filtered_lookup_df = lookup_df.join(
            F.broadcast(key_source_df.select(keys).distinct()), keys, "left_semi"
        )
        joined_df = df.join(filtered_lookup_df, keys, how)
    else:
        left_df, right_df, join_cols = df, lookup_df, keys
        if hot_keys := find_hot_keys(key_source_df, keys):
            left_df = hot_keys.scatter(df)
            right_df = hot_keys.replicate(lookup_df)
            join_cols = [*keys, SLICE_COLUMN]
        # Without a hint, Spark would auto-broadcast a side whose files are small.
        if has_small_partitions(lookup_df):
            right_df = right_df.hint("shuffle_hash")
        elif is_small(df):
            right_df = right_df.hint("merge")
        joined_df = left_df.join(right_df, join_cols, how)
    return joined_df.select(
        *df.columns,
        *[
            name
            for name in joined_df.columns
            if name not in (*df.columns, SLICE_COLUMN)
        ],
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``."""
    return lookup_join(df, other_df.select(key).distinct(), key, "left_semi")


def bloom_semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Like :func:`semi_join`, but optimised for when ``other_df`` matches a small fraction of a large table.

    If there are too many keys to broadcast, a bounded-size Bloom filter is built from them first. Only rows that pass
    the filter are shuffled for the exact join.
    """
    keys_df = other_df.select(key).distinct()
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), key, "left_semi").select(df.columns)
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40)
    ]
    first_bit, second_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return lookup_join(
        df.join(F.broadcast(bloom_df), might_contain, "left_semi"),
        keys_df,
        key,
        "left_semi",
        keys_from=df,
    )


def anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose join key is null or missing from ``other_df``."""
    return lookup_join(df, other_df.select(key).distinct(), key, "left_anti")


def flag_matches(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    into: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column ``into`` indicating whether the row's join key exists in ``other_df``."""
    flagged_df = lookup_join(
        df,
        other_df.select(key).distinct().withColumn(into, F.lit(True)),
        key,
        keys_from=keys_from,
    )
    return flagged_df.withColumn(into, F.col(into).isNotNull())


def as_of_join(
    df: DataFrame, history_df: DataFrame, key: str, time_col: str, into: str
) -> DataFrame:
    """Add a struct column ``into`` with the values of the key's latest history entry as of the row's ``time_col``.

    ``history_df`` must have at most one entry per key and time; on both sides a null time sorts first. Entries and rows
    are sorted together and forward-filled, with entries first on ties, so no row is paired with every entry of its key.
    A hot key's entries are replicated to each salt bucket, so the history should be coarse-grained, such as daily.
    """
    value_cols = [name for name in history_df.columns if name not in (key, time_col)]
    entries_df = history_df.filter(F.col(key).isNotNull()).select(
        key, time_col, F.struct(*value_cols).alias("_entry")
    )
    partition_cols = [key]
    if hot_keys := find_hot_keys(df, partition_cols):
        df = hot_keys.scatter(df)
        entries_df = hot_keys.replicate(entries_df)
        partition_cols = [key, SLICE_COLUMN]
    is_left_row = F.col("_entry").isNull()
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(time_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(entries_df, allowMissingColumns=True)
        .withColumn(into, F.last("_entry", ignorenulls=True).over(window))
        .filter(is_left_row)
        .drop("_entry", SLICE_COLUMN)
    )


def join_groups(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two aggregated DataFrames on ``keys`` with null-safe equality. Both must have one row per group."""
    metrics_df = right_df.select(
        F.struct(*keys).alias("_group"),
        *[name for name in right_df.columns if name not in keys],
    )
    return (
        left_df.withColumn("_group", F.struct(*keys))
        .join(metrics_df, "_group", "left")
        .drop("_group")
    )
