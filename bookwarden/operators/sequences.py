"""Row numbers and lag/lead values per key, including skewed keys that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bookwarden.operators.skew import SLICE_COLUMN, find_hot_keys
from bookwarden.sources.scratch import materialise


def add_sequence_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add row number, lag and lead columns for each non-null key. ``order_by`` must be unique within a key.

    ``position`` starts at 1. ``previous`` and ``following`` hold the nearest non-null ``value`` before and after the
    row. Regular keys use a single window; hot keys are range-partitioned. If ``df`` is expensive to compute, pass
    ``keys_from`` to detect hot keys in that DataFrame instead.
    """
    df = df.dropna(subset=key).withColumn(
        "_shown", F.lit(True) if value is None else value
    )
    hot_keys = find_hot_keys(
        df if keys_from is None else keys_from.dropna(subset=key), [key]
    )
    if not hot_keys:
        return _sequence_within_groups(df, [key], order_by).drop("_shown")
    df = materialise(df)
    non_skewed_df = _sequence_within_groups(
        df.filter(~hot_keys.is_hot), [key], order_by
    )
    return non_skewed_df.unionByName(
        _sequence_across_ranges(df.filter(hot_keys.is_hot), key, order_by)
    ).drop("_shown")


def _nearest_non_null(function_name: str, column: str, window: WindowSpec) -> Column:
    return F.expr(f"{function_name}({column}) IGNORE NULLS").over(window)


def _sequence_within_groups(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "previous": _nearest_non_null("lag", "_shown", window),
            "following": _nearest_non_null("lead", "_shown", window),
        }
    )


def _sequence_across_ranges(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Sequence each range partition, then offset positions and fill boundary values from per-range summaries."""
    # Range boundaries are resampled on every evaluation, so materialise the partition IDs before using them twice.
    partitioned_df = materialise(
        df.repartitionByRange(key, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )
    non_null_sort_key = F.when(F.col("_shown").isNotNull(), F.struct(*order_by))
    summaries_df = partitioned_df.groupBy(key, SLICE_COLUMN).agg(
        F.count("*").alias("_rows"),
        F.min_by("_shown", non_null_sort_key).alias("_first"),
        F.max_by("_shown", non_null_sort_key).alias("_last"),
    )
    summary_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    boundaries_df = summaries_df.select(
        key,
        SLICE_COLUMN,
        (F.sum("_rows").over(summary_window) - F.col("_rows")).alias("_rows_before"),
        _nearest_non_null("lag", "_last", summary_window).alias("_before"),
        _nearest_non_null("lead", "_first", summary_window).alias("_after"),
    )
    # Safe to broadcast: there is at most one summary row per shuffle partition plus one per hot key.
    return (
        _sequence_within_groups(partitioned_df, [key, SLICE_COLUMN], order_by)
        .join(F.broadcast(boundaries_df), [key, SLICE_COLUMN])
        .select(
            *df.columns,
            (F.col("position") + F.col("_rows_before")).alias("position"),
            F.coalesce("previous", "_before").alias("previous"),
            F.coalesce("following", "_after").alias("following"),
        )
    )
