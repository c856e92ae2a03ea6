"""Column profiling, either exact or approximated with fixed-size sketches that avoid shuffling the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.operators.counting import value_counts
from bookwarden.operators.stacking import union_by_name

# 2^16 HyperLogLog registers give a standard error of 0.4%.
_REGISTER_BITS = 16
# A frequent-items sketch with n slots has an error of at most 3.5 / n of the row count.
_SLOTS_PER_HEAVY_KEY = 20
_MERGE_BUCKETS = 1024


def exact_profile(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, min, max and mode (ties go to the smallest value).

    All statistics derive from value counts. Values are compared in their native type and cast to string for output.
    """
    return union_by_name(
        _profile_from_counts(counts_df, columns)
        for columns, counts_df in value_counts(df).items()
    )


def _profile_from_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    frequency, zero = F.col("_times"), F.lit(0)
    row_count = F.call_function(
        "div", F.coalesce(F.sum(frequency), zero), F.lit(len(columns))
    )

    def profile_column(name: str) -> Column:
        value = F.col(name)
        mode = F.min(
            F.when(
                value.isNotNull(),
                F.struct((-frequency).alias("rarity"), value.alias("value")),
            )
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (
                row_count
                - F.coalesce(F.sum(F.when(value.isNotNull(), frequency)), zero)
            ).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
            mode["value"].cast("string").alias("top_value"),
            F.coalesce(-mode["rarity"], zero).alias("top_count"),
        )

    return counts_df.agg(
        F.array(*map(profile_column, columns)).alias("_columns")
    ).select(F.inline("_columns"))


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch that can be stored and merged.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def _merge_sketches_by_bucket(df: DataFrame, *sketches: Column) -> DataFrame:
    """Pre-merge per-partition sketches into a fixed number of buckets, so that no single task reads them all."""
    return df.groupBy(F.spark_partition_id() % _MERGE_BUCKETS).agg(
        F.count("*").alias("_rows"), *sketches
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact row and null counts and its approximate distinct count."""
    partial_aggs = [
        F.struct(F.count(name).alias("filled"), distinct_sketch(name).alias("sketch"))
        for name in columns
    ]
    row_count = F.coalesce(F.sum("_rows"), F.lit(0))

    def profile_column(name: str) -> Column:
        non_null_count = F.coalesce(F.sum(f"{name}.filled"), F.lit(0))
        return F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
            F.least(
                F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch")), non_null_count
            ).alias("distinct_estimate"),
        )

    buckets_df = _merge_sketches_by_bucket(
        df, *[expr.alias(name) for expr, name in zip(partial_aggs, columns)]
    )
    return buckets_df.agg(
        F.array(*map(profile_column, columns)).alias("_columns")
    ).select(F.inline("_columns"))


def find_heavy_hitters(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Return every key found in at least ``min_fraction`` of the rows, with estimated counts. Null keys are ignored.

    Less frequent keys may also be returned, but none below half of that fraction.
    """
    top_k = math.ceil(2 / min_fraction)
    slots = top_k * _SLOTS_PER_HEAVY_KEY
    buckets_df = _merge_sketches_by_bucket(
        df.dropna(subset=key),
        F.expr(f"APPROX_TOP_K_ACCUMULATE({key}, {slots}) AS sketch"),
    )
    top_items = F.expr(
        f"APPROX_TOP_K_ESTIMATE(APPROX_TOP_K_COMBINE(sketch, {slots}), {top_k})"
    )
    return (
        buckets_df.groupBy(F.lit(key))
        .agg(top_items.alias("_commonest"), F.sum("_rows").alias("keyed_rows"))
        .select(
            F.inline("_commonest").alias("key_value", "rows_estimate"), "keyed_rows"
        )
        .filter(F.col("rows_estimate") >= 0.75 * min_fraction * F.col("keyed_rows"))
    )
