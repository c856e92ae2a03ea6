"""Exact counts of values or whole rows, with a bounded number of distinct keys per task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label
from bookwarden.operators.skew import find_hot_keys, get_shuffle_partitions

_VALUES_PER_TASK = 500_000


def value_counts(
    df: DataFrame, values_per_task: int = _VALUES_PER_TASK
) -> dict[tuple[str, ...], DataFrame]:
    """Map groups of columns to frequency tables with the count (``_times``) of each value in each ``_column``.

    Nulls are counted too. Each value keeps its column's name and type, and the group's other columns are null in that
    row. Cardinality estimates only determine the groups and their partition counts; the value counts are exact.
    """
    high_cardinality = {}
    if df.count() > values_per_task:
        estimates = df.agg(*map(F.approx_count_distinct, df.columns)).first()
        high_cardinality = {
            name: n for name, n in zip(df.columns, estimates) if n > values_per_task
        }
    counts = {}
    for name, cardinality in high_cardinality.items():
        agg_exprs = [F.lit(name).alias("_column"), F.count("*").alias("_times")]
        counts[(name,)] = _count_high_cardinality(
            df.select(name), [name], agg_exprs, math.ceil(cardinality / values_per_task)
        )
    if low_cardinality := tuple(
        name for name in df.columns if name not in high_cardinality
    ):
        counts[low_cardinality] = _count_low_cardinality(df, low_cardinality)
    return counts


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    rows_per_task: int = _VALUES_PER_TASK,
) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``. Intended for data where most groups have only one or two rows."""
    num_tasks = math.ceil(df.count() / rows_per_task)
    return (
        _count_high_cardinality(df, keys, agg_exprs, num_tasks)
        if num_tasks > 1
        else df.groupBy(*keys).agg(*agg_exprs)
    )


def _count_low_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count low-cardinality columns in one scan. Each task can hold all distinct values and emits one row for each."""
    column_name = first_matching_label(
        {name: F.grouping(name) == 0 for name in columns}
    )
    grouped = df.groupingSets([[name] for name in columns], *columns)
    return grouped.agg(column_name.alias("_column"), F.count("*").alias("_times"))


def _count_high_cardinality(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], min_partitions: int
) -> DataFrame:
    """Repartition by high-cardinality keys before counting, as map-side aggregation would hold a task's whole input.

    Hot keys are few, so they are still aggregated map-side.
    """

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys).agg(*agg_exprs)

    num_partitions = max(min_partitions, get_shuffle_partitions(df))
    if hot_keys := find_hot_keys(df, keys):
        return aggregate(
            df.filter(~hot_keys.is_hot).repartition(num_partitions, *keys)
        ).union(aggregate(df.filter(hot_keys.is_hot)))
    return aggregate(df.repartition(num_partitions, *keys))
