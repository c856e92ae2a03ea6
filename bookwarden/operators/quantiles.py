"""Exact quantiles for groups of any size. Spark's built-in exact percentiles hold all a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwarden.functions.conditions import any_of


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: int,
) -> DataFrame:
    """Compute nearest-rank percentiles for each group with non-null values, one column per name in ``percentiles``.

    A histogram first identifies the bins that contain a percentile, and only those bins are scanned value by value.
    For integers and decimals, ``bin_width`` bounds the number of distinct values that one task can receive.
    """

    def reaches_percentile(count: Column, percentile: int) -> Column:
        return count * 100 >= F.col("_total") * percentile

    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .select(
            F.struct(*keys).alias("_group"),
            F.floor(F.col(value_col) / bin_width).alias("_band"),
            value_col,
            "_rows",
        )
    )
    group_window = Window.partitionBy("_group")
    start_rank = F.col("_before")
    end_rank = F.col("_before") + F.col("_in_band")
    target_bins_df = (
        counts_df.groupBy("_group", "_band")
        .agg(F.sum("_rows").alias("_in_band"))
        .withColumn(
            "_before",
            F.sum("_in_band").over(group_window.orderBy("_band")) - F.col("_in_band"),
        )
        .withColumn("_total", F.sum("_in_band").over(group_window))
        .filter(
            any_of(
                reaches_percentile(end_rank, p) & ~reaches_percentile(start_rank, p)
                for p in percentiles.values()
            )
        )
    )
    cumulative_count = start_rank + F.sum("_rows").over(
        Window.partitionBy("_group", "_band").orderBy(value_col)
    )
    quantile_exprs = [
        F.min(F.when(reaches_percentile(F.col("_so_far"), p), F.col(value_col))).alias(
            name
        )
        for name, p in percentiles.items()
    ]
    return (
        counts_df.join(target_bins_df, ["_group", "_band"])
        .withColumn("_so_far", cumulative_count)
        .groupBy("_group")
        .agg(*quantile_exprs)
        .select("_group.*", *percentiles)
    )
