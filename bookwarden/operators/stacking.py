"""Helpers to union, cross join and split DataFrames, and to count and repeat their rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    tables: Mapping[str, DataFrame], source_column: str = "table_name"
) -> DataFrame:
    """Union tables with :func:`union_by_name`, prepending a column with each row's source table name."""
    return union_by_name(
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )


def split(
    df: DataFrame, column: str, names_by_value: Mapping[object, str]
) -> dict[str, DataFrame]:
    """Split ``df`` on ``column`` into one named DataFrame per entry in ``names_by_value``."""
    return {
        name: df.filter(F.col(column) == value)
        for value, name in names_by_value.items()
    }


def row_counts(
    tables: Mapping[str, DataFrame], count_column: str = "row_count"
) -> DataFrame:
    """Return one row per table with its name and row count."""
    return union_with_source(
        {name: df.agg(F.count("*").alias(count_column)) for name, df in tables.items()}
    )


def cross_join_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row with all their columns."""
    first_df, *other_dfs = single_row_dfs
    subqueries = {
        f"_part_{index}": df.select(F.struct("*")).scalar()
        for index, df in enumerate(other_dfs)
    }
    return first_df.withColumns(subqueries).select(
        *first_df.columns, *[f"{name}.*" for name in subqueries]
    )


def repeat_rows(df: DataFrame, repeat_count: Column) -> DataFrame:
    """Repeat each row ``repeat_count`` times, distributing very large counts across tasks in chunks.

    The check for large counts runs once, eagerly, rather than on every action on the result. If ``repeat_count`` is a
    stored column, file statistics are enough to answer it.
    """

    def explode_copies(subset_df: DataFrame, count: Column) -> DataFrame:
        return subset_df.select(
            *df.columns, F.explode(F.array_repeat(F.lit(0), count.cast("int")))
        ).select(df.columns)

    repeated_df = explode_copies(
        df.filter(repeat_count <= _COPIES_PER_CHUNK), repeat_count
    )
    oversized_df = df.filter(repeat_count > _COPIES_PER_CHUNK)
    if not oversized_df.count():
        return repeated_df
    chunk_offsets = F.explode(
        F.sequence(F.lit(0), repeat_count - 1, F.lit(_COPIES_PER_CHUNK))
    )
    chunks_df = oversized_df.withColumn("_start", chunk_offsets).repartition("_start")
    return repeated_df.unionByName(
        explode_copies(
            chunks_df, F.least(repeat_count - F.col("_start"), F.lit(_COPIES_PER_CHUNK))
        )
    )
