"""Deduplicate and rank rows that share a key.

A key's *minimum row* is its first row when sorted by all columns in schema order, nulls last. It is used wherever one
row per key is needed, so results stay deterministic even when duplicates conflict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwarden.operators.skew import SLICE_COLUMN

_FINAL_PARTITION_ID = -1


def row_sort_order(columns: Sequence[str]) -> list[Column]:
    """Return the ascending, nulls-last sort order that puts the minimum row first."""
    return [F.asc_nulls_last(name) for name in columns]


def min_row_struct(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns a struct with the ``columns`` of the group's minimum row."""
    nulls_last_fields = [
        expr
        for name in columns
        for expr in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    return F.min(F.struct(*nulls_last_fields))


def min_row_values(df: DataFrame, key: str, columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the selected ``columns`` of each key's minimum row as a struct.

    Columns after the last selected one can't affect the result, so they are neither read nor shuffled.
    """
    non_key_columns = [name for name in df.columns if name != key]
    min_row = min_row_struct(
        non_key_columns[: max(map(non_key_columns.index, columns)) + 1]
    )
    return F.struct(*[min_row[name].alias(name) for name in columns])


def least_rows(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate to the minimum row per non-null key, keeping the given columns (all by default)."""
    selected_columns = (
        [name for name in df.columns if name != key] if columns is None else columns
    )
    keyed_df = df.filter(F.col(key).isNotNull())
    if not selected_columns:
        return keyed_df.select(key).distinct()
    return (
        keyed_df.groupBy(key)
        .agg(min_row_values(df, key, selected_columns).alias("_least"))
        .select(key, "_least.*")
    )


def get_latest_rows(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    key_columns = [key] if isinstance(key, str) else list(key)
    other_columns = [
        name for name in df.columns if name not in (*key_columns, *order_by)
    ]
    latest_df = df.groupBy(*key_columns).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest_df.select(
        *[name if name in key_columns else f"_latest.{name}" for name in df.columns]
    )


def flag_duplicates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    flag_column: str,
    keep: int = 1,
) -> DataFrame:
    """Add ``flag_column``, true for all but the first ``keep`` rows of each key. Null keys are treated as equal.

    Rows are ranked within their input partition first, and only each partition's top rows are ranked across the key.
    The rest stay salted by partition ID, so neither a hot key nor many exact duplicates can overload one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key, SLICE_COLUMN).orderBy(*order_by)
    )
    return (
        df.withColumn(SLICE_COLUMN, F.spark_partition_id())
        .withColumn(
            SLICE_COLUMN,
            F.when(row_number <= keep, _FINAL_PARTITION_ID).otherwise(
                F.col(SLICE_COLUMN)
            ),
        )
        .withColumn(
            flag_column,
            (F.col(SLICE_COLUMN) != _FINAL_PARTITION_ID) | (row_number > keep),
        )
        .drop(SLICE_COLUMN)
    )


def get_top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each key, numbered from 1 in ``rank_column``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only each task's top rows before the shuffle.
    For larger ``n``, the rows are pre-filtered here.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = flag_duplicates(df, key, order_by, rank_column, keep=n).filter(
            ~F.col(rank_column)
        )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)
