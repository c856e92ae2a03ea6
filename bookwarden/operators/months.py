"""Find each key's active calendar months and group them into consecutive runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.functions.dates import month_index, month_index_to_date


def collect_active_months(
    df: DataFrame, key: str, date_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with, for each named condition, a sorted array of the month indices with a matching row.

    Map-side aggregation reduces each key's rows to a set of months before the shuffle; the date range bounds its size.
    """
    month = month_index(date_col)
    agg_exprs = [
        F.sort_array(F.collect_set(F.when(condition, month))).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(key).agg(*agg_exprs)


def consecutive_month_runs(months: Column | str) -> Column:
    """Split an ascending array of distinct month indices into runs of consecutive months.

    Each run is a struct of ``first_month`` and ``last_month`` (both first-of-month dates) and ``month_count``.
    """

    def build_run(start: Column, end: Column) -> Column:
        bounds = month_index_to_date(start).alias("first_month"), month_index_to_date(
            end
        ).alias("last_month")
        return F.struct(*bounds, (end - start + 1).alias("month_count"))

    run_starts = F.array_except(months, F.transform(months, lambda month: month + 1))
    run_ends = F.array_except(months, F.transform(months, lambda month: month - 1))
    return F.zip_with(run_starts, run_ends, build_run)
