"""Exact column profiles for every table in the book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookwarden.operators.profiling import exact_profile
from bookwarden.operators.stacking import union_with_source
from bookwarden.sources.book import read_book


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact null count, distinct count, minimum, maximum and mode of every column."""
    return union_with_source(
        {table: exact_profile(df) for table, df in read_book(spark, source).items()}
    )
