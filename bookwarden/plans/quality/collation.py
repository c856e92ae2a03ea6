"""Measure how rule failure counts change under a collation that ignores case and trailing spaces."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.text import ascii_lower
from bookwarden.operators.rules import count_failures
from bookwarden.plans.quality.catalogue import get_standard_rules
from bookwarden.sources.book import Book, read_with_schema_check


def normalise_text(df: DataFrame) -> DataFrame:
    """Lowercase ASCII characters and trim trailing spaces in every string column, including IDs."""
    return df.withColumns(
        {
            name: ascii_lower(F.rtrim(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def compare_collations(book: Book, as_of: date | None) -> DataFrame:
    """Compare each standard rule's failure count before and after text normalisation."""
    normalised_book = {table: normalise_text(df) for table, df in book.items()}
    exact_counts = count_failures(book, get_standard_rules(as_of))
    normalised_counts = count_failures(
        normalised_book, get_standard_rules(as_of, spelled=str.lower)
    )
    return (
        exact_counts.select(
            "rule_id", "records_checked", F.col("records_failed").alias("failed_exact")
        )
        .join(
            normalised_counts.select(
                "rule_id", F.col("records_failed").alias("failed_folded")
            ),
            "rule_id",
        )
        .withColumn("failed_change", F.col("failed_folded") - F.col("failed_exact"))
    )


def collation_impact(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Report how failure counts change when comparisons ignore case and trailing spaces, as in many databases."""
    return compare_collations(read_with_schema_check(spark, source), as_of)
