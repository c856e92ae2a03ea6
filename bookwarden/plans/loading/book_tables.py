"""Load the raw book into the warehouse's ``dw`` tables."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import any_of, matching_labels
from bookwarden.operators.stacking import row_counts
from bookwarden.session import overridden, run_concurrently
from bookwarden.sources.book import (
    Book,
    read_book,
    read_with_schema_check,
    create_literal_df,
)
from bookwarden.sources.dictionary import BOOK_SCHEMAS, MAX_LENGTHS
from bookwarden.sources.warehouse import TableContent, Warehouse

_COUNTS_SCHEMA = (
    "table_name string, rows_read long, rows_loaded long, rows_quarantined long"
)
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def exceeds_max_length(table: str) -> dict[str, Column]:
    """Map each string column of a table to a condition that is true when its value exceeds the declared length."""
    return {
        column: F.length(column) > max_length
        for column, max_length in MAX_LENGTHS[table].items()
    }


def load_book(book: Book, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``dw`` tables and return the counts of rows read, loaded and quarantined.

    Rows with over-length values are quarantined rather than truncated. Key constraints are not enforced, since the
    data quality rules report all other defects. Each table is read once, and its rows are counted during the write.
    """

    def split_table(
        table: str,
    ) -> tuple[dict[str, TableContent], tuple[str, int, int, int]]:
        length_violations = exceeds_max_length(table)
        observation = Observation()
        is_rejected = any_of(length_violations.values())
        observed_df = book[table].observe(
            observation,
            F.count("*").alias("read"),
            F.count_if(is_rejected).alias("rejected"),
        )
        accepted, rejected = warehouse.sift(observed_df, is_rejected)
        quarantined = rejected.withColumn(
            "over_wide_columns", matching_labels(length_violations)
        )
        read_count = observation.get.get("read", 0)
        rejected_count = observation.get.get("rejected", 0)
        contents = {
            f"dw.{table}": accepted,
            f"quarantine.over_wide_{table}": quarantined,
        }
        return contents, (
            table,
            read_count,
            read_count - rejected_count,
            rejected_count,
        )

    with overridden(warehouse.spark, _CONCURRENT_WRITER_CONF):
        contents, counts = zip(
            *run_concurrently(warehouse.spark, split_table, book).values()
        )
    warehouse.replace_all(dict(ChainMap(*contents)))
    return create_literal_df(warehouse.spark, counts, _COUNTS_SCHEMA)


def read_loaded_book(warehouse: Warehouse) -> Book:
    return {table: warehouse.read(f"dw.{table}") for table in BOOK_SCHEMAS}


def book_load(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rebuild the ``dw`` tables from the raw book. Fails before any write if a column is missing or wrongly typed."""
    return load_book(read_with_schema_check(spark, source), Warehouse(spark, target))


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows of the book's four tables."""
    return row_counts(read_book(spark, source), "rows")
