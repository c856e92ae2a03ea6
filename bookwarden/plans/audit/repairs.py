"""Suggest corrections for orphan foreign keys and misspelt provinces, grouped by value for bulk fixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.text import normalize_text
from bookwarden.operators.stacking import union_by_name, union_with_source
from bookwarden.sources.book import Book, read_book, read_table
from bookwarden.sources.dictionary import (
    AMOUNT_COLUMNS,
    PRIMARY_KEYS,
    PARENT_TABLES,
    PROVINCES,
)


def find_orphans(book: Book, parent: str) -> DataFrame:
    """Return the foreign keys, including null, that have no match in ``parent``, with the likely intended id."""
    key = PRIMARY_KEYS[parent]
    child_tables = {
        table: book[table].select(
            F.col(key).alias("missing_id"), F.col(AMOUNT_COLUMNS[table]).alias("amount")
        )
        for table in PARENT_TABLES
        if PARENT_TABLES[table] == parent
    }
    parent_ids = book[parent].select(F.col(key).alias("missing_id")).distinct()
    normalized_ids = (
        book[parent]
        .groupBy(normalize_text(key).alias("spelling"))
        .agg(F.min(key).alias("likely_id"))
    )
    return (
        union_with_source(child_tables)
        .groupBy("table_name", "missing_id")
        .agg(F.count("*").alias("row_count"), F.sum("amount").alias("total_amount"))
        .join(parent_ids, "missing_id", "left_anti")
        .join(normalized_ids, normalize_text("missing_id") == F.col("spelling"), "left")
        .select("table_name", "missing_id", "row_count", "total_amount", "likely_id")
    )


def nearest_name(text: Column, names: Sequence[str], most_edits: int) -> Column:
    """Return the closest match to normalized ``text`` as an ``(edits, name)`` struct, or null beyond ``most_edits``."""

    def score_candidate(name: str) -> Column:
        is_similar_length = F.abs(F.length(text) - len(name)) <= most_edits
        distance = F.when(
            is_similar_length, F.levenshtein(text, normalize_text(F.lit(name)))
        )
        return F.when(
            distance <= most_edits,
            F.struct(distance.alias("edits"), F.lit(name).alias("name")),
        )

    return F.array_min(F.array(*map(score_candidate, names)))


def suggest_provinces(customers: DataFrame, most_edits: int = 2) -> DataFrame:
    """Return each invalid province with its row count and the closest valid province within ``most_edits``."""
    return (
        customers.filter(~F.col("province").isin(*PROVINCES))
        .groupBy("province")
        .agg(F.count("*").alias("row_count"))
        .withColumn("spelling", normalize_text("province"))
        .withColumn("nearest", nearest_name(F.col("spelling"), PROVINCES, most_edits))
        .selectExpr(
            "province",
            "row_count",
            "nearest.name AS suggested_province",
            "nearest.edits AS edit_distance",
        )
    )


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """List orphan foreign keys with their total amount and the likely intended parent id."""
    book = read_book(spark, source)
    return union_by_name(
        find_orphans(book, parent) for parent in dict.fromkeys(PARENT_TABLES.values())
    )


def province_repair(spark: SparkSession, source: str, most_edits: int = 2) -> DataFrame:
    """Suggest the valid province for each invalid spelling, ignoring case and surrounding spaces."""
    return suggest_provinces(read_table(spark, source, "customers"), most_edits)
