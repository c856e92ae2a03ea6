"""Deduplicate policies by id and report the columns in which duplicates conflict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import matching_labels
from bookwarden.operators.survivors import (
    min_row_struct,
    flag_duplicates,
    row_sort_order,
)
from bookwarden.sources.book import read_table
from bookwarden.sources.warehouse import Warehouse

DEDUPLICATED_TABLE = "deduplicated.policies"
REMOVED_TABLE = "deduplicated.removed_policies"


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that tests whether the column has multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep each key's first row in sort order, with ``copies`` and ``variants`` counts and the conflicting columns."""
    value_columns = [name for name in df.columns if name != key]
    variants = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    duplicate_stats = {
        "copies": F.sum("copies"),
        "variants": F.count("*"),
        "conflicting_columns": matching_labels(
            {name: _has_multiple_values(name) for name in value_columns}
        ),
    }
    return (
        variants.groupBy(key)
        .agg(
            min_row_struct(value_columns).alias("least"),
            *[expr.alias(name) for name, expr in duplicate_stats.items()],
        )
        .select(key, *[f"least.{name}" for name in value_columns], *duplicate_stats)
    )


def get_removed_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the rows that deduplication drops: all except each key's first row in sort order."""
    return (
        flag_duplicates(df, [key], row_sort_order(df.columns), "surplus")
        .filter("surplus")
        .drop("surplus")
    )


def policy_deduplication(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one intact row per policy id with duplicate statistics, and save the removed rows to a separate table."""
    policies = read_table(spark, source, "policies")
    tables = {
        DEDUPLICATED_TABLE: deduplicate_rows(policies, "policy_id"),
        REMOVED_TABLE: get_removed_duplicates(policies, "policy_id"),
    }
    return Warehouse(spark, target).replace_all(tables)[DEDUPLICATED_TABLE]
