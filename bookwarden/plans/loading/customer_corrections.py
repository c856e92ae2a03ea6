"""Apply field-level corrections to the stored customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label
from bookwarden.functions.dates import parse_iso_date
from bookwarden.operators.joins import lookup_join, flag_matches
from bookwarden.operators.upserts import insert_new_rows
from bookwarden.sources.book import read_table
from bookwarden.sources.dictionary import CUSTOMERS
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse

CUSTOMERS_TABLE = "live.customers"
JOURNAL_TABLE = "journal.customer_corrections"
QUARANTINE_TABLE = "quarantine.customer_corrections"

CORRECTABLE_FIELDS = tuple(CUSTOMERS.names[1:])


def validate_corrections(corrections: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate the corrections and add a rejection ``reason``, which is null for valid rows."""
    field = F.col("field_name")
    value = F.col("new_value")
    reject_conditions = {
        "unknown_customer": ~F.col("is_customer"),
        "unknown_field": field.isNull() | ~field.isin(*CORRECTABLE_FIELDS),
        "bad_date": (field == "date_of_birth")
        & value.isNotNull()
        & parse_iso_date(value).isNull(),
    }
    flagged_df = flag_matches(
        corrections.distinct(), customers, "customer_id", "is_customer"
    )
    return flagged_df.select(
        *corrections.columns, first_matching_label(reject_conditions).alias("reason")
    )


def apply_corrections(customers: DataFrame, valid_corrections: DataFrame) -> DataFrame:
    """Apply each field's latest correction to every row of a customer, and add a ``fields_corrected`` count."""
    correction = F.struct("corrected_at", "correction_id", "new_value")
    temp_columns = {field: f"_{field}" for field in CORRECTABLE_FIELDS}
    latest_corrections = valid_corrections.groupBy("customer_id").agg(
        *[
            F.max(F.when(F.col("field_name") == field, correction)).alias(temp_column)
            for field, temp_column in temp_columns.items()
        ]
    )
    updates = {}
    for field, temp_column in temp_columns.items():
        new_value = F.col(temp_column)["new_value"].cast(CUSTOMERS[field].dataType)
        updates[field] = F.when(F.isnotnull(temp_column), new_value).otherwise(
            F.col(field)
        )
    corrected_count = sum(
        F.isnotnull(temp_column).cast("int") for temp_column in temp_columns.values()
    )
    return (
        lookup_join(customers, latest_corrections, "customer_id")
        .withColumns({**updates, "fields_corrected": corrected_count})
        .drop(*temp_columns.values())
    )


def merge_corrections(
    customers: DataFrame, corrections: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append new valid corrections to the journal and rewrite the customers with the full journal applied.

    Because the full journal is replayed, a late or duplicate correction never overwrites a newer one.
    """
    labelled_df = materialise(validate_corrections(corrections, customers))
    insert_new_rows(
        warehouse,
        QUARANTINE_TABLE,
        labelled_df.filter(F.isnotnull("reason")),
        "correction_id",
    )
    journal = insert_new_rows(
        warehouse,
        JOURNAL_TABLE,
        labelled_df.filter(F.isnull("reason")).drop("reason"),
        "correction_id",
    )
    return warehouse.replace(CUSTOMERS_TABLE, apply_corrections(customers, journal))


def customer_corrections_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply each field's latest valid correction to a stored copy of the customers; quarantine invalid corrections."""
    customers, corrections = (
        read_table(spark, source, table)
        for table in ("customers", "customer_corrections")
    )
    return merge_corrections(customers, corrections, Warehouse(spark, target))
