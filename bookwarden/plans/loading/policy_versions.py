"""Policy version history (SCD Type 2) and point-in-time premium reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label
from bookwarden.functions.dates import month_start, to_utc_date
from bookwarden.functions.money import TOTAL
from bookwarden.operators.joins import as_of_join, flag_matches
from bookwarden.operators.rules import evaluate, materialize_parents
from bookwarden.operators.sequences import add_sequence_columns
from bookwarden.operators.stacking import union_by_name
from bookwarden.operators.survivors import get_latest_rows, least_rows
from bookwarden.operators.upserts import insert_new_rows
from bookwarden.plans.controls.reconciliation import reconciliation_outcome
from bookwarden.plans.quality.catalogue import get_standard_rule
from bookwarden.plans.terms import paid
from bookwarden.sources.book import Book, read_book, read_table
from bookwarden.sources.dictionary import POLICIES
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse

HISTORY_TABLE = "history.policy_versions"
JOURNAL_TABLE = "journal.policy_submissions"
QUARANTINE_TABLE = "quarantine.unversioned_submissions"

CAPTURE_ORDER = ("captured_at", "submission_id")


def prepare_lookup_tables(book: Book) -> Book:
    """Materialise the lookup keys that :func:`validate_submissions` needs, for reuse across micro-batches."""
    policy_ids = materialise(book["policies"].select("policy_id").distinct())
    return materialize_parents([get_standard_rule("DQ07")], book) | {
        "policies": policy_ids
    }


def validate_submissions(submissions: DataFrame, book: Book) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid submissions."""
    premium_rule = get_standard_rule("DQ03")
    customer_rule = get_standard_rule("DQ07")
    rejection_conditions = {
        "no_policy_id": F.isnull("policy_id"),
        "bad_premium": premium_rule.failed,
        "unknown_customer": customer_rule.failed,
        "id_taken": (F.col("request_type") == "New") & F.col("in_book"),
    }
    evaluated = evaluate(submissions, [premium_rule, customer_rule], book)
    flagged = flag_matches(
        evaluated, book["policies"], "policy_id", "in_book", keys_from=submissions
    )
    return flagged.select(
        *submissions.columns, first_matching_label(rejection_conditions).alias("reason")
    )


def filter_valid_submissions(validated: DataFrame) -> DataFrame:
    """Return the policy and capture-order columns of submissions that passed validation."""
    return validated.filter(F.isnull("reason")).select(*POLICIES.names, *CAPTURE_ORDER)


def policy_versions(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Build version history from book rows and :func:`filter_valid_submissions` output, skipping no-op changes."""
    record = F.struct(*POLICIES.names)
    records = union_by_name([least_rows(policies, "policy_id"), changes])
    sequenced = add_sequence_columns(
        records, "policy_id", CAPTURE_ORDER, record, keys_from=changes
    )
    versions = sequenced.filter(~record.eqNullSafe(F.col("previous"))).select(
        changes.columns
    )
    return add_sequence_columns(
        versions, "policy_id", CAPTURE_ORDER, F.col("captured_at"), keys_from=changes
    ).select(
        *POLICIES.names,
        F.col("position").cast("int").alias("version_no"),
        "submission_id",
        F.col("captured_at").alias("valid_from"),
        F.col("following").alias("valid_to"),
    )


def record_versions(
    book: Book, submissions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append new valid submissions to the journal, quarantine invalid ones and rebuild the history table.

    The journal retains no-op submissions because a late-arriving submission may turn them into versions.
    """
    validated = materialise(validate_submissions(submissions.distinct(), book))
    insert_new_rows(
        warehouse,
        QUARANTINE_TABLE,
        validated.filter(F.isnotnull("reason")),
        "submission_id",
    )
    journal = insert_new_rows(
        warehouse, JOURNAL_TABLE, filter_valid_submissions(validated), "submission_id"
    )
    return warehouse.replace(HISTORY_TABLE, policy_versions(book["policies"], journal))


def build_premium_timeline(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each policy's end-of-day premium for every ``day`` with a change. The book premium has a null ``day``."""
    records = union_by_name(
        [least_rows(policies, "policy_id", ["monthly_premium"]), changes]
    )
    daily = records.select(
        "policy_id",
        to_utc_date("captured_at").alias("day"),
        "monthly_premium",
        *CAPTURE_ORDER,
    )
    book_premium = F.max(F.when(F.isnull("day"), F.col("monthly_premium"))).over(
        Window.partitionBy("policy_id")
    )
    return get_latest_rows(daily, ["policy_id", "day"], CAPTURE_ORDER).select(
        "policy_id", "day", "monthly_premium", book_premium.alias("book_premium")
    )


def reconcile_as_of(premiums: DataFrame, timeline: DataFrame) -> DataFrame:
    """Count paid premiums by month and by outcome against both the book and the version valid on the payment date."""
    payments = paid(premiums).select(
        "policy_id", F.col("payment_date").alias("day"), "amount"
    )
    difference = F.when(
        F.isnotnull("day"), F.col("amount") - F.col("valid.monthly_premium")
    )
    return (
        as_of_join(payments, timeline, "policy_id", "day", into="valid")
        .groupBy(
            month_start("day").alias("payment_month"),
            reconciliation_outcome(F.col("amount") - F.col("valid.book_premium")).alias(
                "book_outcome"
            ),
            reconciliation_outcome(difference).alias("as_of_outcome"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.sum(difference).cast(TOTAL).alias("total_difference"),
        )
    )


def policy_version_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store every version of each policy with its validity period."""
    book = read_book(spark, source, "customers", "policies")
    return record_versions(
        book, read_table(spark, source, "policy_submissions"), Warehouse(spark, target)
    )


def premium_reconciliation_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile payments against point-in-time policy versions to separate true mismatches from unbooked amendments."""
    book = read_book(spark, source, "customers", "policies", "premiums")
    changes = filter_valid_submissions(
        validate_submissions(read_table(spark, source, "policy_submissions"), book)
    )
    return reconcile_as_of(
        book["premiums"], build_premium_timeline(book["policies"], changes)
    )
