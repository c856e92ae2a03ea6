"""Data quality gate at capture: policy records that fail a blocking rule are returned for correction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.operators.rules import Rule, evaluate, failed_any, failed_rule_ids
from bookwarden.operators.stacking import split, union_by_name
from bookwarden.plans.quality.catalogue import get_capture_rules, filter_by_severity
from bookwarden.sources.book import Book, read_with_schema_check
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse

BLOCKING_SEVERITIES = ("Critical",)
GATE_TABLES = {
    "accepted": "capture.policies",
    "returned": "quarantine.captured_policies",
}


def validation_outcome_columns(
    rules: Sequence[Rule], block_on: Sequence[str] = BLOCKING_SEVERITIES
) -> list[Column]:
    """Build ``failed_rules`` and ``outcome`` for evaluated rows. Rows failing a blocking rule are ``returned``."""
    outcome = F.when(
        failed_any(filter_by_severity(rules, *block_on)), "returned"
    ).otherwise("accepted")
    return [failed_rule_ids(rules).alias("failed_rules"), outcome.alias("outcome")]


def validate_policies(
    book: Book, as_of: date | None, block_on: Sequence[str] = BLOCKING_SEVERITIES
) -> DataFrame:
    """Evaluate the capture rules on each policy row and its customer, adding ``failed_rules`` and ``outcome``."""
    rules = get_capture_rules(as_of)
    return evaluate(book["policies"], rules, book).select(
        *book["policies"].columns, *validation_outcome_columns(rules, block_on)
    )


def capture_gate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    block_on: Sequence[str] = BLOCKING_SEVERITIES,
) -> DataFrame:
    """Validate each policy and its customer, write the accepted policies and quarantine the rest."""
    evaluated_df = materialise(
        validate_policies(
            read_with_schema_check(spark, source, "customers", "policies"),
            as_of,
            block_on,
        )
    )
    stored_tables = Warehouse(spark, target).replace_all(
        split(evaluated_df, "outcome", GATE_TABLES)
    )
    return union_by_name(stored_tables.values()).select(
        "policy_id", "customer_id", "failed_rules", "outcome"
    )
