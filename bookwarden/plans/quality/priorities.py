"""Prioritise defects by financial impact and by whether they can be remediated in bulk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.money import percent, total
from bookwarden.operators.joins import lookup_join
from bookwarden.operators.rules import Rule, count_failures, evaluate, rules_for_table
from bookwarden.operators.stacking import union_by_name
from bookwarden.plans.audit.repairs import suggest_provinces
from bookwarden.plans.loading.customer_corrections import (
    apply_corrections,
    validate_corrections,
)
from bookwarden.plans.loading.deduplication import deduplicate_rows
from bookwarden.plans.quality.catalogue import get_capture_rules, get_standard_rules
from bookwarden.sources.book import Book, read_with_schema_check, read_table
from bookwarden.sources.dictionary import AMOUNT_COLUMNS, CUSTOMERS, POLICIES
from bookwarden.sources.scratch import materialise

# A rule that flags rows missing the table's amount column needs another column to measure its impact.
_MEASURE_OVERRIDES = {"DQ01": "monthly_premium"}


def _aggregate_financial_impact(rule: Rule) -> Column:
    measure = _MEASURE_OVERRIDES.get(rule.rule_id, AMOUNT_COLUMNS[rule.table])
    return F.struct(
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.severity).alias("severity"),
        F.lit(f"{rule.table}.{measure}").alias("measure"),
        F.count_if(rule.failed).alias("rows_affected"),
        total(F.abs(measure)).alias("amount_checked"),
        total(F.when(rule.failed, F.abs(measure))).alias("amount_at_fault"),
    )


def value_at_fault(book: Book, as_of: date | None) -> DataFrame:
    """Sum the absolute amounts of each rule's failing rows. Customer failures are attributed to their policies."""
    rules_by_table = {
        table: rules_for_table(table, get_standard_rules(as_of))
        for table in AMOUNT_COLUMNS
    } | {"policies": get_capture_rules(as_of)}
    table_impacts = (
        evaluate(book[table], table_rules, book)
        .agg(F.array(*map(_aggregate_financial_impact, table_rules)).alias("rules"))
        .select(F.inline("rules"))
        for table, table_rules in rules_by_table.items()
    )
    return union_by_name(table_impacts).withColumn(
        "at_fault_pct", percent("amount_at_fault", "amount_checked")
    )


def remediate_book(book: Book, corrections: DataFrame) -> Book:
    """Return customers with valid corrections and province spelling fixes applied, and deduplicated policies."""
    valid_corrections = validate_corrections(corrections, book["customers"]).filter(
        F.isnull("reason")
    )
    corrected = materialise(apply_corrections(book["customers"], valid_corrections))
    province_suggestions = (
        suggest_provinces(corrected).select("province", "suggested_province").dropna()
    )
    with_suggestions = lookup_join(
        corrected, materialise(province_suggestions), "province"
    )
    customers = with_suggestions.withColumn(
        "province", F.coalesce("suggested_province", "province")
    )
    policies = deduplicate_rows(book["policies"], "policy_id")
    return {
        "customers": customers.select(CUSTOMERS.names),
        "policies": materialise(policies.select(POLICIES.names)),
    }


def remediation_effect(
    book: Book, corrections: DataFrame, as_of: date | None
) -> DataFrame:
    """Compare failure counts for customer and policy rules before and after :func:`remediate_book`."""
    remediated_book = remediate_book(book, corrections)
    rules = [
        rule for rule in get_standard_rules(as_of) if rule.table in remediated_book
    ]
    before = count_failures(book, rules).selectExpr(
        "rule_id", "severity", "records_failed AS failed_before"
    )
    after = count_failures(remediated_book, rules).selectExpr(
        "rule_id", "records_failed AS failed_after"
    )
    return before.join(after, "rule_id").withColumn(
        "failed_change", F.col("failed_after") - F.col("failed_before")
    )


def dq_value_at_fault(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Report each rule's failures weighted by the sum assured, premium or claim amount affected."""
    return value_at_fault(read_with_schema_check(spark, source), as_of)


def remediation_impact(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Dry-run bulk remediation to show which failures it would resolve and which need manual correction."""
    return remediation_effect(
        read_with_schema_check(spark, source),
        read_table(spark, source, "customer_corrections"),
        as_of,
    )
