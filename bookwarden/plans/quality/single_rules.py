"""Standalone jobs for each standard rule, used to verify a correction without checking the whole book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookwarden.operators.checks import ParentCheck
from bookwarden.operators.rules import count_failures
from bookwarden.plans.quality.catalogue import get_standard_rule
from bookwarden.plans.quality.scorecard import COUNT_COLUMNS, pass_or_fail, pass_rate
from bookwarden.sources.book import read_with_schema_check


def check_rule(
    spark: SparkSession, source: str, rule_id: str, as_of: date | None = None
) -> DataFrame:
    """Return the scorecard row for one rule, reading only the tables and columns it needs."""
    rule = get_standard_rule(rule_id, as_of)
    parent_tables = [rule.check.parent] if isinstance(rule.check, ParentCheck) else []
    counts = count_failures(
        read_with_schema_check(spark, source, rule.table, *parent_tables), [rule]
    )
    return counts.select(
        "rule_id",
        "rule_name",
        "dimension",
        "severity",
        *COUNT_COLUMNS,
        pass_rate(),
        pass_or_fail(),
    )


def check_cover_populated(spark: SparkSession, source: str) -> DataFrame:
    """Count the policies with a missing sum assured."""
    return check_rule(spark, source, "DQ01")


def check_gender_populated(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers with a missing gender."""
    return check_rule(spark, source, "DQ02")


def check_premium_positive(spark: SparkSession, source: str) -> DataFrame:
    """Count the policies whose premium is missing, zero or negative."""
    return check_rule(spark, source, "DQ03")


def check_start_not_future(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Count the policies that start after ``as_of``."""
    return check_rule(spark, source, "DQ04", as_of)


def check_age_range(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Count the customers whose age is unknown or outside the insurable range."""
    return check_rule(spark, source, "DQ05", as_of)


def check_policy_unique(spark: SparkSession, source: str) -> DataFrame:
    """Count the duplicate policy rows, excluding the first occurrence of each policy ID."""
    return check_rule(spark, source, "DQ06")


def check_customer_exists(spark: SparkSession, source: str) -> DataFrame:
    """Count the policies with no matching customer record."""
    return check_rule(spark, source, "DQ07")


def check_province_valid(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers whose province is not one of the nine South African provinces."""
    return check_rule(spark, source, "DQ08")


def check_claim_within_cover(spark: SparkSession, source: str) -> DataFrame:
    """Count the claims that exceed their policy's sum assured."""
    return check_rule(spark, source, "DQ09")


def check_paid_matches_premium(spark: SparkSession, source: str) -> DataFrame:
    """Count the paid premiums that differ from their policy's premium by more than a cent."""
    return check_rule(spark, source, "DQ10")
