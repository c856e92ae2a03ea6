"""One injection job per defect, for testing each control in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookwarden.operators.corruption import inject_defects
from bookwarden.plans.quality.catalogue import get_standard_rule
from bookwarden.plans.testbook.defects import DEFECTS
from bookwarden.plans.testbook.generators import DEFAULT_SEED
from bookwarden.sources.book import read_table


def inject_defect(
    spark: SparkSession, source: str, rule_id: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the full table that a rule checks, with only that rule's defect injected."""
    table = get_standard_rule(rule_id).table
    defects = [defect for defect in DEFECTS[table] if defect.label == rule_id]
    return inject_defects(read_table(spark, source, table), defects, seed)


def inject_null_cover(spark: SparkSession, source: str) -> DataFrame:
    """Set the sum assured of 15 policies to null."""
    return inject_defect(spark, source, "DQ01")


def inject_null_gender(spark: SparkSession, source: str) -> DataFrame:
    """Set the gender of 20 customers to null."""
    return inject_defect(spark, source, "DQ02")


def inject_negative_premium(spark: SparkSession, source: str) -> DataFrame:
    """Make the premium of 18 cancelled policies negative."""
    return inject_defect(spark, source, "DQ03")


def inject_future_start(spark: SparkSession, source: str) -> DataFrame:
    """Move the start date of 10 policies past the valuation date."""
    return inject_defect(spark, source, "DQ04")


def inject_bad_birth_date(spark: SparkSession, source: str) -> DataFrame:
    """Set the date of birth of 15 customers to a future date."""
    return inject_defect(spark, source, "DQ05")


def inject_duplicate(spark: SparkSession, source: str) -> DataFrame:
    """Append a duplicate of the first policy."""
    return inject_defect(spark, source, "DQ06")


def inject_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Append 12 policies that reference a nonexistent customer."""
    return inject_defect(spark, source, "DQ07")


def inject_bad_province(spark: SparkSession, source: str) -> DataFrame:
    """Set the province of 18 customers to an invalid value."""
    return inject_defect(spark, source, "DQ08")


def inject_overclaim(spark: SparkSession, source: str) -> DataFrame:
    """Triple the amount of 8 claims."""
    return inject_defect(spark, source, "DQ09")


def inject_payment_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Add 250 to the amount of 30 paid premiums."""
    return inject_defect(spark, source, "DQ10")
