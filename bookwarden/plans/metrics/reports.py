"""Standalone report jobs, one per management metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookwarden.plans.metrics import definitions
from bookwarden.sources.book import read_book


def _run_report(
    spark: SparkSession, source: str, metric: definitions.Metric
) -> DataFrame:
    return metric.on(read_book(spark, source, *metric.tables))


def annualised_premium(spark: SparkSession, source: str) -> DataFrame:
    """Return annualised premium income by product and channel for in-force policies with a positive premium."""
    return _run_report(spark, source, definitions.ANNUALISED_PREMIUM)


def earned_premium(spark: SparkSession, source: str) -> DataFrame:
    """Sum paid premiums by product. Orphan records are excluded, and duplicate policy rows multiply the amounts."""
    return _run_report(spark, source, definitions.EARNED_PREMIUM)


def incurred_claims(spark: SparkSession, source: str) -> DataFrame:
    """Sum approved claims by product. Orphan records are excluded, and duplicate policy rows multiply the amounts."""
    return _run_report(spark, source, definitions.INCURRED_CLAIMS)


def loss_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Return incurred claims as a percentage of earned premium for each product with a paid premium.

    Policies with a null product form a group that reports zero claims. ``loss_ratio_bridge`` accounts for that amount.
    """
    return _run_report(spark, source, definitions.LOSS_RATIO)


def lapse_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the percentage of lapsed policies by product. The denominator includes cancelled policies."""
    return _run_report(spark, source, definitions.LAPSE_RATE)


def persistency(spark: SparkSession, source: str) -> DataFrame:
    """Return the percentage of policies still in force for each start-year cohort."""
    return _run_report(spark, source, definitions.PERSISTENCY)


def claims_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the claim count, average amount and total amount by claim type and decision."""
    return _run_report(spark, source, definitions.CLAIMS_SUMMARY)


def exec_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the five headline KPIs in one row. The loss ratio includes orphan records and counts each amount once."""
    return _run_report(spark, source, definitions.EXEC_SUMMARY)
