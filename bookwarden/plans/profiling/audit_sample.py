"""Stratified payment sample for finance to audit manually and extrapolate from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookwarden.operators.sampling import stratified_sample
from bookwarden.plans.terms import paid, with_policy
from bookwarden.sources.book import read_table

_STRATUM_COLUMNS = ["product", "channel"]


def audit_sample(
    spark: SparkSession, source: str, per_stratum: int = 50, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample of paid premiums, stratified by product and channel, with sampling weights."""
    payments = paid(read_table(spark, source, "premiums")).drop("status")
    population = with_policy(
        payments, read_table(spark, source, "policies"), _STRATUM_COLUMNS
    )
    return stratified_sample(
        population.select(*_STRATUM_COLUMNS, *payments.columns),
        _STRATUM_COLUMNS,
        per_stratum,
        seed,
    )
