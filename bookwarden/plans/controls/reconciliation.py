"""Finance control: reconcile every paid premium against its policy's expected premium."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label
from bookwarden.operators.joins import lookup_join
from bookwarden.operators.survivors import least_rows
from bookwarden.plans.terms import is_mismatch, paid
from bookwarden.sources.book import read_with_schema_check


def reconciliation_outcome(difference: Column) -> Column:
    """Classify a difference as matched or mismatched, or as unverifiable if the payment or premium is null."""
    return first_matching_label(
        {"unverifiable": difference.isNull(), "mismatched": is_mismatch(difference)},
        "matched",
    )


def get_expected_amounts(policies: DataFrame) -> DataFrame:
    """Return one row per policy with the ``expected_amount`` of its payments."""
    return least_rows(policies, "policy_id", ["monthly_premium"]).toDF(
        "policy_id", "expected_amount"
    )


def reconcile(premiums: DataFrame, expected_amounts: DataFrame) -> DataFrame:
    """Join paid premiums to the result of :func:`get_expected_amounts` and add ``difference`` and ``outcome``."""
    return (
        lookup_join(paid(premiums).drop("status"), expected_amounts, "policy_id")
        .withColumn("difference", F.col("amount") - F.col("expected_amount"))
        .withColumn("outcome", reconciliation_outcome(F.col("difference")))
    )


def premium_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile every paid premium against its policy's premium, to within a cent."""
    book = read_with_schema_check(spark, source, "premiums", "policies")
    return reconcile(book["premiums"], get_expected_amounts(book["policies"])).drop(
        "payment_date"
    )
