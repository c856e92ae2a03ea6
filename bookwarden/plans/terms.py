"""Shared business definitions used across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.functions.conditions import any_of
from bookwarden.functions.money import RATIO, TOTAL, percent
from bookwarden.operators.checks import calendar_age
from bookwarden.operators.joins import lookup_join
from bookwarden.operators.stacking import union_by_name
from bookwarden.operators.survivors import least_rows
from bookwarden.sources.book import Book
from bookwarden.sources.dictionary import OLDEST_AGE, YOUNGEST_AGE

# Maximum difference between a payment and its policy's premium that still counts as a match.
PREMIUM_TOLERANCE = Decimal("0.01")


def paid(premiums: DataFrame) -> DataFrame:
    """Filter to paid premiums, which count as earned."""
    return premiums.filter(F.col("status") == "Paid")


def filter_approved_claims(claims: DataFrame) -> DataFrame:
    """Filter to approved claims, which count as incurred."""
    return claims.filter(F.col("decision") == "Approved")


def is_mismatch(difference: Column) -> Column:
    """Check whether a payment differs from its premium by more than the tolerance; null if the difference is null."""
    return F.abs(difference) > F.lit(PREMIUM_TOLERANCE)


def min_max_paid_amounts() -> list[Column]:
    """Return aggregate expressions for a policy's minimum and maximum paid amount, used by :func:`has_mismatch`."""
    amount = F.when(F.col("status") == "Paid", F.col("amount"))
    return [F.min(amount).alias("lowest_paid"), F.max(amount).alias("highest_paid")]


def has_mismatch() -> Column:
    """Check whether a policy has any mismatched payment. Only its :func:`min_max_paid_amounts` need to be compared."""
    return any_of(
        is_mismatch(F.col(name) - F.col("monthly_premium"))
        for name in ("lowest_paid", "highest_paid")
    )


def instalment_total(count: Column) -> Column:
    """Return the total of ``count`` instalments of ``monthly_premium``; null unless the premium is positive."""
    return F.when(F.col("monthly_premium") > 0, count * F.col("monthly_premium")).cast(
        TOTAL
    )


def insurable_age(as_of_date: date | Column) -> Column:
    """Compute the calendar age from ``date_of_birth``; null if it is unknown or outside the insurable range."""
    age = calendar_age("date_of_birth", as_of_date)
    return F.when(age.between(YOUNGEST_AGE, OLDEST_AGE), age)


def loss_ratio_pct(
    claims_column: str = "claims_paid", earned_column: str = "earned_premium"
) -> Column:
    """Return claims as a percentage of earned premium; null if no premium was earned."""
    return percent(claims_column, earned_column, RATIO)


def build_cash_flows(premiums: DataFrame, claims: DataFrame) -> DataFrame:
    """Union paid premiums and approved claims so that both can be aggregated without joining them.

    Each row has a ``policy_id``, a ``day`` and an amount in either ``earned_premium`` or ``claims_paid``.
    """
    inflows = paid(premiums).selectExpr(
        "policy_id", "payment_date AS day", "amount AS earned_premium"
    )
    outflows = filter_approved_claims(claims).selectExpr(
        "policy_id", "claim_date AS day", "claim_amount AS claims_paid"
    )
    return union_by_name([inflows, outflows])


def with_policy(
    df: DataFrame, policies: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``columns`` from the policies, deduplicated with :func:`least_rows`. ``how="inner"`` drops orphan rows."""
    return lookup_join(df, least_rows(policies, "policy_id", columns), "policy_id", how)


def join_policies_to_customers(
    book: Book, policy_columns: Sequence[str], customer_columns: Sequence[str]
) -> DataFrame:
    """Join deduplicated policies and customers into one row per policy, with both ids and the requested columns."""
    policies = least_rows(
        book["policies"], "policy_id", ["customer_id", *policy_columns]
    )
    customers = least_rows(book["customers"], "customer_id", customer_columns)
    return lookup_join(policies, customers, "customer_id", keys_from=book["policies"])
