"""Claim controls: block approval of claims that exceed their cover, and payout until the policy passes its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label
from bookwarden.operators.checks import UniqueCheck
from bookwarden.operators.joins import lookup_join
from bookwarden.operators.rules import evaluate, failed_any
from bookwarden.operators.survivors import least_rows
from bookwarden.plans.controls.capture import BLOCKING_SEVERITIES
from bookwarden.plans.quality.catalogue import get_capture_rules, filter_by_severity
from bookwarden.plans.terms import has_mismatch, paid, min_max_paid_amounts
from bookwarden.sources.book import Book, read_with_schema_check

CLAIMABLE_STATUSES = ("In-Force", "Claimed")

# Maps each route to the blocking reasons that lead to it. A claim with no blocking reason is payable.
ROUTES = {
    "returned": ("no_policy", "invalid_policy", "inactive_policy"),
    "rejected": ("over_cover", "repudiated"),
    "pending": ("undecided",),
    "held": ("premium_mismatch",),
}


def get_policy_covers(policies: DataFrame) -> DataFrame:
    """Return one row per policy with its ``sum_assured``."""
    return least_rows(policies, "policy_id", ["sum_assured"])


def enforce_cover(claims: DataFrame, policy_covers: DataFrame) -> DataFrame:
    """Join claims to their cover from :func:`get_policy_covers` and add ``approval_blocked`` and ``excess_amount``."""
    excess = F.col("claim_amount") - F.col("sum_assured")
    return lookup_join(claims, policy_covers, "policy_id").withColumns(
        {
            "approval_blocked": F.coalesce(excess > 0, F.lit(False)),
            "excess_amount": F.when(excess > 0, excess),
        }
    )


def _summarise_policy_checks(book: Book) -> DataFrame:
    """Return one row per policy with its status, cover and flags for blocking rule failures and premium mismatches."""
    rules = [
        rule
        for rule in filter_by_severity(get_capture_rules(), *BLOCKING_SEVERITIES)
        if not isinstance(rule.check, UniqueCheck)
    ]
    payments = paid(book["premiums"]).groupBy("policy_id").agg(*min_max_paid_amounts())
    policies = least_rows(
        book["policies"],
        "policy_id",
        ["customer_id", "status", "sum_assured", "monthly_premium"],
    )
    evaluated_df = evaluate(
        policies.join(payments, "policy_id", "left"),
        rules,
        book,
        keys_from=book["policies"],
    )
    flag_columns = failed_any(rules).alias("is_invalid"), has_mismatch().alias(
        "has_mismatch"
    )
    return evaluated_df.select("policy_id", "status", "sum_assured", *flag_columns)


def route_claims(book: Book) -> DataFrame:
    """Return every claim with the first ``reason`` that blocks its payout, if any, and the resulting ``route``."""
    reason = first_matching_label(
        {
            "no_policy": F.isnull("is_invalid"),
            "invalid_policy": F.col("is_invalid"),
            "inactive_policy": F.isnull("status")
            | ~F.col("status").isin(*CLAIMABLE_STATUSES),
            "over_cover": F.col("claim_amount") > F.col("sum_assured"),
            "repudiated": F.col("decision") == "Repudiated",
            "undecided": ~F.col("decision").eqNullSafe("Approved"),
            "premium_mismatch": F.col("has_mismatch"),
        }
    )
    route = first_matching_label(
        {route: F.col("reason").isin(*reasons) for route, reasons in ROUTES.items()},
        "payable",
    )
    return (
        lookup_join(book["claims"], _summarise_policy_checks(book), "policy_id")
        .withColumn("reason", reason)
        .select("claim_id", "policy_id", "claim_amount", route.alias("route"), "reason")
    )


def claim_approval_control(spark: SparkSession, source: str) -> DataFrame:
    """Block the approval of any claim that exceeds its policy's cover, regardless of the recorded decision."""
    book = read_with_schema_check(spark, source, "claims", "policies")
    checked_claims = enforce_cover(book["claims"], get_policy_covers(book["policies"]))
    return checked_claims.drop("claim_date", "claim_type")


def claim_routing(spark: SparkSession, source: str) -> DataFrame:
    """Apply the capture, assessment and reconciliation controls to every claim and return its route."""
    return route_claims(read_with_schema_check(spark, source))
