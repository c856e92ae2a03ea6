"""Cross-table consistency checks of policy dates and status against payments, claims and customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import any_of
from bookwarden.operators.stacking import union_by_name
from bookwarden.plans.terms import join_policies_to_customers, with_policy
from bookwarden.sources.book import Book, read_book


def _alias_finding_counts(counts: Mapping[str, Column]) -> list[Column]:
    return [count.cast("long").alias(finding) for finding, count in counts.items()]


def _check_payments(book: Book) -> DataFrame:
    conditions = {
        "payment_before_start": F.col("payment_date") < F.col("start_date"),
        "paid_on_cancelled": F.col("is_paid") & (F.col("status") == "Cancelled"),
    }
    payments = book["premiums"].selectExpr(
        "policy_id", "payment_date", "status = 'Paid' AS is_paid"
    )
    return (
        with_policy(payments, book["policies"], ["status", "start_date"], "inner")
        .filter(any_of(conditions.values()))
        .groupBy("policy_id")
        .agg(
            *_alias_finding_counts(
                {
                    finding: F.count_if(condition)
                    for finding, condition in conditions.items()
                }
            )
        )
    )


def _check_claims_and_customers(book: Book) -> DataFrame:
    is_approved = F.col("decision") == "Approved"
    claim_stats = (
        with_policy(book["claims"], book["policies"], ["start_date"], "inner")
        .groupBy("policy_id")
        .agg(
            F.count_if(F.col("claim_date") < F.col("start_date")).alias("early_claims"),
            F.count_if(is_approved).alias("approved_claims"),
            F.sum(F.when(is_approved, F.col("claim_amount"))).alias("approved_amount"),
        )
    )
    findings = {
        "claim_before_start": F.col("early_claims"),
        "claims_over_cover": F.when(
            F.col("approved_amount") > F.col("sum_assured"), F.col("approved_claims")
        ),
        "claimed_without_claim": (F.col("status") == "Claimed")
        & F.isnull("approved_claims"),
        "start_before_birth": F.col("start_date") < F.col("date_of_birth"),
    }
    policies = join_policies_to_customers(
        book, ["status", "start_date", "sum_assured"], ["date_of_birth"]
    )
    return policies.join(claim_stats, "policy_id", "left").select(
        "policy_id", *_alias_finding_counts(findings)
    )


def find_inconsistencies(book: Book) -> DataFrame:
    """Return one row per policy and inconsistency type, with the number of affected rows."""
    check_results = (_check_payments(book), _check_claims_and_customers(book))
    return union_by_name(
        df.unpivot("policy_id", None, "finding", "row_count") for df in check_results
    ).filter("row_count > 0")


def cross_table_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Find policies whose dates or status contradict their payments, claims or customer."""
    return find_inconsistencies(read_book(spark, source))
