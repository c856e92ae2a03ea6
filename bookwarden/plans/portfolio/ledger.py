"""Policy-level reporting table for dashboard drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.money import coalesce_amount
from bookwarden.plans.terms import join_policies_to_customers
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.warehouse import Warehouse

LEDGER_TABLE = "reporting.policy_ledger"


def build_ledger(book: Book) -> DataFrame:
    """Return one row per policy. Premiums and claims are pre-aggregated, so every join is one-to-one."""
    is_paid = F.col("status") == "Paid"
    premium_totals = (
        book["premiums"]
        .groupBy("policy_id")
        .agg(
            F.count_if(is_paid).alias("paid_count"),
            F.count_if(F.col("status") == "Missed").alias("missed_count"),
            F.sum(F.when(is_paid, F.col("amount"))).alias("earned_premium"),
            F.max(F.when(is_paid, F.col("payment_date"))).alias("last_paid_date"),
        )
    )
    claim_totals = (
        book["claims"]
        .groupBy("policy_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.sum(F.when(F.col("decision") == "Approved", F.col("claim_amount"))).alias(
                "claims_paid"
            ),
        )
    )
    return (
        join_policies_to_customers(book, ["product", "status"], ["province"])
        .join(premium_totals, "policy_id", "left")
        .join(claim_totals, "policy_id", "left")
        .fillna(0, ["paid_count", "missed_count", "claim_count"])
        .withColumns(
            {
                col_name: coalesce_amount(col_name)
                for col_name in ("earned_premium", "claims_paid")
            }
        )
    )


def policy_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ledger table with the customer's province and the premium and claim totals for each policy."""
    return Warehouse(spark, target).replace(
        LEDGER_TABLE, build_ledger(read_book(spark, source))
    )
