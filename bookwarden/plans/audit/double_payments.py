"""Detect duplicate premiums and claim payouts that have different ids and so pass key uniqueness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwarden.functions.money import TOTAL
from bookwarden.operators.joins import lookup_join
from bookwarden.operators.stacking import union_with_source
from bookwarden.plans.terms import filter_approved_claims, paid
from bookwarden.sources.book import read_table
from bookwarden.sources.scratch import materialise

_DUPLICATE_KEY = ["policy_id", "amount"]
_CLUSTER_KEY = [*_DUPLICATE_KEY, "first_date", "last_date"]


def _find_candidate_days(transactions: DataFrame, gap_days: int) -> DataFrame:
    """Return the days in multi-row clusters. Pre-aggregates by day to keep window partitions small for hot keys."""
    window = Window.partitionBy(*_DUPLICATE_KEY).orderBy("day")
    day = F.col("day")
    gaps = {
        "follows": F.datediff(day, F.lag(day).over(window)),
        "is_followed": F.datediff(F.lead(day).over(window), day),
    }
    return (
        transactions.groupBy(*_DUPLICATE_KEY, "day")
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                name: F.coalesce(gap <= gap_days, F.lit(False))
                for name, gap in gaps.items()
            }
        )
        .filter("rows > 1 OR follows OR is_followed")
        .withColumn("first_date", F.max(F.when(~F.col("follows"), day)).over(window))
        .withColumn(
            "last_date",
            F.max(day).over(Window.partitionBy(*_DUPLICATE_KEY, "first_date")),
        )
        .select(*_CLUSTER_KEY, "day")
    )


def find_duplicate_transactions(transactions: DataFrame, gap_days: int) -> DataFrame:
    """Find multi-id clusters with the same policy and amount and at most ``gap_days`` between consecutive rows.

    ``transactions`` has the columns ``id``, ``policy_id``, ``day`` and ``amount``.
    """
    valid_df = transactions.dropna().filter(F.col("amount") > 0)
    return (
        lookup_join(
            valid_df,
            materialise(_find_candidate_days(valid_df, gap_days)),
            [*_DUPLICATE_KEY, "day"],
            "inner",
        )
        .groupBy(*_CLUSTER_KEY)
        .agg(F.count_distinct("id").alias("id_count"))
        .filter(F.col("id_count") > 1)
        .withColumn(
            "excess_amount", (F.col("amount") * (F.col("id_count") - 1)).cast(TOTAL)
        )
    )


def double_payments(
    spark: SparkSession, source: str, premium_days: int = 5, claim_days: int = 30
) -> DataFrame:
    """Find premiums collected twice and claims approved twice, with the excess amount."""
    premiums = paid(read_table(spark, source, "premiums")).selectExpr(
        "payment_id AS id", "policy_id", "payment_date AS day", "amount"
    )
    claims = filter_approved_claims(read_table(spark, source, "claims")).selectExpr(
        "claim_id AS id", "policy_id", "claim_date AS day", "claim_amount AS amount"
    )
    return union_with_source(
        {
            "premiums": find_duplicate_transactions(premiums, premium_days),
            "claims": find_duplicate_transactions(claims, claim_days),
        }
    )
