"""Premium payment history as of each claim date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwarden.functions.money import coalesce_amount
from bookwarden.operators.joins import semi_join, lookup_join
from bookwarden.operators.stacking import union_by_name
from bookwarden.sources.book import read_table

_POLICY_DAY_KEY = ["policy_id", "claim_date"]


def get_payment_history_at_claim(
    claims: DataFrame, premiums: DataFrame, days: int
) -> DataFrame:
    """Return each claim's premium totals from ``days`` days earlier through the claim date, and the last paid date.

    Payments and claims are unioned and aggregated to one row per policy and day, then summed over a sliding window.
    This avoids a many-to-many join between a group scheme's claims and payments.
    """
    claim_dates = claims.select(_POLICY_DAY_KEY)
    payments = semi_join(premiums, claims, "policy_id").withColumnRenamed(
        "payment_date", "claim_date"
    )
    is_paid = F.col("status") == "Paid"
    metrics = {
        "paid_count": F.count_if(is_paid),
        "missed_count": F.count_if(F.col("status") == "Missed"),
        "paid_amount": F.sum(F.when(is_paid, F.col("amount"))),
    }
    daily_totals = (
        union_by_name([payments, claim_dates.withColumn("is_claim", F.lit(True))])
        .dropna(subset=_POLICY_DAY_KEY)
        .groupBy(*_POLICY_DAY_KEY)
        .agg(
            F.bool_or("is_claim").alias("has_claim"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    policy_window = Window.partitionBy("policy_id").orderBy(F.unix_date("claim_date"))
    history = daily_totals.select(
        *_POLICY_DAY_KEY,
        "has_claim",
        *[
            F.sum(name).over(policy_window.rangeBetween(-days, 0)).alias(name)
            for name in metrics
        ],
        F.max(F.when(F.col("paid_count") > 0, F.col("claim_date")))
        .over(policy_window)
        .alias("last_paid_date"),
    )
    return (
        lookup_join(
            claims.select("claim_id", *_POLICY_DAY_KEY),
            history.filter("has_claim").drop("has_claim"),
            _POLICY_DAY_KEY,
        )
        .fillna(0, ["paid_count", "missed_count"])
        .withColumn("paid_amount", coalesce_amount("paid_amount"))
    )


def claim_payment_standing(
    spark: SparkSession, source: str, days: int = 90
) -> DataFrame:
    """Report paid and missed premiums over each claim's lookback window, for use by assessors."""
    return get_payment_history_at_claim(
        read_table(spark, source, "claims"), read_table(spark, source, "premiums"), days
    )
