"""Predict missed premiums from each policy's payment history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwarden.functions.dates import month_start
from bookwarden.operators.linear_models import fit_logistic, indicator, scale
from bookwarden.plans.models.rating_factors import age_features, business_features
from bookwarden.plans.terms import join_policies_to_customers
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.dictionary import PAYMENT_STATUSES
from bookwarden.sources.scratch import materialise


def build_payment_history(premiums: DataFrame) -> DataFrame:
    """Return one row per policy and billed month, with lag features and a flag for whether all payments were missed.

    Transactions are aggregated by month first, so high-volume group schemes do not skew the window partitions.
    """
    policy_window = Window.partitionBy("policy_id").orderBy("payment_month")
    prior_months_window = policy_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        premiums.dropna(subset=["policy_id", "payment_date"])
        .filter(F.col("status").isin(*PAYMENT_STATUSES))
        .groupBy("policy_id", month_start("payment_date").alias("payment_month"))
        .agg(F.bool_and(F.col("status") == "Missed").alias("missed"))
        .withColumns(
            {
                "missed_last": F.lag("missed", 1).over(policy_window),
                "missed_before_last": F.lag("missed", 2).over(policy_window),
                "missed_share": F.avg(F.col("missed").cast("int")).over(
                    prior_months_window
                ),
            }
        )
    )


def score_missed_premiums(book: Book, held_out_from: date) -> DataFrame:
    """Fit a logistic regression on the months before ``held_out_from`` and score every billed month."""
    policy_months = materialise(
        build_payment_history(book["premiums"])
        .join(
            join_policies_to_customers(
                book, ["product", "channel"], ["date_of_birth"]
            ).drop("customer_id"),
            "policy_id",
        )
        .withColumn("held_out", F.col("payment_month") >= held_out_from)
    )
    features = {
        **business_features(),
        **age_features(F.col("payment_month"), years_per_step=8),
        **indicator("missed the last", F.col("missed_last")),
        **indicator("missed the one before", F.col("missed_before_last")),
        **scale("missed share", F.sqrt("missed_share"), 0, 1, steps=8),
    }
    model = fit_logistic(
        policy_months.filter(~F.col("held_out")), features, F.col("missed")
    )
    score = model.probability(features).alias("miss_probability")
    return policy_months.select(
        "policy_id", "payment_month", "missed", "held_out", score
    )


def missed_premium_model(
    spark: SparkSession, source: str, held_out_from: date = date(2026, 4, 1)
) -> DataFrame:
    """Predict from each policy's payment history whether a month's premium will be missed."""
    return score_missed_premiums(
        read_book(spark, source, "customers", "policies", "premiums"), held_out_from
    )
