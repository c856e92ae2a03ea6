"""Alert on spikes in a channel's premium mismatch rate, an early sign of collection problems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwarden.functions.dates import month_index, month_start
from bookwarden.plans.terms import is_mismatch, paid, with_policy
from bookwarden.sources.book import Book, read_book


def _exact_product(left: str, right: str) -> Column:
    """Multiply two count columns as decimals to avoid 64-bit integer overflow on a large book."""
    return F.col(left).cast("decimal(19,0)") * F.col(right).cast("decimal(18,0)")


def mismatch_spikes(
    book: Book, base_months: int, factor: int, least_mismatches: int
) -> DataFrame:
    """Count payments and mismatches by channel and month, flagging rates over ``factor`` times the rolling baseline."""
    payments = paid(book["premiums"]).dropna(subset="payment_date")
    monthly_counts = (
        with_policy(payments, book["policies"], ["channel", "monthly_premium"], "inner")
        .groupBy("channel", month_start("payment_date").alias("payment_month"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(is_mismatch(F.col("amount") - F.col("monthly_premium"))).alias(
                "mismatches"
            ),
        )
    )
    baseline_window = (
        Window.partitionBy("channel")
        .orderBy(month_index("payment_month"))
        .rangeBetween(-base_months, -1)
    )
    baseline_columns = {
        f"base_{name}": F.coalesce(F.sum(name).over(baseline_window), F.lit(0))
        for name in ("payments", "mismatches")
    }
    is_spike = _exact_product("mismatches", "base_payments") > factor * _exact_product(
        "base_mismatches", "payments"
    )
    return monthly_counts.withColumns(baseline_columns).withColumn(
        "alert", (F.col("mismatches") >= least_mismatches) & is_spike
    )


def mismatch_spike_alerts(
    spark: SparkSession,
    source: str,
    base_months: int = 6,
    factor: int = 3,
    least_mismatches: int = 5,
) -> DataFrame:
    """Flag months in which a channel's payment mismatch rate spikes relative to the preceding months."""
    return mismatch_spikes(
        read_book(spark, source, "policies", "premiums"),
        base_months,
        factor,
        least_mismatches,
    )
