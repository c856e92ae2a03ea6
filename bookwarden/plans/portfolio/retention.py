"""Policy persistency and premium arrears reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.dates import month_index, month_index_to_date
from bookwarden.functions.money import percent
from bookwarden.operators.months import consecutive_month_runs, collect_active_months
from bookwarden.operators.survivors import least_rows
from bookwarden.plans.terms import instalment_total, paid
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.dictionary import PERIOD_END, PERIOD_START


def build_payment_triangle(book: Book, start: date, end: date) -> DataFrame:
    """Count the monthly-premium policies in each start-month cohort that paid at or after each month offset."""
    last_payments = (
        paid(book["premiums"])
        .filter(F.col("payment_date").between(start, end))
        .groupBy("policy_id")
        .agg(month_index(F.max("payment_date")).alias("last_paid"))
    )
    cohort_counts = (
        least_rows(book["policies"], "policy_id", ["start_date", "payment_frequency"])
        .filter(
            (F.col("payment_frequency") == "Monthly")
            & F.col("start_date").between(start, end)
        )
        .join(last_payments, "policy_id", "left")
        .groupBy(month_index("start_date").alias("cohort"), "last_paid")
        .agg(F.count("*").alias("policies"))
    )
    is_retained = F.col("last_paid") - F.col("cohort") >= F.col("months_on")
    return (
        cohort_counts.withColumn(
            "months_on",
            F.explode(F.sequence(F.lit(0), month_index(end) - F.col("cohort"))),
        )
        .groupBy(month_index_to_date("cohort").alias("cohort_month"), "months_on")
        .agg(
            F.sum("policies").alias("policies_written"),
            F.sum(F.when(is_retained, F.col("policies")).otherwise(0)).alias(
                "still_paying"
            ),
        )
        .withColumn("persistency_pct", percent("still_paying", "policies_written"))
    )


def find_arrears(book: Book) -> DataFrame:
    """Find each policy's runs of consecutive months with a missed premium and no paid premium."""
    conditions = {
        "missed": F.col("status") == "Missed",
        "paid": F.col("status") == "Paid",
    }
    policy_months = collect_active_months(
        book["premiums"], "policy_id", "payment_date", conditions
    ).withColumns(
        {
            "in_arrears": F.array_except("missed", "paid"),
            "last_paid_month": month_index_to_date(F.array_max("paid")),
        }
    )
    return (
        policy_months.join(
            least_rows(book["policies"], "policy_id", ["monthly_premium"]), "policy_id"
        )
        .select(
            "policy_id",
            "monthly_premium",
            "last_paid_month",
            F.inline(consecutive_month_runs("in_arrears")),
        )
        .withColumn("arrears_amount", instalment_total(F.col("month_count")))
        .withColumn(
            "resumed",
            F.coalesce(F.col("last_paid_month") > F.col("last_month"), F.lit(False)),
        )
        .drop("monthly_premium", "last_paid_month")
    )


def persistency_triangle(
    spark: SparkSession, source: str, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Report persistency by month for each cohort of new monthly-premium policies."""
    return build_payment_triangle(
        read_book(spark, source, "policies", "premiums"), start, end
    )


def arrears_spells(spark: SparkSession, source: str) -> DataFrame:
    """Report each policy's arrears periods, the amount missed and whether payment resumed."""
    return find_arrears(read_book(spark, source, "policies", "premiums"))
