"""Detect billing gaps: months in which a premium was due but no transaction exists, not even a missed payment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.dates import month_index
from bookwarden.operators.months import consecutive_month_runs, collect_active_months
from bookwarden.operators.survivors import least_rows
from bookwarden.plans.terms import instalment_total
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.dictionary import PERIOD_END, PERIOD_START


def find_billing_gaps(book: Book, start: date, end: date) -> DataFrame:
    """Return each run of consecutive months in the period without a transaction, for in-force monthly policies."""
    first_month = month_index(start)
    last_month = month_index(end)
    period_premiums = book["premiums"].filter(
        F.col("payment_date").between(start.replace(day=1), F.last_day(F.lit(end)))
    )
    billed_months = collect_active_months(
        period_premiums, "policy_id", "payment_date", {"billed": F.lit(True)}
    )
    billable_policies = (
        least_rows(book["policies"], "policy_id")
        .filter("status = 'In-Force' AND payment_frequency = 'Monthly'")
        .filter(month_index("start_date") <= last_month)
    )
    due_months = F.sequence(
        F.greatest(month_index("start_date"), first_month), last_month
    )
    unbilled_months = F.array_except(due_months, F.coalesce("billed", F.array()))
    return (
        billable_policies.join(billed_months, "policy_id", "left")
        .withColumn("unbilled", unbilled_months)
        .select(
            "policy_id", "monthly_premium", F.inline(consecutive_month_runs("unbilled"))
        )
        .withColumn("unbilled_amount", instalment_total(F.col("month_count")))
        .drop("monthly_premium")
    )


def missing_premium_months(
    spark: SparkSession, source: str, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Find the months in which an in-force monthly policy has no premium transaction, with the unbilled amount."""
    return find_billing_gaps(
        read_book(spark, source, "policies", "premiums"), start, end
    )
