"""Monthly claims development triangle and chain-ladder estimate of outstanding payments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.functions.dates import (
    month_index,
    month_index_to_date,
    start_of_day,
    to_utc_date,
)
from bookwarden.functions.money import TOTAL, coalesce_amount
from bookwarden.operators.survivors import least_rows
from bookwarden.plans.terms import filter_approved_claims
from bookwarden.sources.book import read_table
from bookwarden.sources.scratch import materialise


def _aggregate_claims_by_lag(
    claims: DataFrame, steps: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate approved claims by claim month and months to first payout. The lag is null for unpaid claims."""
    approved = filter_approved_claims(
        least_rows(claims, "claim_id", ["claim_date", "claim_amount", "decision"])
    )
    payouts = steps.filter(
        (F.col("step_name") == "Payout") & (F.col("occurred_at") < start_of_day(as_of))
    )
    first_payouts = payouts.groupBy("claim_id").agg(
        to_utc_date(F.min("occurred_at")).alias("paid_on")
    )
    lag = month_index("paid_on") - month_index("claim_date")
    return (
        approved.filter(F.isnotnull("claim_amount") & (F.col("claim_date") < as_of))
        .join(first_payouts, "claim_id", "left")
        .groupBy(
            month_index("claim_date").alias("month"),
            F.when(lag < 0, 0).otherwise(lag).alias("lag_months"),
        )
        .agg(
            F.count("*").alias("paid_count"), F.sum("claim_amount").alias("paid_amount")
        )
    )


def development_triangle(claims: DataFrame, steps: DataFrame, as_of: date) -> DataFrame:
    """Return one row per claim month and lag reached before ``as_of``. The date range bounds the row count."""
    paid_by_lag = materialise(_aggregate_claims_by_lag(claims, steps, as_of))
    lags = F.sequence(F.lit(0), month_index(as_of - timedelta(days=1)) - F.col("month"))
    cumulative_window = Window.partitionBy("month").orderBy("lag_months")
    cells = (
        paid_by_lag.select("month")
        .distinct()
        .withColumn("lag_months", F.explode(lags))
        .join(paid_by_lag, ["month", "lag_months"], "left")
        .withColumns(
            {
                "paid_count": F.zeroifnull("paid_count"),
                "paid_amount": coalesce_amount("paid_amount"),
            }
        )
        .withColumn(
            "cumulative_paid", F.sum("paid_amount").over(cumulative_window).cast(TOTAL)
        )
    )
    current_total = F.sum("cumulative_paid")
    previous_total = F.sum("cumulative_paid") - F.sum("paid_amount")
    factor = F.coalesce(
        F.try_divide(current_total.cast("double"), previous_total.cast("double")),
        F.lit(1.0),
    )
    later_lags_window = Window.orderBy(F.desc("lag_months")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    factors = cells.groupBy("lag_months").agg(factor.alias("development_factor"))
    factors = factors.withColumn(
        "growth", F.product("development_factor").over(later_lags_window) - 1
    )
    return cells.join(factors, "lag_months").select(
        month_index_to_date("month").alias("claim_month"),
        *cells.columns[1:],
        "development_factor",
        F.zeroifnull(F.col("cumulative_paid") * F.col("growth")).alias("still_to_pay"),
    )


def claims_development_triangle(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Report paid claims by claim month and payout lag, and estimate the outstanding amount."""
    claims, steps = (
        read_table(spark, source, table) for table in ("claims", "claim_steps")
    )
    return development_triangle(claims, steps, as_of or clock.today())
