"""Loss ratios by segment and over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwarden.functions.dates import month_index, month_index_to_date
from bookwarden.functions.money import coalesce_amount, total
from bookwarden.operators.stacking import union_by_name
from bookwarden.operators.survivors import least_rows
from bookwarden.plans.terms import (
    build_cash_flows,
    join_policies_to_customers,
    loss_ratio_pct,
    with_policy,
)
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.dictionary import PERIOD_END, PERIOD_START

_POLICY_AXES = ["product", "channel"]
_CUSTOMER_AXES = ["province", "smoker_status"]
_LOOKBACK_MONTHS = 11


def _sum_premiums_and_claims() -> list[Column]:
    return [
        total(col_name).alias(col_name)
        for col_name in ("earned_premium", "claims_paid")
    ]


def loss_ratio_by_slice(book: Book) -> DataFrame:
    """Compute loss ratios for all 16 grouping sets of the four dimensions; ``rolled_up`` is the grouping ID bitmask.

    Pre-aggregating to the finest grain before the cube avoids processing each policy sixteen times.
    """
    dimensions = _POLICY_AXES + _CUSTOMER_AXES
    policy_totals = (
        build_cash_flows(book["premiums"], book["claims"])
        .groupBy("policy_id")
        .agg(*_sum_premiums_and_claims())
    )
    return (
        join_policies_to_customers(book, _POLICY_AXES, _CUSTOMER_AXES)
        .join(policy_totals, "policy_id", "left")
        .groupBy(*dimensions)
        .agg(F.count("*").alias("policy_count"), *_sum_premiums_and_claims())
        .cube(*dimensions)
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("policy_count").alias("policy_count"),
            *_sum_premiums_and_claims(),
        )
        .select(
            F.col("rolled_up").cast("int"),
            *dimensions,
            "policy_count",
            "earned_premium",
            "claims_paid",
        )
        .withColumn("loss_ratio_pct", loss_ratio_pct())
    )


def trailing_loss_ratio(book: Book, start: date, end: date) -> DataFrame:
    """Return monthly and trailing 12-month metrics for every product and month in the period."""
    start_month = month_index(start)
    end_month = month_index(end)
    cash_flows = build_cash_flows(book["premiums"], book["claims"]).filter(
        F.col("day").between(
            month_index_to_date(start_month - _LOOKBACK_MONTHS), F.last_day(F.lit(end))
        )
    )
    product_flows = with_policy(
        cash_flows, book["policies"], ["product"], "inner"
    ).withColumn("month", month_index("day"))
    products = (
        least_rows(book["policies"], "policy_id", ["product"])
        .select("product")
        .distinct()
    )
    month_spine = products.withColumn(
        "month", F.explode(F.sequence(start_month, end_month))
    )
    trailing_window = (
        Window.partitionBy("product")
        .orderBy("month")
        .rangeBetween(-_LOOKBACK_MONTHS, 0)
    )
    return (
        union_by_name([product_flows, month_spine])
        .groupBy("product", "month")
        .agg(
            month_index_to_date("month").alias("report_month"),
            *_sum_premiums_and_claims(),
        )
        .withColumn(
            "earned_12m", coalesce_amount(F.sum("earned_premium").over(trailing_window))
        )
        .withColumn(
            "claims_12m", coalesce_amount(F.sum("claims_paid").over(trailing_window))
        )
        .withColumn("loss_ratio_12m_pct", loss_ratio_pct("claims_12m", "earned_12m"))
        .filter(F.col("month") >= start_month)
        .drop("month")
    )


def loss_ratio_cube(spark: SparkSession, source: str) -> DataFrame:
    """Report the loss ratio by product, channel, province and smoker status, with all subtotals."""
    return loss_ratio_by_slice(read_book(spark, source))


def loss_ratio_rolling(
    spark: SparkSession, source: str, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Report monthly earned premium and claims by product, with the trailing 12-month loss ratio."""
    return trailing_loss_ratio(
        read_book(spark, source, "policies", "premiums", "claims"), start, end
    )
