"""Daily backlog of open claims."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwarden.functions.dates import to_utc_date
from bookwarden.functions.money import coalesce_amount
from bookwarden.operators.stacking import union_by_name
from bookwarden.operators.survivors import least_rows
from bookwarden.plans.process.design import FINAL_STEPS
from bookwarden.sources.book import read_table
from bookwarden.sources.dictionary import PERIOD_END, PERIOD_START


def _backlog_delta(timestamp: Column, change: int) -> Column:
    return F.struct(to_utc_date(timestamp).alias("day"), F.lit(change).alias("change"))


def daily_backlog(
    steps: DataFrame, claims: DataFrame, start: date, end: date
) -> DataFrame:
    """Return daily counts of opened and finished claims, with the count and amount still open at end of day.

    Changes before ``start`` are rolled up into the day before it, so the running sum covers only one row per day.
    """
    finished_at = F.min(
        F.when(F.col("step_name").isin(*FINAL_STEPS), F.col("occurred_at"))
    )
    deltas = (
        steps.dropna(subset="claim_id")
        .groupBy("claim_id")
        .agg(
            F.array(
                _backlog_delta(F.min("occurred_at"), 1), _backlog_delta(finished_at, -1)
            ).alias("movements")
        )
        .join(least_rows(claims, "claim_id", ["claim_amount"]), "claim_id", "left")
        .select(F.inline("movements"), "claim_amount")
        .filter(F.col("day") <= end)
    )
    date_spine = steps.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    change = F.col("change")
    cumulative_window = Window.orderBy("report_day")
    return (
        union_by_name([deltas, date_spine])
        .groupBy(
            F.greatest("day", F.lit(start - timedelta(days=1))).alias("report_day")
        )
        .agg(
            F.count_if(change > 0).alias("opened"),
            F.count_if(change < 0).alias("finished"),
            F.sum(change * F.col("claim_amount")).alias("net_amount"),
        )
        .withColumn(
            "open_claims",
            F.sum(F.col("opened") - F.col("finished")).over(cumulative_window),
        )
        .withColumn(
            "open_amount", coalesce_amount(F.sum("net_amount").over(cumulative_window))
        )
        .filter(F.col("report_day") >= start)
        .drop("net_amount")
    )


def claim_backlog_daily(
    spark: SparkSession, source: str, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Count the claims opened, finished and still open on each day, with the total open claim amount."""
    return daily_backlog(
        read_table(spark, source, "claim_steps"),
        read_table(spark, source, "claims"),
        start,
        end,
    )
