"""Measure feed timeliness (arrival delays and duplicate deliveries), which the standard rules don't cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.dates import (
    SECONDS_PER_DAY,
    month_start,
    seconds_between,
    to_utc_date,
)
from bookwarden.functions.money import percent
from bookwarden.operators.joins import join_groups
from bookwarden.operators.quantiles import exact_quantiles
from bookwarden.operators.stacking import union_with_source
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.scratch import materialise

# Maps each feed to its record ID column and event time column.
FEEDS = {
    "policy_submissions": ("submission_id", "captured_at"),
    "claim_steps": ("step_id", "occurred_at"),
}

_FEED_MONTH_KEY = ["feed", "event_month"]
_DELAY_QUANTILES = {"median_delay_seconds": 50, "p99_delay_seconds": 99}


def delivery_delays(feeds: Book, late_after_hours: int) -> DataFrame:
    """Count records, duplicate deliveries and late arrivals per feed and month, with exact delay quantiles.

    A record received before its event time indicates clock skew and is counted in ``wrong_clocks``.
    """
    delays_by_feed = {
        feed: feeds[feed].select(
            F.col(key).alias("record_id"),
            month_start(to_utc_date(event_time)).alias("event_month"),
            seconds_between(event_time, "received_at").alias("delay"),
        )
        for feed, (key, event_time) in FEEDS.items()
    }
    deliveries = union_with_source(delays_by_feed, "feed")
    deduplicated = materialise(
        deliveries.groupBy(deliveries.columns)
        .agg(F.count("*").alias("copies"))
        .drop("record_id")
    )
    counts = deduplicated.groupBy(_FEED_MONTH_KEY).agg(
        F.count("*").alias("records"),
        F.sum(F.col("copies") - 1).alias("repeated_deliveries"),
        F.count_if(F.col("delay") < 0).alias("wrong_clocks"),
        F.count_if(F.col("delay") > late_after_hours * 3600).alias("late_records"),
    )
    quantiles = exact_quantiles(
        deduplicated, _FEED_MONTH_KEY, "delay", _DELAY_QUANTILES, SECONDS_PER_DAY
    )
    return join_groups(
        counts.withColumn("late_pct", percent("late_records", "records")),
        quantiles,
        _FEED_MONTH_KEY,
    )


def feed_timeliness(
    spark: SparkSession, source: str, late_after_hours: int = 24
) -> DataFrame:
    """Report feed delays and duplicate deliveries, showing how long late data can change a month's figures."""
    return delivery_delays(read_book(spark, source, *FEEDS), late_after_hours)
