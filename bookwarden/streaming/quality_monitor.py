"""Streaming data quality scorecard for the capture rules, aggregated by capture date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwarden.functions.dates import to_utc_date
from bookwarden.operators.checks import UniqueCheck
from bookwarden.operators.rules import evaluate, materialize_parents, count_rule_results
from bookwarden.operators.upserts import update_running_totals
from bookwarden.plans.quality.catalogue import get_capture_rules
from bookwarden.plans.quality.scorecard import COUNT_COLUMNS, pass_or_fail, pass_rate
from bookwarden.sources.book import Book, read_with_schema_check
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming.feeds import DEFAULT_BATCHES, replay_table, get_replay_options
from bookwarden.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)

MONITOR_TABLE = "dq.capture_monitor"

_MONITOR_KEY_COLUMNS = ["capture_day", "rule_id"]


def start_quality_monitor(
    submissions: DataFrame,
    book: Book,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Add deduplicated submissions to the daily rule counts.

    Uniqueness depends on arrival order, so it is checked by the capture gate instead.
    """
    rules = [
        rule
        for rule in get_capture_rules(F.col("capture_day"))
        if not isinstance(rule.check, UniqueCheck)
    ]
    parent_tables = materialize_parents(rules, book)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        counts = count_rule_results(
            evaluate(batch_df, rules, parent_tables), rules, by=["capture_day"]
        ).select(*_MONITOR_KEY_COLUMNS, *COUNT_COLUMNS)
        totals = update_running_totals(
            warehouse, MONITOR_TABLE, counts, _MONITOR_KEY_COLUMNS, batch_number
        )
        warehouse.replace(
            MONITOR_TABLE,
            totals.select("*", pass_rate(), pass_or_fail()),
            edition=batch_number,
        )

    deduplicated_df = deduplicate_stream(submissions, ["submission_id"]).withColumn(
        "capture_day", to_utc_date("captured_at")
    )
    return start_foreach_batch(
        deduplicated_df, warehouse, "quality_monitor", process_batch, options
    )


def stream_dq_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a daily scorecard of the capture rules, updating earlier capture dates as late records arrive."""
    warehouse = Warehouse(spark, target)
    submissions = replay_table(warehouse, source, "policy_submissions", batches)
    book = read_with_schema_check(spark, source, "customers")
    options = get_replay_options(spark, source, "policy_submissions")
    start_quality_monitor(submissions, book, warehouse, options).awaitTermination()
    return warehouse.read(MONITOR_TABLE)
