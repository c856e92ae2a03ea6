"""Current claim status, maintained incrementally from the log of claim handling steps."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwarden import clock
from bookwarden.functions.dates import start_of_day
from bookwarden.operators.upserts import KeyedTable
from bookwarden.plans.process.design import FINAL_STEPS, RETURN_STEP, STEP_ORDER
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming.feeds import DEFAULT_BATCHES, replay_table, get_replay_options
from bookwarden.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)

STATUS_TABLE = "live.claim_status"


def start_claim_status(
    steps: DataFrame, warehouse: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the status of every claim with a new step. The aggregation keeps one state row per claim."""
    status_table = KeyedTable(warehouse, STATUS_TABLE, "claim_id")
    step_name = F.col("step_name")
    updates_df = (
        deduplicate_stream(
            steps.select("claim_id", "step_name", *STEP_ORDER).dropna(
                subset="claim_id"
            ),
            ["step_id"],
        )
        .groupBy("claim_id")
        .agg(
            F.max_by(step_name, F.struct(*STEP_ORDER)).alias("current_step"),
            F.min("occurred_at").alias("opened_at"),
            F.max("occurred_at").alias("last_at"),
            F.count("*").alias("step_count"),
            F.count_if(step_name == RETURN_STEP).alias("return_count"),
            (F.count_if(step_name.isin(*FINAL_STEPS)) > 0).alias("finished"),
        )
    )
    return start_foreach_batch(
        updates_df, warehouse, "claim_status", status_table.upsert, options
    )


def read_claim_statuses(
    warehouse: Warehouse, as_of: date, stalled_after_days: int
) -> DataFrame:
    """Read the stored statuses. ``stalled`` is computed at read time because it can change without a new step."""
    is_idle = F.col("last_at") < start_of_day(
        as_of - timedelta(days=stalled_after_days)
    )
    return (
        KeyedTable(warehouse, STATUS_TABLE, "claim_id")
        .rows()
        .withColumn("stalled", ~F.col("finished") & is_idle)
    )


def stream_claim_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    as_of: date | None = None,
    stalled_after_days: int = 30,
) -> DataFrame:
    """Track the handling status of each claim and flag those that have stalled."""
    warehouse = Warehouse(spark, target)
    steps = replay_table(warehouse, source, "claim_steps", batches)
    start_claim_status(
        steps, warehouse, get_replay_options(spark, source, "claim_steps")
    ).awaitTermination()
    return read_claim_statuses(warehouse, as_of or clock.today(), stalled_after_days)
