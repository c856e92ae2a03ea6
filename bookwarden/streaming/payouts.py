"""Match streaming claim payouts with their receipts, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwarden.functions.dates import seconds_between
from bookwarden.operators.joins import semi_join
from bookwarden.operators.sequences import add_sequence_columns
from bookwarden.operators.stacking import union_by_name
from bookwarden.operators.upserts import KeyedTable
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming.feeds import DEFAULT_BATCHES, replay_table, get_replay_options
from bookwarden.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)

CONFIRMATIONS_TABLE = "live.payout_confirmations"
JOURNAL_TABLE = "journal.payouts_and_receipts"
CONFIRMATION_WINDOW = timedelta(hours=168)

_CONFIRMATION_WINDOW_MICROS = CONFIRMATION_WINDOW // timedelta(microseconds=1)


def confirm_payouts(events: DataFrame) -> DataFrame:
    """Return each payout, with its claim's next receipt if that falls within the confirmation window.

    The next receipt is found by ordering each claim's events, which avoids joining every payout to every receipt.
    """
    is_receipt = F.col("is_receipt")
    receipt = F.when(is_receipt, F.struct("step_id", "occurred_at"))
    sequenced_df = add_sequence_columns(
        events, "claim_id", ["occurred_at", "is_receipt", "step_id"], receipt
    )
    within_window = (
        F.unix_micros("following.occurred_at") - F.unix_micros("occurred_at")
        <= _CONFIRMATION_WINDOW_MICROS
    )
    return (
        union_by_name([sequenced_df, events.filter(F.isnull("claim_id"))])
        .filter(~is_receipt)
        .select(
            F.col("step_id").alias("payout_step_id"),
            "claim_id",
            F.col("occurred_at").alias("paid_at"),
            F.when(within_window, F.col("following.step_id")).alias("receipt_step_id"),
            F.when(
                within_window, seconds_between("occurred_at", "following.occurred_at")
            ).alias("wait_seconds"),
            F.coalesce(within_window, F.lit(False)).alias("confirmed"),
        )
    )


def _recompute_affected_confirmations(
    journal_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Recompute confirmations for the batch's claims, looking back one confirmation window from its earliest event.

    The time bounds are pushed down to the journal scan so that older parts are skipped.
    """
    earliest, latest = batch_df.select(
        F.min(F.unix_micros("occurred_at")), F.max(F.unix_micros("occurred_at"))
    ).first()
    if earliest is None:
        return confirm_payouts(batch_df)
    scan_start, batch_end, scan_end = (
        F.timestamp_micros(F.lit(micros))
        for micros in (
            earliest - _CONFIRMATION_WINDOW_MICROS,
            latest,
            latest + _CONFIRMATION_WINDOW_MICROS,
        )
    )
    affected_df = semi_join(
        journal_df.filter(F.col("occurred_at").between(scan_start, scan_end)),
        batch_df,
        "claim_id",
    )
    return confirm_payouts(
        union_by_name([affected_df, batch_df.filter(F.isnull("claim_id"))])
    ).filter(F.col("paid_at") <= batch_end)


def start_payout_confirmation(
    steps: DataFrame, warehouse: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert every payout immediately, even if unconfirmed, and update it when its receipt arrives."""
    confirmations_table = KeyedTable(warehouse, CONFIRMATIONS_TABLE, "payout_step_id")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        warehouse.append(JOURNAL_TABLE, batch_df, batch_number)
        confirmations_table.upsert(
            _recompute_affected_confirmations(
                warehouse.read(JOURNAL_TABLE, last=batch_number), batch_df
            ),
            batch_number,
        )

    filtered_steps = steps.filter(F.col("step_name").isin("Payout", "Receipt"))
    events = filtered_steps.selectExpr(
        "step_id", "claim_id", "occurred_at", "step_name = 'Receipt' AS is_receipt"
    )
    return start_foreach_batch(
        deduplicate_stream(events, ["step_id"]),
        warehouse,
        "payout_confirmation",
        process_batch,
        options,
    )


def stream_payout_confirmation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Match each claim payout with its receipt and flag payouts not confirmed within a week."""
    warehouse = Warehouse(spark, target)
    steps = replay_table(warehouse, source, "claim_steps", batches)
    start_payout_confirmation(
        steps, warehouse, get_replay_options(spark, source, "claim_steps")
    ).awaitTermination()
    return KeyedTable(warehouse, CONFIRMATIONS_TABLE, "payout_step_id").rows()
