"""Streaming ingestion of collectors' payment files into a deduplicated payment journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwarden.plans.loading.payment_files import (
    filter_loaded_lines,
    parse_lines,
    filter_rejected_lines,
)
from bookwarden.sources.dictionary import PREMIUMS
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming.feeds import DEFAULT_BATCHES, replay_table, get_replay_options
from bookwarden.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)

JOURNAL_TABLE = "journal.payments"
QUARANTINE_TABLE = "quarantine.unjournalled_payment_lines"


def start_payment_journal(
    lines: DataFrame, warehouse: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Append payments to the journal, deduplicated on their parsed fields, and quarantine every rejected line."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        payments = filter_loaded_lines(batch_df).select(PREMIUMS.names)
        warehouse.append_all(
            {
                JOURNAL_TABLE: payments,
                QUARANTINE_TABLE: filter_rejected_lines(batch_df),
            },
            batch_number,
        )

    parsed_df = parse_lines(lines).withColumn(
        "bad_line_id", F.when(F.col("outcome") != "loaded", F.col("line_id"))
    )
    deduplicated_df = deduplicate_stream(parsed_df, [*PREMIUMS.names, "bad_line_id"])
    return start_foreach_batch(
        deduplicated_df, warehouse, "payment_journal", process_batch, options
    )


def stream_payment_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest collectors' files into the payment journal as they land, deduplicating re-sent payments."""
    warehouse = Warehouse(spark, target)
    lines = replay_table(warehouse, source, "payment_lines", batches)
    start_payment_journal(
        lines, warehouse, get_replay_options(spark, source, "payment_lines")
    ).awaitTermination()
    return warehouse.read(JOURNAL_TABLE)
