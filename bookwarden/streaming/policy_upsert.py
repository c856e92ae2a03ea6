"""Streaming upsert of policy submissions into the live policies table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwarden.operators.survivors import least_rows
from bookwarden.operators.upserts import KeyedTable
from bookwarden.plans.loading.policy_versions import (
    CAPTURE_ORDER,
    validate_submissions,
    prepare_lookup_tables,
    filter_valid_submissions,
)
from bookwarden.sources.book import Book, read_with_schema_check
from bookwarden.sources.dictionary import POLICY_SUBMISSIONS
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming.feeds import DEFAULT_BATCHES, replay_table, get_replay_options
from bookwarden.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)

POLICIES_TABLE = "live.policies"
QUARANTINE_TABLE = "quarantine.unapplied_submissions"


def get_live_policies_table(warehouse: Warehouse) -> KeyedTable:
    """Return the live policies table. Each row has the capture time and ID of the submission that last updated it."""
    return KeyedTable(warehouse, POLICIES_TABLE, "policy_id")


def start_policy_upsert(
    submissions: DataFrame,
    book: Book,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert valid submissions into a copy of the book's policies. An earlier capture never overwrites a later one."""
    null_capture_cols = {
        name: F.lit(None).cast(POLICY_SUBMISSIONS[name].dataType)
        for name in CAPTURE_ORDER
    }
    initial_df = least_rows(book["policies"], "policy_id").withColumns(
        null_capture_cols
    )
    policies_table = get_live_policies_table(warehouse).open_with(initial_df)
    lookup_tables = prepare_lookup_tables(book)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        validated_df = materialise(validate_submissions(batch_df, lookup_tables))
        warehouse.append(
            QUARANTINE_TABLE, validated_df.filter(F.isnotnull("reason")), batch_number
        )
        policies_table.upsert(
            policies_table.newer(
                filter_valid_submissions(validated_df), CAPTURE_ORDER, batch_number
            ),
            batch_number,
        )

    return start_foreach_batch(
        deduplicate_stream(submissions, ["submission_id"]),
        warehouse,
        "policy_upsert",
        process_batch,
        options,
    )


def stream_policy_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Keep the policies current by upserting valid new and amended records as they arrive."""
    warehouse = Warehouse(spark, target)
    submissions = replay_table(warehouse, source, "policy_submissions", batches)
    book = read_with_schema_check(spark, source, "customers", "policies")
    options = get_replay_options(spark, source, "policy_submissions")
    start_policy_upsert(submissions, book, warehouse, options).awaitTermination()
    return get_live_policies_table(warehouse).rows().drop("captured_at")
