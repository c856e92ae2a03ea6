"""Streaming validation of policy submissions at the capture gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwarden.functions.dates import to_utc_date
from bookwarden.operators.checks import UniqueCheck
from bookwarden.operators.joins import lookup_join, flag_matches
from bookwarden.operators.rules import evaluate, failed_any, materialize_parents
from bookwarden.operators.stacking import split, union_by_name
from bookwarden.plans.controls.capture import (
    BLOCKING_SEVERITIES,
    validation_outcome_columns,
)
from bookwarden.plans.quality.catalogue import get_capture_rules, filter_by_severity
from bookwarden.sources.book import Book, read_with_schema_check
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming.feeds import (
    DEFAULT_BATCHES,
    replay_table_in_order,
    get_replay_options,
)
from bookwarden.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)

GATE_TABLES = {
    "accepted": "capture.submissions",
    "returned": "quarantine.captured_submissions",
}
ACCEPTED_IDS_TABLE = "capture.taken_ids"
ARRIVAL_ORDER = ("received_at", "submission_id")

_JOB_NAME = "capture_gate"
_ID_BUCKETS = 256


def _null_safe_policy_key() -> Column:
    """Build a null-safe join key from the policy ID, so that null IDs match each other."""
    return F.coalesce(F.concat(F.lit("="), "policy_id"), F.lit("")).alias("claimed_id")


def _hash_bucket() -> Column:
    return F.pmod(F.xxhash64("claimed_id"), _ID_BUCKETS).cast("int").alias("bucket")


def _build_id_index(policies: DataFrame) -> DataFrame:
    """Return the distinct policy IDs, clustered by hash bucket so that lookups can skip most files."""
    ids = policies.select(_null_safe_policy_key()).select(_hash_bucket(), "claimed_id")
    return ids.distinct().repartition("bucket").sortWithinPartitions("bucket")


class SubmissionValidator:
    """Validates submissions as of their capture date. Reference data from the book is materialised once."""

    def __init__(self, book: Book, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._rules = get_capture_rules(to_utc_date("captured_at"))
        self._uniqueness = next(
            rule for rule in self._rules if isinstance(rule.check, UniqueCheck)
        )
        self._others = [rule for rule in self._rules if rule is not self._uniqueness]
        self._parents = materialize_parents(self._others, book)
        self._book_ids = materialise(_build_id_index(book["policies"]))

    def start(
        self, submissions: DataFrame, options: StreamOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        deduplicated_df = deduplicate_stream(submissions, ["submission_id"])
        return start_foreach_batch(
            deduplicated_df, self._warehouse, _JOB_NAME, self._handle, options
        )

    def _handle(self, batch_df: DataFrame, batch_number: int) -> None:
        existing_ids = self._book_ids
        if self._warehouse.folders(ACCEPTED_IDS_TABLE, last=batch_number - 1):
            existing_ids = existing_ids.unionByName(
                self._warehouse.read(ACCEPTED_IDS_TABLE, last=batch_number - 1)
            )
        tables = split(
            materialise(self._judge(batch_df, existing_ids)), "outcome", GATE_TABLES
        )
        self._warehouse.append_all(
            tables
            | {ACCEPTED_IDS_TABLE: _build_id_index(tables[GATE_TABLES["accepted"]])},
            batch_number,
        )

    def _judge(self, submissions: DataFrame, existing_ids: DataFrame) -> DataFrame:
        """Return each submission with its failed rules and outcome.

        A new policy's ID must not be in ``existing_ids`` or taken by an earlier submission in this batch. An unused ID
        goes to the first submission that passes the other blocking rules, so a single aggregation resolves conflicts.
        """
        evaluated_df = materialise(
            evaluate(submissions, self._others, self._parents).select(
                "*", _null_safe_policy_key()
            )
        )
        buckets = evaluated_df.agg(F.collect_set(_hash_bucket())).first()[0]
        arrival_key = F.struct(*ARRIVAL_ORDER)
        valid_df = evaluated_df.filter(
            ~failed_any(filter_by_severity(self._others, *BLOCKING_SEVERITIES))
        )
        joined_df = lookup_join(
            evaluated_df,
            valid_df.groupBy("claimed_id").agg(F.min(arrival_key).alias("taken_at")),
            "claimed_id",
        )
        candidate_ids = existing_ids.filter(F.col("bucket").isin(buckets))
        flagged_df = flag_matches(
            joined_df, candidate_ids, "claimed_id", "was_held", keys_from=evaluated_df
        )
        is_duplicate = F.col("was_held") | F.coalesce(
            F.col("taken_at") < arrival_key, F.lit(False)
        )
        return flagged_df.withColumn(
            self._uniqueness.verdict_column,
            (F.col("request_type") == "New") & is_duplicate,
        ).select(*submissions.columns, *validation_outcome_columns(self._rules))


def start_capture_gate(
    submissions: DataFrame,
    book: Book,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate submissions, append each to the accepted or quarantine table, and persist the accepted IDs."""
    return SubmissionValidator(book, warehouse).start(submissions, options)


def stream_capture_gate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Validate policy submissions in arrival order, rejecting those that fail a Critical rule before booking."""
    warehouse = Warehouse(spark, target)
    validator = SubmissionValidator(
        read_with_schema_check(spark, source, "customers", "policies"), warehouse
    )
    options = get_replay_options(spark, source, "policy_submissions")
    for submissions in replay_table_in_order(
        warehouse, source, "policy_submissions", batches, ARRIVAL_ORDER, _JOB_NAME
    ):
        validator.start(submissions, options).awaitTermination()
    results_df = union_by_name(map(warehouse.read, GATE_TABLES.values()))
    return results_df.select("submission_id", "policy_id", "failed_rules", "outcome")
