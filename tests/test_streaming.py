"""Test each streaming job's final output against its reference SQL query, including after a mid-batch interruption."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bookwarden.crosscheck import render_sql
from bookwarden.plans.loading.book_tables import book_load
from bookwarden.session import overridden
from bookwarden.sources.book import read_book, read_table
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming import (
    capture_gate,
    claim_status,
    controls,
    loss_ratio,
    payment_journal,
    payouts,
    policy_upsert,
    quality_monitor,
)
from bookwarden.streaming.feeds import (
    MAX_BATCH_BYTES_KEY,
    read_landing_stream,
    replay_table_in_order,
)
from bookwarden.streaming.runner import StreamOptions, start_foreach_batch
from tests.odd_book import generate_edge_case_tables
from tests.support import (
    assert_matches_duckdb,
    to_multiset,
    to_sorted_lines,
    stopping_at,
    write_source,
    write_table,
)
from tests.worked_book import EXAMPLE_TABLES

# Maps each job to its reference SQL query and a table that every micro-batch writes to.
STREAMS = {
    capture_gate.stream_capture_gate: (
        "streaming/gated_submissions",
        "capture.submissions",
    ),
    controls.stream_premium_reconciliation: (
        "streaming/premium_exceptions",
        "finance.premium_exceptions",
    ),
    controls.stream_claim_cover_control: (
        "streaming/cover_verdicts",
        "assessment.blocked_claims",
    ),
    quality_monitor.stream_dq_monitor: (
        "streaming/daily_capture_scorecard",
        "dq.capture_monitor",
    ),
    policy_upsert.stream_policy_upsert: (
        "streaming/current_policies",
        "live.policies_changes",
    ),
    payment_journal.stream_payment_ingest: (
        "streaming/payment_journal",
        "journal.payments",
    ),
    loss_ratio.stream_loss_ratio: (
        "streaming/quarterly_loss_ratio",
        "live.quarterly_loss_ratio",
    ),
    claim_status.stream_claim_status: (
        "streaming/claim_status",
        "live.claim_status_changes",
    ),
    payouts.stream_payout_confirmation: (
        "streaming/payout_confirmations",
        "journal.payouts_and_receipts",
    ),
}

each_stream = pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)


@each_stream
def test_sample_feed_matches_reference_query(spark, sample_book, target, job):
    query_name, sink_table = STREAMS[job]
    assert_matches_duckdb(
        job(spark, sample_book, target), sample_book, render_sql(query_name)
    )
    assert Warehouse(spark, target).numbers(sink_table) == [1, 2, 3]


@each_stream
@pytest.mark.usefixtures("large_table_plans", "far_time_zone")
def test_edge_case_feed_recovers_from_interruption_between_write_and_checkpoint(
    spark, odd_book, target, job
):
    query_name, sink_table = STREAMS[job]
    with stopping_at(sink_table, write=2, finished=True):
        job(spark, odd_book, target)
    assert_matches_duckdb(
        job(spark, odd_book, target), odd_book, render_sql(query_name)
    )


@each_stream
def test_incremental_runs_match_full_recompute(spark, tmp_path, target, job):
    tables = generate_edge_case_tables(seed=1)
    new_rows_by_feed = {}
    tables["policy_submissions"].sort(
        key=lambda submission: (submission[4], submission[0])
    )
    for feed in (
        "policy_submissions",
        "payment_lines",
        "claim_steps",
        "premiums",
        "claims",
    ):
        tables[feed], new_rows_by_feed[feed] = tables[feed][:100], tables[feed][100:]
    num_files = [1, 4][list(STREAMS).index(job) % 2]
    book = write_source(tmp_path / "book", num_files, **tables)
    job(spark, book, target, batches=1)
    for feed, rows in new_rows_by_feed.items():
        write_table(Path(book, f"{feed}.parquet", "later.parquet"), feed, rows)
    assert_matches_duckdb(
        job(spark, book, target, batches=1), book, render_sql(STREAMS[job][0])
    )


@pytest.mark.parametrize("files", [1, 4])
def test_appended_duplicate_rows_are_read_regardless_of_file_count(
    spark, tmp_path, target, files
):
    book = write_source(tmp_path / "a book", files, **EXAMPLE_TABLES)
    assert (
        controls.stream_claim_cover_control(spark, book, target, batches=1).count() == 5
    )
    write_table(
        Path(book, "claims.parquet", "later.parquet"),
        "claims",
        EXAMPLE_TABLES["claims"][:2],
    )
    assert (
        controls.stream_claim_cover_control(spark, book, target, batches=1).count() == 7
    )


def test_only_new_rows_are_streamed_after_warehouse_reload(
    spark, worked_book, source, target
):
    extended_book = source(
        **EXAMPLE_TABLES
        | {
            "claims": [
                *EXAMPLE_TABLES["claims"],
                EXAMPLE_TABLES["claims"][0],
                ("L6", "P1"),
            ]
        }
    )
    for book in (worked_book, worked_book, extended_book):
        book_load(spark, book, target)
        result_df = controls.stream_claim_cover_control(
            spark, target, target, batches=1
        )
        assert_matches_duckdb(result_df, book, render_sql("streaming/cover_verdicts"))


def test_max_batch_bytes_limits_batch_size(spark, odd_book, target):
    with overridden(spark, {MAX_BATCH_BYTES_KEY: "3000"}):
        result_df = controls.stream_claim_cover_control(
            spark, odd_book, target, batches=1
        )
    assert_matches_duckdb(result_df, odd_book, render_sql("streaming/cover_verdicts"))
    assert len(Warehouse(spark, target).numbers("assessment.blocked_claims")) >= 3


@pytest.mark.parametrize(
    "job", [capture_gate.stream_capture_gate, loss_ratio.stream_loss_ratio]
)
def test_empty_feed_returns_empty_result(spark, empty_book, job):
    assert job(spark, empty_book).isEmpty()


def test_ordered_replay_delivers_all_rows_in_order(spark, odd_book, target):
    warehouse, batches = Warehouse(spark, target), []

    def collect_batch(batch_df, batch_number):
        batches.append(sorted(to_multiset(batch_df).elements()))

    for stream_df in replay_table_in_order(
        warehouse, odd_book, "policy_submissions", 5, ["submission_id"], "noting"
    ):
        start_foreach_batch(
            stream_df.select("submission_id"),
            warehouse,
            "noting",
            collect_batch,
            stateless=True,
        ).awaitTermination()
    source_df = read_table(spark, odd_book, "policy_submissions").select(
        "submission_id"
    )
    assert len(batches) == 5
    assert [row for batch in batches for row in batch] == sorted(
        to_multiset(source_df).elements()
    )


def test_only_accepted_submissions_permanently_reserve_policy_id(
    spark, source, tmp_path, target
):
    book = read_book(spark, source(customers=[("C1", "1980-01-01", "F")]))
    landing_dir = tmp_path / "inbox"

    def ingest_submissions(file_name, *submissions):
        policy_fields = ("P1", "C1", None, None, None, None, "1000")
        rows = [
            (submission_id, None, "New", day, day, *policy_fields, premium)
            for submission_id, day, premium in submissions
        ]
        write_table(landing_dir / file_name, "policy_submissions", rows)
        stream_df = read_landing_stream(
            spark, str(landing_dir), "policy_submissions", files_per_batch=1
        )
        capture_gate.start_capture_gate(
            stream_df, book, Warehouse(spark, target)
        ).awaitTermination()

    ingest_submissions("first", (1, "2020-01-01", "0"), (2, "2020-01-02", "5"))
    ingest_submissions("years_later", (2, "2020-01-02", "5"), (3, "2026-01-01", "5"))
    accepted_df, rejected_df = (
        spark.table(name) for name in capture_gate.GATE_TABLES.values()
    )
    assert to_sorted_lines(accepted_df.select("submission_id")) == ["2"]
    assert to_sorted_lines(rejected_df.select("submission_id", "failed_rules")) == [
        "1|DQ03",
        "3|DQ06",
    ]


def test_running_stream_updates_payout_confirmation_as_receipts_arrive(
    spark, tmp_path, target
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    stream_df = read_landing_stream(
        spark, str(landing_dir), "claim_steps", files_per_batch=1
    )
    query = payouts.start_payout_confirmation(
        stream_df, Warehouse(spark, target), StreamOptions("100 milliseconds", 2)
    )

    def process_step(step_id, step_name, timestamp):
        write_table(
            tmp_path / "arriving",
            "claim_steps",
            [(step_id, "L1", step_name, None, timestamp, timestamp)],
        )
        (tmp_path / "arriving").rename(landing_dir / f"{step_id}.parquet")
        query.processAllAvailable()
        return to_sorted_lines(
            spark.table(payouts.CONFIRMATIONS_TABLE).select(
                "receipt_step_id", F.col("wait_seconds") / 3600
            )
        )

    try:
        assert process_step(1, "Payout", "2026-01-01") == ["|"]
        assert process_step(2, "Receipt", "2026-01-08") == ["2|168.0"]
        assert process_step(3, "Assess", "2026-01-02") == ["2|168.0"]
        assert process_step(4, "Receipt", "2026-01-01") == ["4|0.0"]
    finally:
        query.stop()


def test_payment_ingest_quarantines_invalid_lines_and_is_idempotent(
    spark, source, target
):
    raw_lines = ["Y1,P1,,5,Paid", "", "", " Y1,P1,,5.00,Paid", "Y1,P1,,6,Paid"]
    book = source(
        payment_lines=[
            (line_id, "a.csv", "2026-07-01", line)
            for line_id, line in enumerate(raw_lines)
        ]
    )
    for _ in range(2):
        journal_df = payment_journal.stream_payment_ingest(spark, book, target)
    assert to_sorted_lines(journal_df) == ["Y1|P1||5.00|Paid", "Y1|P1||6.00|Paid"]
    assert to_sorted_lines(
        spark.table(payment_journal.QUARANTINE_TABLE).select("line_id", "reason")
    ) == ["1|blank", "2|blank"]
