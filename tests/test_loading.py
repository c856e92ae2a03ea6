"""Tests for the warehouse state after load jobs are rerun, interrupted, or run incrementally."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bookwarden.crosscheck import render_sql
from bookwarden.plans.loading import (
    customer_corrections,
    deduplication,
    payment_files,
    payment_merge,
    policy_versions,
)
from bookwarden.plans.loading.book_tables import book_load
from bookwarden.plans.loading.cycle import reporting_cycle_run
from bookwarden.plans.loading.period_close import close_period
from bookwarden.sources.book import SchemaMismatch, read_book, read_table
from bookwarden.sources.dictionary import POLICIES, PREMIUMS
from bookwarden.sources.warehouse import Warehouse
from tests.odd_book import generate_edge_case_tables
from tests.support import (
    assert_matches_duckdb,
    to_multiset,
    to_sorted_lines,
    recorded_plans,
    stopping_at,
    write_source,
)
from tests.worked_book import CLEAN_TABLES, EXAMPLE_TABLES


def test_rows_exceeding_column_width_are_quarantined_without_truncation(
    spark, source, target
):
    # Synthetic IDs of 10 and 11 characters; the first exceeds the limit of 10 only when measured in bytes.
    counts_df = book_load(
        spark,
        source(customers=[("é" * 10,), ("C1         ",), (None,), (None,)]),
        target,
    )
    assert "customers|4|3|1" in to_sorted_lines(counts_df)
    assert to_sorted_lines(spark.table("quarantine.over_wide_customers")) == [
        "C1         |||||customer_id"
    ]


def test_load_fails_before_writing_on_schema_mismatch(spark, source, target):
    book = source(**EXAMPLE_TABLES)
    pq.write_table(
        pa.table({"payment_id": ["Y1"], "amount": [1.5]}),
        f"{book}/premiums.parquet/0.parquet",
    )
    with pytest.raises(
        SchemaMismatch, match="premiums.policy_id is missing.*premiums.amount is double"
    ):
        book_load(spark, book, target)
    assert not Warehouse(spark, target).numbers("dw.customers")


def test_cycle_resumes_after_last_completed_stage_and_detects_source_changes(
    spark, tmp_path, target
):
    book = write_source(tmp_path, **EXAMPLE_TABLES)
    warehouse = Warehouse(spark, target)
    with stopping_at("dw.claims"):
        reporting_cycle_run(spark, book, target)
    assert not warehouse.numbers("dq.results")
    with stopping_at("dq.results"):
        reporting_cycle_run(spark, book, target)
    loaded_folders = warehouse.folders("dw.premiums")

    assert to_sorted_lines(reporting_cycle_run(spark, book, target)) == [
        "26|10|15|4|700000.00|6800.00|12.50|452.81"
    ]
    assert warehouse.folders("dw.premiums") == loaded_folders

    write_source(tmp_path, **CLEAN_TABLES)
    assert to_sorted_lines(reporting_cycle_run(spark, book, target)) == [
        "4|0|0|1|100000.00|1200.00|0.00|1000.00"
    ]


def test_payment_lines_are_classified_by_first_matching_outcome(spark, source):
    # Synthetic lines, deliberately malformed.
    outcomes = {
        " Y1 , P1 , 2024-02-29 , -7.5 , ": "loaded|Y1|P1|2024-02-29|-7.50|",
        "  ": "blank|||||",
        "payment_id,policy_id": "header|||||",
        "Y1,P1,2026-07-01,7,50,Paid": "field_count|||||",
        ",P1,yesterday,7,Paid": "no_id|||||",
        "Y1,P000000001/2,yesterday,7,Paid": "too_long|||||",
        "Y1,P1,2026-02-29,R7,Paid": "bad_date|||||",
        "Y1,P1,,7.505,Paid": "bad_amount|||||",
    }
    feed = source(
        payment_lines=[
            (line_id, "a.csv", "2026-07-01", raw)
            for line_id, raw in enumerate(outcomes)
        ]
    )
    expected = [
        f"{line_id}|{outcome}" for line_id, outcome in enumerate(outcomes.values())
    ]
    assert to_sorted_lines(payment_files.payment_file_ingest(spark, feed)) == expected


def test_payment_line_staging_is_idempotent(spark, odd_book, target):
    feed_df = read_table(spark, odd_book, "payment_lines")
    payment_files.stage_lines(
        feed_df.filter("file_name = 'file_1.csv'"), Warehouse(spark, target)
    )
    with stopping_at(payment_files.REGISTER_TABLE):
        payment_files.payment_file_ingest(spark, odd_book, target)
    for _ in range(2):
        register_df = payment_files.payment_file_ingest(spark, odd_book, target)

    assert_matches_duckdb(
        register_df, odd_book, render_sql("plans/loading/parsed_payment_lines")
    )
    staged_df, rejected_df = map(
        Warehouse(spark, target).read,
        (payment_files.STAGING_TABLE, payment_files.QUARANTINE_TABLE),
    )
    assert staged_df.schema == PREMIUMS
    assert staged_df.count() + rejected_df.count() == feed_df.count()
    assert to_multiset(rejected_df.drop("reason")) <= to_multiset(feed_df)


def test_payment_merge_and_summary_are_idempotent_and_order_independent(
    spark, source, odd_book, target
):
    tables = generate_edge_case_tables(seed=1)
    first_batch = [
        line
        for line in tables["payment_lines"]
        if line[1] in ("file_0.csv", "file_3.csv")
    ]
    payment_merge.earned_premium_refresh(
        spark, source(**tables | {"payment_lines": first_batch}), target
    )
    with stopping_at(payment_merge.SUMMARY_TABLE):
        payment_merge.earned_premium_refresh(spark, odd_book, target)

    merged_df = payment_merge.premiums_merge(spark, odd_book, target)
    assert_matches_duckdb(
        merged_df, odd_book, render_sql("plans/loading/merged_premiums")
    )
    refreshed_df = payment_merge.earned_premium_refresh(spark, odd_book, target)
    assert_matches_duckdb(
        refreshed_df, odd_book, render_sql("plans/loading/earned_premium_changes")
    )
    assert set(
        to_multiset(
            spark.table(payment_merge.QUARANTINE_TABLE).select("line_id")
        ).values()
    ) == {1}


def test_late_or_duplicate_corrections_do_not_overwrite_newer_ones(
    spark, odd_book, target
):
    customers_df, corrections_df = read_book(
        spark, odd_book, "customers", "customer_corrections"
    ).values()
    for batch_filter in ("correction_id >= 50", "correction_id < 100"):
        batch_df = corrections_df.filter(batch_filter)
        merged_df = customer_corrections.merge_corrections(
            customers_df, batch_df, Warehouse(spark, target)
        )
    assert_matches_duckdb(
        merged_df, odd_book, render_sql("plans/loading/corrected_customers")
    )
    quarantine_df = spark.table(customer_corrections.QUARANTINE_TABLE)
    assert to_sorted_lines(quarantine_df.select("reason").distinct()) == [
        "bad_date",
        "unknown_customer",
        "unknown_field",
    ]
    assert set(to_multiset(quarantine_df.select("correction_id")).values()) == {1}


def test_deduplication_accounts_for_all_rows_and_is_idempotent(spark, odd_book, target):
    deduped_df = deduplication.policy_deduplication(spark, odd_book, target).select(
        POLICIES.names
    )
    assert to_multiset(deduped_df) + to_multiset(
        spark.table(deduplication.REMOVED_TABLE)
    ) == to_multiset(read_table(spark, odd_book, "policies"))
    assert deduplication.get_removed_duplicates(deduped_df, "policy_id").isEmpty()


def test_late_submission_can_turn_noop_amendment_into_new_version(
    spark, source, target
):
    def make_policy(premium):
        return ("P1", "C1", None, None, None, None, None, premium)

    def submit_and_get_history(submission_id, day, premium):
        submission = (submission_id, None, "Amend", day, day, *make_policy(premium))
        feed = source(
            customers=[("C1",)],
            policies=[make_policy("10")],
            policy_submissions=[submission, submission],
        )
        versions_df = policy_versions.policy_version_history(spark, feed, target)
        return to_sorted_lines(
            versions_df.select(
                "version_no",
                "monthly_premium",
                F.month("valid_from"),
                F.month("valid_to"),
            )
        )

    assert submit_and_get_history(2, "2026-03-01", "10") == ["1|10.00||"]
    assert submit_and_get_history(1, "2026-02-01", "20") == [
        "1|10.00||2",
        "2|20.00|2|3",
        "3|10.00|3|",
    ]
    assert submit_and_get_history(1, "2026-02-01", "20") == [
        "1|10.00||2",
        "2|20.00|2|3",
        "3|10.00|3|",
    ]


def test_summary_reflects_product_changes_and_late_arriving_policies(
    spark, source, target
):
    premiums = [
        ("Y1", "P1", "2026-01-05", "100", "Paid"),
        ("Y2", "P2", "2026-02-05", "7", "Paid"),
    ]
    initial_book = source(policies=[("P1", "C1", "A")], premiums=premiums)
    assert to_sorted_lines(
        payment_merge.earned_premium_refresh(spark, initial_book, target)
    ) == ["A|2026-01-01|100.00|100.00|0.00"]

    restated_lines = [(1, "a.csv", "2026-07-01", "Y1,P1,2026-01-05,120,Paid")]
    updated_book = source(
        policies=[("P1", "C1", "B"), ("P2", "C1", "A")],
        premiums=premiums,
        payment_lines=restated_lines,
    )
    expected = ["A|2026-02-01|7.00|7.00|0.00", "B|2026-01-01|100.00|120.00|20.00"]
    assert (
        to_sorted_lines(
            payment_merge.earned_premium_refresh(spark, updated_book, target)
        )
        == expected
    )
    assert (
        to_sorted_lines(payment_merge.earned_premium_refresh(spark, updated_book))
        == expected
    )


@pytest.mark.usefixtures("large_table_plans")
def test_refresh_shuffles_stored_premiums_once_then_only_restatement_candidates(
    spark, source
):
    premiums = [
        ("Y1", "P1", "2026-01-05", "100", "Paid"),
        *[("Y2", "P1", "2026-01-09", "7", "Paid")] * 2,
    ]
    restated_lines = [(1, "a.csv", "2026-07-01", "Y1,P1,2026-02-05,120,Paid")]
    book = source(
        policies=[("P1", "C1", None)], premiums=premiums, payment_lines=restated_lines
    )
    with recorded_plans() as plans:
        refreshed_df = payment_merge.earned_premium_refresh(spark, book)
    assert to_sorted_lines(refreshed_df) == [
        "|2026-01-01|114.00|14.00|-100.00",
        "|2026-02-01|0.00|120.00|120.00",
    ]

    initial_summary_plan = next(
        plan for plan in plans if "opening_payments" in plan
    ).splitlines()
    assert (
        sum(
            "FileScan" in node and "payment_date" in node
            for node in initial_summary_plan
        )
        == 1
    )
    assert not [
        node
        for node in initial_summary_plan
        if "hashpartitioning(policy_id" in node and "payment_month" in node
    ]
    semi_join_plans = [plan for plan in plans if "LeftSemi" in plan]
    assert len(semi_join_plans) == 2 and all(
        "bit_or" in plan for plan in semi_join_plans
    )


def test_in_place_period_close_is_applied_once_despite_interruptions(
    spark, source, target
):
    def make_submission(submission_id, request_type, day, premium):
        return (
            submission_id,
            None,
            request_type,
            day,
            day,
            "P2",
            "C1",
            "Life Cover",
            None,
            "Lapsed",
            "2026-07-15",
            "50",
            premium,
        )

    feeds = source(
        customer_corrections=[
            (1, "C1", "gender", None, "2026-07-02"),
            (2, "C9", "gender", "F", "2026-07-02"),
        ],
        policy_submissions=[
            make_submission(1, "Amend", "2026-07-03", "4"),
            make_submission(2, "New", "2026-07-04", "5"),
        ],
        payment_lines=[
            (1, "a.csv", "2026-07-05", "Y2,P2,2026-07-05,5,Paid"),
            (2, "a.csv", "2026-07-05", ""),
        ],
    )
    book_load(spark, source(**CLEAN_TABLES), target)
    with stopping_at("dw.premiums"):
        close_period(spark, target, feeds, target, date(2026, 8, 1))
    assert [spark.table(f"dw.{table}").count() for table in CLEAN_TABLES] == [
        1,
        1,
        1,
        1,
    ]
    with stopping_at("dq.results"):
        close_period(spark, target, feeds, target, date(2026, 8, 1))

    assert to_sorted_lines(
        close_period(spark, target, feeds, target, date(2026, 8, 1))
    ) == [
        "closing|1|2|2|1|0|0|1|1|100000.00|1200.00|50.00|952.38",
        "opening|1|1|1|1|0|0|0|1|100000.00|1200.00|0.00|1000.00",
    ]
    assert to_sorted_lines(
        spark.table("quarantine.period_customer_corrections").select("reason")
    ) == ["unknown_customer"]
    assert to_sorted_lines(spark.table("dw.vw_lapse_rate")) == ["Life Cover|2|1|50.00"]
