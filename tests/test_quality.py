from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.crosscheck import render_sql
from bookwarden.operators import checks
from bookwarden.operators.rules import Rule, count_failures
from bookwarden.plans.controls.assessment import claim_approval_control
from bookwarden.plans.metrics.reports import exec_summary
from bookwarden.plans.quality import single_rules
from bookwarden.plans.quality.catalogue import get_standard_rules
from bookwarden.plans.quality.custom_rules import CUSTOM_RESULTS_TABLE, dq_custom_rules
from bookwarden.plans.quality.history import HISTORY_TABLE, dq_history, dq_latest_run
from bookwarden.plans.quality.release import (
    DECISIONS_TABLE,
    read_current_release,
    release_gate,
    validated_release_run,
)
from bookwarden.plans.quality.row_flags import dq_row_flags
from bookwarden.plans.quality.scorecard import (
    RESULTS_TABLE,
    SCORECARD_VIEW,
    dq_results,
    dq_scorecard,
    build_scorecard,
    scorecard_view_publish,
)
from bookwarden.plans.quality.tracking import track_failures
from bookwarden.sources.book import SchemaMismatch, read_book, create_literal_df
from bookwarden.sources.dictionary import RULE_RESULTS
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming.controls import stream_claim_cover_control
from tests.support import (
    assert_matches_duckdb,
    to_multiset,
    to_sorted_lines,
    get_physical_plan,
    recorded_plans,
    stopping_at,
)
from tests.worked_book import CLEAN_TABLES, EXAMPLE_TABLES

SINGLE_RULE_JOBS = {
    "DQ01": single_rules.check_cover_populated,
    "DQ02": single_rules.check_gender_populated,
    "DQ03": single_rules.check_premium_positive,
    "DQ04": single_rules.check_start_not_future,
    "DQ05": single_rules.check_age_range,
    "DQ06": single_rules.check_policy_unique,
    "DQ07": single_rules.check_customer_exists,
    "DQ08": single_rules.check_province_valid,
    "DQ09": single_rules.check_claim_within_cover,
    "DQ10": single_rules.check_paid_matches_premium,
}


def test_scorecard_ranks_worst_rules_first(spark, worked_book):
    scorecard_df = dq_scorecard(spark, worked_book).drop("rule_name", "dimension")
    assert [" ".join(map(str, row)) for row in scorecard_df.collect()] == [
        "1 DQ03 Critical 8 2 75.00 FAIL",
        "2 DQ09 Critical 5 2 60.00 FAIL",
        "3 DQ06 Critical 8 1 87.50 FAIL",
        "4 DQ07 Critical 8 1 87.50 FAIL",
        "5 DQ05 High 6 3 50.00 FAIL",
        "6 DQ01 High 8 1 87.50 FAIL",
        "7 DQ04 High 8 1 87.50 FAIL",
        "8 DQ10 Medium 7 2 71.43 FAIL",
        "9 DQ02 Medium 6 1 83.33 FAIL",
        "10 DQ08 Medium 6 1 83.33 FAIL",
    ]


def test_empty_book_passes_with_null_pass_rate(spark, empty_book):
    scorecard_df = dq_scorecard(spark, empty_book).select(
        "records_checked", "records_failed", "pass_rate_pct", "result"
    )
    assert to_sorted_lines(scorecard_df) == ["0|0||PASS"] * 10


def test_scorecard_uses_latest_run_and_fails_rule_on_single_failure(spark):
    runs = [
        (run_id, "DQ01", "", "", "High", "", 1_000_000, failed, None)
        for run_id, failed in [(9, 500), (10, 1)]
    ]
    scorecard_df = build_scorecard(create_literal_df(spark, runs, RULE_RESULTS.toDDL()))
    assert to_sorted_lines(
        scorecard_df.select("records_failed", "pass_rate_pct", "result")
    ) == ["1|100.00|FAIL"]


@pytest.mark.parametrize("rule_id", SINGLE_RULE_JOBS)
def test_single_rule_job_returns_its_scorecard_row(spark, odd_book, rule_id):
    result_df = SINGLE_RULE_JOBS[rule_id](spark, odd_book)
    assert_matches_duckdb(
        result_df, odd_book, render_sql("plans/quality/rule_line", rule_id=rule_id)
    )


@pytest.fixture
def real_clock():
    frozen_time = clock.now()
    clock.freeze_time(None)
    yield
    clock.freeze_time(frozen_time)


@pytest.mark.usefixtures("real_clock")
def test_as_of_date_defaults_to_today(spark, source):
    today = datetime.now(UTC).date()
    book = source(
        policies=[{"start_date": today}, {"start_date": today + timedelta(days=2)}]
    )
    assert to_sorted_lines(
        dq_scorecard(spark, book).filter("rule_id = 'DQ04'").select("records_failed")
    ) == ["1"]


@pytest.mark.usefixtures("real_clock")
def test_rerun_overwrites_results_using_given_as_of_date(spark, worked_book, target):
    dq_results(spark, worked_book, target)
    dq_results(spark, worked_book, target, as_of=date(2027, 3, 1), run_id=2)
    results_df = spark.table(RESULTS_TABLE)
    assert to_sorted_lines(results_df.groupBy("run_id").count()) == ["2|10"]
    assert to_sorted_lines(
        results_df.filter("rule_id = 'DQ04'").select("records_failed")
    ) == ["0"]
    [(checked_at,)] = to_multiset(results_df.select("checked_at"))
    assert datetime.now(UTC) - checked_at < timedelta(minutes=5)


def test_adding_a_rule_adds_no_table_scans(spark, worked_book):
    unpaid_check = checks.ValueCheck(
        "amount", lambda amount: (amount == 0) & (F.col("status") == "Missed")
    )
    rules = [
        *get_standard_rules(),
        Rule(
            "X1",
            "Premium was collected",
            "Accuracy",
            "Medium",
            "premiums",
            unpaid_check,
        ),
    ]
    counts_df = count_failures(read_book(spark, worked_book), rules)
    assert to_sorted_lines(
        counts_df.filter("rule_id = 'X1'").select("records_checked", "records_failed")
    ) == ["7|1"]
    assert (
        get_physical_plan(counts_df).count(
            "ReadSchema: struct<policy_id:string,amount:decimal(14,2),status:string>"
        )
        == 1
    )
    assert "payment_date" not in get_physical_plan(counts_df)


def test_rerun_overwrites_only_its_own_history_rows(spark, worked_book, source, target):
    dq_history(spark, worked_book, target, [date(2024, 2, 1), date(2026, 7, 1)])
    trend_df = dq_history(spark, source(**CLEAN_TABLES), target, [date(2024, 2, 1)])
    assert to_sorted_lines(trend_df.filter("rule_id = 'DQ10'").drop("rule_id")) == [
        "1|2024-02-01|1|0|100.00||False",
        "2|2026-07-01|7|2|71.43|-28.57|True",
    ]
    assert spark.table(HISTORY_TABLE).count() == 20
    assert to_sorted_lines(spark.table(RESULTS_TABLE).groupBy("run_id").count()) == [
        "2|10"
    ]


def test_failing_rows_are_stored_with_all_columns_and_failed_rules(
    spark, worked_book, target
):
    dq_row_flags(spark, worked_book, target)
    assert to_sorted_lines(spark.table("correction.customers")) == [
        "C2|2008-12-31||Smoker|Western Cape|DQ02|Medium",
        "C3|2030-01-01|F|Non-Smoker|Gautng|DQ05,DQ08|High",
        "C4||F|Non-Smoker||DQ05|High",
        "C6|1935-12-31|F|Non-Smoker|Free State|DQ05|High",
    ]


def test_blocked_or_interrupted_release_preserves_previous_release(
    spark, worked_book, source, target
):
    def get_released_customer_ids():
        return to_sorted_lines(
            read_current_release(Warehouse(spark, target))["customers"].select(
                "customer_id"
            )
        )

    assert read_current_release(Warehouse(spark, target)) is None
    fixable_book = source(
        **CLEAN_TABLES | {"customers": EXAMPLE_TABLES["customers"][:3]}
    )
    assert "book|0|1|2|fix|True" in to_sorted_lines(
        release_gate(spark, fixable_book, target)
    )
    assert "book|6|5|4|block|False" in to_sorted_lines(
        release_gate(spark, worked_book, target)
    )
    previous_release = {
        table: to_multiset(spark.table(f"released.{table}")) for table in CLEAN_TABLES
    }
    for interrupted_table in CLEAN_TABLES:
        with stopping_at(f"released.{interrupted_table}"):
            release_gate(spark, source(), target)
        assert {
            table: to_multiset(spark.table(f"released.{table}"))
            for table in CLEAN_TABLES
        } == previous_release
    assert get_released_customer_ids() == ["C1", "C2", "C3"]
    assert to_sorted_lines(
        spark.table(DECISIONS_TABLE)
        .filter("scope = 'book'")
        .select("release_no", "verdict")
    ) == [
        "1|fix",
        "2|block",
        *[f"{release_no}|clean" for release_no in range(3, 7)],
    ]


def test_invalid_custom_rule_does_not_block_other_rules(spark, source, target):
    def make_rule(rule_id, *definition):
        return (rule_id, "A rule", "Validity", "High", *definition)

    rules = [
        make_rule("U1", "claims", "claim_amount", "range", None, "1000"),
        make_rule(
            "U2",
            "claims",
            "decision",
            "listed",
            None,
            None,
            ["Approved", "Repudiated", "Pending", None],
        ),
        make_rule("U3", "claims", "claim_date", "range", "1"),
        make_rule("U4", "claims", "branch", "filled"),
    ]
    dq_custom_rules(spark, source(**EXAMPLE_TABLES, custom_rules=rules), target)
    assert to_sorted_lines(spark.table(CUSTOM_RESULTS_TABLE).drop("severity")) == [
        "U1|5|2|FAIL",
        "U2|5|0|PASS",
        "U3|||INVALID",
        "U4|||INVALID",
    ]


def test_large_custom_rule_set_is_fully_evaluated_across_passes(spark, source):
    rules = [
        (
            f"U{n}",
            "A rule",
            "Validity",
            "High",
            "claims",
            "claim_amount",
            "range",
            str(n),
        )
        for n in range(99, 310)
    ]
    results_df = dq_custom_rules(spark, source(**EXAMPLE_TABLES, custom_rules=rules))
    assert to_sorted_lines(results_df.groupBy("records_failed").count()) == [
        "0|2",
        "1|209",
    ]


@pytest.mark.parametrize(
    "job",
    [
        release_gate,
        validated_release_run,
        dq_results,
        claim_approval_control,
        stream_claim_cover_control,
    ],
)
def test_validation_jobs_raise_on_missing_column(spark, source, job):
    book = source(**EXAMPLE_TABLES)
    claims_path = f"{book}/claims.parquet/0.parquet"
    pq.write_table(
        pq.read_table(claims_path).rename_columns({"claim_amount": "amount"}),
        claims_path,
    )
    with pytest.raises(SchemaMismatch, match="claims.claim_amount is missing"):
        job(spark, book)


def test_new_run_gets_next_run_id_and_retry_reuses_it(spark, worked_book, target):
    dq_history(spark, worked_book, target, [date(2024, 2, 1)], first_run_id=7)
    for _ in ("first attempt", "retry"):
        latest_df = dq_latest_run(spark, worked_book, target)
    assert to_sorted_lines(latest_df.filter("rule_id = 'DQ10'")) == [
        "8|2026-07-01|DQ10|7|2|71.43"
    ]
    assert to_sorted_lines(spark.table(HISTORY_TABLE).groupBy("run_id").count()) == [
        "7|10",
        "8|10",
    ]


def test_scorecard_view_reflects_latest_run(spark, source, target):
    book = source(**EXAMPLE_TABLES, policies_prior=EXAMPLE_TABLES["policies"])
    snapshots_df = scorecard_view_publish(spark, book, target).filter(
        "rule_id IN ('DQ04', 'DQ07')"
    )
    columns = ["run_id", "rule_id", "records_failed", "pass_rate_pct", "result"]
    assert to_sorted_lines(snapshots_df.select(columns)) == [
        "1|DQ04|2|75.00|FAIL",
        "1|DQ07|8|0.00|FAIL",
        "2|DQ04|1|87.50|FAIL",
        "2|DQ07|1|87.50|FAIL",
    ]
    dq_results(spark, book, target, date(2027, 3, 1), run_id=3)
    assert to_sorted_lines(
        spark.table(SCORECARD_VIEW).filter("rule_id = 'DQ04'").select(columns)
    ) == ["3|DQ04|0|100.00|PASS"]


def test_validated_book_is_released_and_usable_as_report_source(spark, source, target):
    book = source(
        **EXAMPLE_TABLES
        | {"claims": [*EXAMPLE_TABLES["claims"], ("an id that is too wide",)]}
    )
    with stopping_at("released.claims"):
        validated_release_run(spark, book, target)
    expected_summary = "2|100000.00|1400.00|25.00|138.88"
    assert to_sorted_lines(validated_release_run(spark, book, target)) == [
        f"1|8|18|0|4|4|fix|{expected_summary}"
    ]
    assert to_sorted_lines(exec_summary(spark, f"{target}/released")) == [
        expected_summary
    ]
    assert "book|0|4|4|fix|True" in to_sorted_lines(
        release_gate(spark, f"{target}/validated")
    )


@pytest.mark.usefixtures("large_table_plans")
def test_large_book_scans_policies_twice_and_aggregates_premiums_before_shuffle(
    spark, worked_book
):
    with recorded_plans() as plans:
        dq_results(spark, worked_book)
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("start_date" in scan for scan in scans) == 2
    [premiums_plan] = [
        plan
        for plan in plans
        if "struct<policy_id:string,amount:decimal(14,2),status:string>" in plan
    ]
    assert "partial_count" in premiums_plan
    assert "Join" not in premiums_plan


@pytest.mark.usefixtures("large_table_plans")
def test_large_table_is_filtered_to_duplicate_ids_before_window(spark, worked_book):
    with recorded_plans() as plans:
        dq_row_flags(spark, worked_book)
    [window_plan] = [plan for plan in plans if "Window" in plan]
    assert "LeftSemi" in window_plan[window_plan.rindex("Window") :]


def test_track_failures_does_not_broadcast_large_highly_compressed_table(spark, source):
    policies = [("P1", "C7"), ("P2", "gone")]
    prior_book = read_book(
        spark, source(customers=[("C7",), ("gone",)], policies=policies)
    )
    valid_df = (
        prior_book["customers"]
        .limit(1)
        .withColumns({"date_of_birth": F.lit(date(1980, 1, 1)), "gender": F.lit("F")})
    )
    customers_df = valid_df.withColumn(
        "customer_id", F.expr("explode(transform(sequence(1, 400000), n -> 'C' || n))")
    )
    current_book = prior_book | {"customers": materialise(customers_df)}

    with recorded_plans() as plans:
        tracked_df = track_failures(
            prior_book, date(2026, 4, 1), current_book, date(2026, 7, 1)
        )
    states_df = tracked_df.filter("rule_id IN ('DQ02', 'DQ07')").select(
        "rule_id", "record_id", "state"
    )
    assert to_sorted_lines(states_df) == [
        "DQ02|C7|cleared",
        "DQ02|gone|removed",
        "DQ07|P2|new",
    ]
    assert not set(tracked_df.inputFiles()) & set(
        current_book["customers"].inputFiles()
    )
    [policies_plan] = [plan for plan in plans if "Window" in plan]
    assert "LeftSemi" in policies_plan, "the few policies pick their customers"
