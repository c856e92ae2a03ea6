"""Compare every batch job that has an exact result with its reference SQL query."""

import pytest

from bookwarden.crosscheck import render_sql
from bookwarden.plans.audit import (
    consistency,
    double_payments,
    load_comparison,
    loss_ratio_bridge,
    mismatch_alerts,
    missing_months,
    repairs,
)
from bookwarden.plans.controls import assessment, capture, reconciliation, validation
from bookwarden.plans.loading import (
    book_tables,
    customer_corrections,
    cycle,
    deduplication,
    payment_files,
    payment_merge,
    period_close,
    policy_versions,
)
from bookwarden.plans.metrics import reports, views
from bookwarden.plans.portfolio import (
    development,
    ledger,
    loss_ratios,
    payment_standing,
    retention,
    risk,
)
from bookwarden.plans.process import backlog, claim_flow, rework
from bookwarden.plans.profiling import columns
from bookwarden.plans.quality import (
    attribution,
    collation,
    custom_rules,
    dictionary_rules,
    history,
    priorities,
    release,
    row_flags,
    scorecard,
    timeliness,
    tracking,
)
from tests.support import (
    assert_matches_duckdb,
    to_multiset,
    connect_duckdb,
    get_physical_plan,
)

REFERENCE_QUERIES = {
    book_tables.book_load: "plans/loading/load_counts",
    book_tables.table_row_counts: "plans/loading/row_counts",
    cycle.reporting_cycle_run: "plans/loading/cycle_summary",
    period_close.book_roll_forward: "plans/loading/opening_and_closing",
    payment_files.payment_file_ingest: "plans/loading/parsed_payment_lines",
    payment_merge.premiums_merge: "plans/loading/merged_premiums",
    payment_merge.earned_premium_refresh: "plans/loading/earned_premium_changes",
    customer_corrections.customer_corrections_merge: "plans/loading/corrected_customers",
    deduplication.policy_deduplication: "plans/loading/deduplicated_policies",
    policy_versions.policy_version_history: "plans/loading/policy_versions",
    policy_versions.premium_reconciliation_as_of: "plans/loading/reconciliation_as_of",
    scorecard.dq_results: "plans/quality/stored_results",
    scorecard.dq_scorecard: "plans/quality/scorecard",
    history.dq_history: "plans/quality/pass_rate_trend",
    history.dq_latest_run: "plans/quality/latest_run",
    row_flags.dq_row_flags: "plans/quality/row_flags",
    release.release_gate: "plans/quality/release_decision",
    release.validated_release_run: "plans/quality/release_summary",
    scorecard.scorecard_view_publish: "plans/quality/scorecard_readings",
    tracking.dq_failure_tracking: "plans/quality/tracked_failures",
    attribution.dq_by_control_point: "plans/quality/failures_by_control_point",
    attribution.dq_failure_origins: "plans/quality/failures_by_channel",
    dictionary_rules.dq_dictionary_rules: "plans/quality/dictionary_rule_counts",
    custom_rules.dq_custom_rules: "plans/quality/custom_rule_counts",
    collation.collation_impact: "plans/quality/collation_impact",
    priorities.dq_value_at_fault: "plans/quality/value_at_fault",
    priorities.remediation_impact: "plans/quality/remediation_effect",
    timeliness.feed_timeliness: "plans/quality/delivery_delays",
    reports.annualised_premium: "plans/metrics/annualised_premium",
    reports.earned_premium: "plans/metrics/earned_premium",
    reports.incurred_claims: "plans/metrics/incurred_claims",
    reports.loss_ratio: "plans/metrics/loss_ratio",
    reports.lapse_rate: "plans/metrics/lapse_rate",
    reports.persistency: "plans/metrics/persistency",
    reports.claims_summary: "plans/metrics/claims_summary",
    reports.exec_summary: "plans/metrics/exec_summary",
    views.metric_views_publish: "plans/metrics/view_figures",
    views.validated_metrics: "plans/metrics/validated_metrics",
    capture.capture_gate: "plans/controls/capture_gate",
    assessment.claim_approval_control: "plans/controls/claim_approval_control",
    assessment.claim_routing: "plans/controls/claim_routing",
    reconciliation.premium_reconciliation: "plans/controls/premium_reconciliation",
    validation.validated_book_publish: "plans/controls/dispositions",
    repairs.orphan_keys: "plans/audit/orphan_keys",
    repairs.province_repair: "plans/audit/province_repair",
    consistency.cross_table_consistency: "plans/audit/contradictions",
    double_payments.double_payments: "plans/audit/double_payments",
    missing_months.missing_premium_months: "plans/audit/unbilled_months",
    loss_ratio_bridge.loss_ratio_bridge: "plans/audit/loss_ratio_bridge",
    mismatch_alerts.mismatch_spike_alerts: "plans/audit/mismatch_spikes",
    load_comparison.book_reconciliation: "plans/audit/change_effects",
    ledger.policy_ledger: "plans/portfolio/policy_ledger",
    loss_ratios.loss_ratio_cube: "plans/portfolio/loss_ratio_cube",
    loss_ratios.loss_ratio_rolling: "plans/portfolio/trailing_loss_ratio",
    retention.persistency_triangle: "plans/portfolio/persistency_triangle",
    retention.arrears_spells: "plans/portfolio/arrears_spells",
    payment_standing.claim_payment_standing: "plans/portfolio/payment_standing",
    risk.claims_frequency_severity: "plans/portfolio/frequency_and_severity",
    risk.top_exposure_customers: "plans/portfolio/largest_exposures",
    claim_flow.claim_process_conformance: "plans/process/path_conformance",
    claim_flow.claim_step_durations: "plans/process/move_durations",
    backlog.claim_backlog_daily: "plans/process/daily_backlog",
    rework.correction_chains: "plans/process/correction_chains",
    rework.linked_customer_groups: "plans/process/linked_customer_groups",
    columns.column_profile: "plans/profiling/column_profile",
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_QUERIES, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_reference_on_sample_book(spark, sample_book, job):
    assert_matches_duckdb(
        job(spark, sample_book), sample_book, render_sql(REFERENCE_QUERIES[job])
    )


@parametrize_jobs
@pytest.mark.usefixtures("large_table_plans", "far_time_zone")
def test_job_matches_reference_on_edge_cases_with_large_table_plans(
    spark, odd_book, job
):
    result_df = job(spark, odd_book)
    assert_matches_duckdb(result_df, odd_book, render_sql(REFERENCE_QUERIES[job]))
    plan = get_physical_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize("book", ["sample_book", "odd_book"])
def test_development_triangle_matches_reference_within_tolerance(spark, request, book):
    source = request.getfixturevalue(book)
    actual = development.claims_development_triangle(spark, source).toArrow()
    expected = (
        connect_duckdb(source)
        .sql(render_sql("plans/portfolio/development_triangle"))
        .to_arrow_table()
    )
    assert actual.column_names == expected.column_names and actual.num_rows > 0
    for actual_row, expected_row in zip(
        sorted(to_multiset(actual).elements()),
        sorted(to_multiset(expected).elements()),
        strict=True,
    ):
        assert actual_row[:-2] == expected_row[:-2]
        assert actual_row[-2:] == pytest.approx(expected_row[-2:], rel=1e-9, abs=1e-6)
