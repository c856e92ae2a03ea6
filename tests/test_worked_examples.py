"""Test each job against hand-calculated results for small synthetic datasets that cover its edge cases."""

from datetime import date

import pytest

from bookwarden.plans.audit import (
    consistency,
    double_payments,
    mismatch_alerts,
    missing_months,
    repairs,
)
from bookwarden.plans.audit.load_comparison import book_reconciliation
from bookwarden.plans.audit.loss_ratio_bridge import loss_ratio_bridge
from bookwarden.plans.loading import book_tables, customer_corrections, policy_versions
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
    dictionary_rules,
    priorities,
    timeliness,
    tracking,
)
from tests.support import to_sorted_lines
from tests.worked_book import EXAMPLE_TABLES


def policy(policy_id, **values):
    defaults = {
        "customer_id": "C1",
        "product": "A",
        "status": "In-Force",
        "payment_frequency": "Monthly",
    }
    return (
        defaults
        | {"policy_id": policy_id, "sum_assured": "1000", "monthly_premium": "10"}
        | values
    )


def make_payment(
    payment_date, amount="10", status="Paid", policy_id="P1", payment_id=None
):
    return (payment_id, policy_id, payment_date, amount, status)


def claim(claim_id, claim_date, amount, decision="Approved", policy_id="P1"):
    return (claim_id, policy_id, claim_date, "Death", amount, decision)


def log(*events):
    return [
        (step_id, claim_id, step, None, ts, ts)
        for step_id, (claim_id, step, ts) in enumerate(events)
    ]


def test_row_counts(spark, worked_book):
    counts_df = book_tables.table_row_counts(spark, worked_book)
    assert to_sorted_lines(counts_df) == [
        "claims|5",
        "customers|6",
        "policies|8",
        "premiums|7",
    ]


def test_merge_applies_latest_valid_correction_and_breaks_ties_by_highest_id(
    spark, source
):
    corrections = [
        (2, "C1", "gender", "F", "2026-01-02"),
        (1, "C1", "gender", "X", "2026-01-02"),
        (3, "C1", "gender", "Y", "2026-01-01"),
        (4, "C1", "date_of_birth", "1981-02-29", "2026-01-09"),
        (5, "C1", "province", None, "2026-01-01"),
    ]
    book = source(
        customers=EXAMPLE_TABLES["customers"][:1] * 2, customer_corrections=corrections
    )
    assert (
        to_sorted_lines(customer_corrections.customer_corrections_merge(spark, book))
        == ["C1|1980-05-10|F|Non-Smoker||2"] * 2
    )


def test_as_of_reconciliation_applies_amendment_from_capture_date(spark, source):
    timestamps = {"captured_at": "2026-03-10T23:59:00", "received_at": "2026-03-11"}
    book = source(
        customers=[("C1",)],
        policies=[policy("P1")],
        policy_submissions=[
            policy(
                "P1",
                monthly_premium="12",
                submission_id=1,
                request_type="Amend",
                **timestamps,
            )
        ],
        premiums=[
            make_payment("2026-03-09", "12"),
            make_payment("2026-03-10", "12"),
            make_payment(None),
        ],
    )
    assert to_sorted_lines(
        policy_versions.premium_reconciliation_as_of(spark, book)
    ) == [
        "2026-03-01|mismatched|matched|1|0.00",
        "2026-03-01|mismatched|mismatched|1|2.00",
        "|matched|unverifiable|1|",
    ]


def test_subtotal_counts_row_failing_multiple_rules_once(spark, worked_book):
    totals_df = attribution.dq_by_control_point(spark, worked_book).filter(
        "dimension = 'ALL' AND severity = 'ALL'"
    )
    expected = [
        "ALL|10|15|13",
        "assessment|1|2|2",
        "capture|8|11|9",
        "reconciliation|1|2|2",
    ]
    assert to_sorted_lines(totals_df.drop("dimension", "severity")) == expected


def test_failure_origins_use_policy_channel_or_null_for_orphans(spark, worked_book):
    origins_df = (
        attribution.dq_failure_origins(spark, worked_book)
        .filter("rule_id = 'DQ10'")
        .drop("rule_id")
    )
    expected = [
        "Broker|3|1|33.33|50.00",
        "Direct|1|0|0.00|0.00",
        "Online|2|1|50.00|50.00",
        "|1|0|0.00|0.00",
    ]
    assert to_sorted_lines(origins_df) == expected


def test_dictionary_rules_fail_null_keys_but_pass_null_codes(spark, source):
    book = source(
        policies=[("P1",)] * 2,
        premiums=[
            make_payment(None, status="paid"),
            make_payment(None, None, None, None),
        ],
    )
    assert to_sorted_lines(
        dictionary_rules.dq_dictionary_rules(spark, book).filter("result = 'FAIL'")
    ) == [
        "premiums|payment_id|unique|2|1|FAIL",
        "premiums|policy_id|reference|2|1|FAIL",
        "premiums|status|listed|2|1|FAIL",
    ]


def test_collation_ignores_only_case_and_trailing_spaces(spark, source):
    customers = [
        {"customer_id": "c1 ", "province": province}
        for province in ("GAUTENG ", " Gauteng")
    ]
    impact_df = collation.collation_impact(
        spark, source(customers=customers, policies=[policy("P1"), policy("p1")])
    )
    assert to_sorted_lines(impact_df.filter("failed_change != 0")) == [
        "DQ06|2|0|1|1",
        "DQ07|2|2|0|-2",
        "DQ08|2|2|1|-1",
    ]


def test_missing_sum_assured_is_weighted_by_premium(spark, worked_book):
    assert to_sorted_lines(
        priorities.dq_value_at_fault(spark, worked_book).filter(
            "rule_id IN ('DQ01', 'DQ07')"
        )
    ) == [
        "DQ01|High|policies.monthly_premium|1|850.00|200.00|23.53",
        "DQ07|Critical|policies.sum_assured|1|753000.00|500000.00|66.40",
    ]


def test_remediation_fixes_missing_gender_duplicate_and_misspelling(spark, source):
    book = source(
        **EXAMPLE_TABLES, customer_corrections=[(1, "C2", "gender", "F", "2026-01-01")]
    )
    changed_df = priorities.remediation_impact(spark, book).filter("failed_change != 0")
    assert to_sorted_lines(changed_df) == [
        "DQ02|Medium|1|0|-1",
        "DQ06|Critical|1|0|-1",
        "DQ08|Medium|1|0|-1",
    ]


def test_timeliness_counts_duplicate_late_record_once(spark, source):
    late_row = (1, "L1", "Submit", None, "2026-01-01", "2026-01-03")
    book = source(
        claim_steps=[
            late_row,
            late_row,
            (2, "L1", "Capture", None, "2026-01-05", "2026-01-05T00:01:00"),
        ]
    )
    assert to_sorted_lines(timeliness.feed_timeliness(spark, book)) == [
        "claim_steps|2026-01-01|2|1|0|1|50.00|60|172800"
    ]


def test_validated_metrics_exclude_duplicate_and_orphaned_policies(spark, worked_book):
    metrics_df = views.validated_metrics(spark, worked_book).filter(
        "measure = 'total_policies'"
    )
    assert to_sorted_lines(
        metrics_df.selectExpr(
            "group_1", "int(raw_value)", "int(validated_value)", "int(value_change)"
        )
    ) == [
        "Credit Life|1||",
        "Funeral Cover|2|1|-1",
        "Life Cover|5|3|-2",
    ]


def test_orphan_key_matches_lowest_id_ignoring_case_and_spaces(spark, source):
    orphans = [make_payment(None, policy_id=" p1")] * 2 + [
        make_payment(None, None, policy_id=None)
    ]
    book = source(
        customers=[("C1",)], policies=[policy("p1"), policy("P1")], premiums=orphans
    )
    assert to_sorted_lines(repairs.orphan_keys(spark, book)) == [
        "premiums| p1|2|20.00|P1",
        "premiums||1||",
    ]


def test_consistency_checks_fail_one_day_or_cent_past_limit(spark, source):
    claim_at_limit = claim("L3", None, "1000", policy_id="P3")
    book = source(
        customers=[("C1", "2025-01-01")],
        policies=[
            policy("P1", status="Cancelled", start_date="2025-01-01"),
            policy("P2", status="Claimed", start_date="2024-12-31"),
            policy("P3"),
        ],
        premiums=[
            make_payment("2024-12-31", status="Missed"),
            make_payment("2025-01-01"),
        ],
        claims=[
            claim("L1", "2025-01-01", "1000"),
            claim("L2", None, "0.01"),
            claim_at_limit,
        ],
    )
    assert to_sorted_lines(consistency.cross_table_consistency(spark, book)) == [
        "P1|claims_over_cover|2",
        "P1|paid_on_cancelled|1",
        "P1|payment_before_start|1",
        "P2|claimed_without_claim|1",
        "P2|start_before_birth|1",
    ]


def test_duplicate_detection_max_gap_is_5_days_for_payments_and_30_for_claims(
    spark, source
):
    dates_by_id = {
        "Y1": "2026-01-01",
        "Y2": "2026-01-06",
        "Y3": "2026-01-11",
        "Y4": "2026-01-17",
    }
    premiums = [
        make_payment(day, payment_id=payment_id)
        for payment_id, day in dates_by_id.items()
    ] * 2
    claims = [
        claim("L1", "2026-01-01", "7"),
        claim("L2", "2026-01-31", "7"),
        claim("L3", "2026-03-03", "7"),
    ]
    assert to_sorted_lines(
        double_payments.double_payments(spark, source(premiums=premiums, claims=claims))
    ) == [
        "claims|P1|7.00|2026-01-01|2026-01-31|2|7.00",
        "premiums|P1|10.00|2026-01-01|2026-01-11|3|20.00",
    ]


def test_missing_months_treat_missed_premiums_as_present_and_ignore_null_dates(
    spark, source
):
    premiums = [
        make_payment("2026-03-31", status="Missed"),
        make_payment(None),
        make_payment("2026-05-01"),
    ]
    book = source(policies=[policy("P1", start_date="2026-01-31")], premiums=premiums)
    assert to_sorted_lines(missing_months.missing_premium_months(spark, book)) == [
        "P1|2026-01-01|2026-02-01|2|20.00",
        "P1|2026-04-01|2026-04-01|1|10.00",
        "P1|2026-06-01|2026-06-01|1|10.00",
    ]


def test_loss_ratio_bridge_excludes_claims_for_products_without_earned_premium(
    spark, worked_book
):
    assert to_sorted_lines(loss_ratio_bridge(spark, worked_book)) == [
        "claims_paid|3600.00|100.00|0.00|2500.00|1000.00",
        "earned_premium|795.03|75.00|450.00|0.00|1170.03",
    ]


def test_loss_ratio_bridge_reconciles_to_report_totals(spark, odd_book):
    totals = (
        reports.loss_ratio(spark, odd_book)
        .groupBy()
        .sum("claims_paid", "earned_premium")
        .first()
    )
    assert [
        row.product_total
        for row in loss_ratio_bridge(spark, odd_book).orderBy("measure").collect()
    ] == [*totals]


@pytest.mark.parametrize(
    ("wrong", "right", "alert"), [(6, 14, False), (6, 13, True), (4, 0, False)]
)
def test_alert_requires_five_mismatches_and_over_three_times_baseline_rate(
    spark, source, wrong, right, alert
):
    baseline = [
        make_payment("2025-12-01", "11"),
        *[make_payment("2025-12-01")] * 9,
        make_payment("2025-11-30", "11"),
    ]
    june = [make_payment("2026-06-01", "10.02")] * wrong + [
        make_payment("2026-06-01", "10.01")
    ] * right
    alerts_df = mismatch_alerts.mismatch_spike_alerts(
        spark, source(policies=[policy("P1")], premiums=baseline + june)
    )
    assert (
        to_sorted_lines(alerts_df)[-1]
        == f"|2026-06-01|{wrong + right}|{wrong}|10|1|{alert}"
    )


def test_ledger_has_one_row_per_policy(spark, worked_book):
    assert to_sorted_lines(
        ledger.policy_ledger(spark, worked_book).filter(
            "policy_id IN ('P1', 'P3', 'P5', 'P6')"
        )
    ) == [
        "P1|C1|Life Cover|In-Force|Gauteng|2|0|450.00|2024-02-01|0|0.00",
        "P3|C3|Funeral Cover|Lapsed|Gautng|1|1|20.02|2024-01-01|0|0.00",
        "P5|CX|Life Cover|In-Force||0|0|0.00||0|0.00",
        "P6|C5|Life Cover|Claimed|Limpopo|1|0|50.00|2024-01-01|2|1000.00",
    ]


def test_cube_distinguishes_null_values_from_subtotals(spark, worked_book):
    assert to_sorted_lines(
        loss_ratios.loss_ratio_cube(spark, worked_book).filter("rolled_up >= 14")
    ) == [
        "14||||Non-Smoker|4|470.02|2500.00|531.89",
        "14||||Smoker|2|250.01|1000.00|399.98",
        "14|||||1|0.00|0.00|",
        "15|||||7|720.03|3500.00|486.09",
    ]


def test_rolling_loss_ratio_uses_12_month_window(spark, source):
    book = source(
        policies=[policy("P1")],
        premiums=[make_payment("2023-12-31")],
        claims=[claim("L1", "2024-11-01", "5")],
    )
    rolling_df = loss_ratios.loss_ratio_rolling(spark, book).filter(
        "report_month IN ('2024-11-01', '2024-12-01')"
    )
    assert to_sorted_lines(rolling_df) == [
        "A|2024-11-01|0.00|5.00|10.00|5.00|50.00",
        "A|2024-12-01|0.00|0.00|0.00|5.00|",
    ]


def test_persistency_counts_policy_until_last_payment_in_period(spark, source):
    policies = [
        policy(policy_id, start_date="2026-04-30") for policy_id in ("P1", "P2", "P3")
    ]
    premiums = [
        make_payment("2026-05-31"),
        make_payment("2026-07-01"),
        make_payment("2026-04-01", policy_id="P2"),
    ]
    triangle_df = retention.persistency_triangle(
        spark, source(policies=policies, premiums=premiums)
    )
    assert to_sorted_lines(triangle_df) == [
        "2026-04-01|0|3|2|66.67",
        "2026-04-01|1|3|1|33.33",
        "2026-04-01|2|3|0|0.00",
    ]


def test_arrears_spell_ends_at_paid_month_or_gap(spark, source):
    missed_payments = [
        make_payment(f"2026-0{month}-01", status="Missed") for month in (1, 2, 3, 4, 6)
    ]
    book = source(
        policies=[policy("P1")], premiums=[*missed_payments, make_payment("2026-03-20")]
    )
    assert to_sorted_lines(retention.arrears_spells(spark, book)) == [
        "P1|2026-01-01|2026-02-01|2|20.00|True",
        "P1|2026-04-01|2026-04-01|1|10.00|False",
        "P1|2026-06-01|2026-06-01|1|10.00|False",
    ]


def test_payment_standing_lookback_includes_day_90_but_not_day_91(spark, source):
    amounts_by_date = {
        "2025-12-31": "1",
        "2026-01-01": "2",
        "2026-04-01": "4",
        "2026-04-02": "8",
    }
    book = source(
        premiums=[
            *(make_payment(*entry) for entry in amounts_by_date.items()),
            make_payment("2026-02-01", status="Missed"),
        ],
        claims=[claim("L1", "2026-04-01", "5"), claim("L2", None, "5")],
    )
    standing_df = payment_standing.claim_payment_standing(spark, book)
    assert to_sorted_lines(standing_df) == [
        "L1|P1|2026-04-01|2|1|6.00|2026-04-01",
        "L2|P1||0|0|0.00|",
    ]


def test_severity_quantiles_are_not_interpolated(spark, source):
    book = source(
        customers=[("C1", "1986-12-31", "F", "Smoker")],
        policies=[
            policy("P1"),
            policy("P2"),
            policy("P3"),
            policy("P4", customer_id="CX"),
        ],
        claims=[claim("L", None, amount) for amount in ("1", "2", "3", "10.02", None)],
    )
    severity_df = risk.claims_frequency_severity(spark, book)
    assert to_sorted_lines(severity_df) == [
        "A|Smoker|40|3|4|1333.33|4.01|2.00|10.02",
        "A|||1|0|0.00|||",
    ]


def test_top_exposures_break_ties_by_lowest_id_and_compute_shares_over_all_customers(
    spark, source
):
    customer_ids = [f"C{i:02d}" for i in range(11)]
    book = source(
        customers=[(key,) for key in customer_ids],
        policies=[policy(key, customer_id=key) for key in customer_ids],
    )
    expected = [
        f"|{rank}|{key}|1|1000.00|9.0909"
        for rank, key in enumerate(customer_ids[:10], 1)
    ]
    assert to_sorted_lines(risk.top_exposure_customers(spark, book)) == sorted(expected)


@pytest.fixture
def handled_claims(source):
    steps = log(
        ("L1", "Submit", "2023-12-31T23:59:59.5"),
        ("L1", "Capture", "2024-01-01T00:00:01"),
        ("L1", "Return", "2024-01-01T00:00:01"),
        ("L2", "Submit", "2024-01-01T23:59:50"),
        ("L2", "Capture", "2024-01-02"),
        ("L2", "Close", "2024-01-02"),
        ("L3", None, "2024-01-03"),
    )
    return source(
        claim_steps=steps + steps[:2],
        claims=[claim("L1", None, "100"), claim("L2", None, "20")],
    )


def test_conformance_reports_first_deviating_step(spark, handled_claims):
    assert to_sorted_lines(
        claim_flow.claim_process_conformance(spark, handled_claims)
    ) == [
        "L1|Submit>Capture>Return||returned",
        "L2|Submit>Capture>Close|3|deviates",
        "L3|?|1|deviates",
    ]


def test_step_durations_round_down_to_whole_seconds(spark, handled_claims):
    durations_df = claim_flow.claim_step_durations(spark, handled_claims)
    assert to_sorted_lines(durations_df) == [
        "Capture|Close|1|1|0|0|0",
        "Capture|Return|1|1|0|0|0",
        "Submit|Capture|2|2|11|1|10",
    ]


def test_backlog_includes_claims_opened_before_period(spark, handled_claims):
    daily_rows = to_sorted_lines(backlog.claim_backlog_daily(spark, handled_claims))
    assert daily_rows[:3] == [
        "2024-01-01|1|0|2|120.00",
        "2024-01-02|0|1|1|100.00",
        "2024-01-03|1|0|2|100.00",
    ]
    assert (len(daily_rows), daily_rows[-1]) == (912, "2026-06-30|0|0|2|100.00")


def test_correction_chains_only_link_to_strictly_earlier_submissions(spark, source):
    links = [
        (1, 3, "00:00:00"),
        (2, 1, "00:00:10"),
        (3, 2, "00:01:00.9"),
        (4, 3, "00:01:00.9"),
        (5, 99, "00:02:00"),
    ]
    book = source(
        policy_submissions=[
            (child_id, parent_id, "New", f"2026-01-01T{time}", "2026-01-02")
            for child_id, parent_id, time in links
        ]
    )
    expected = ["1|1|0|0|3", "2|1|1|10|3", "3|1|2|60|3", "4|4|0|0|1", "5|5|0|0|1"]
    assert to_sorted_lines(rework.correction_chains(spark, book)) == expected


def test_linked_groups_ignore_unknown_customers(spark, source):
    policies = [
        ("P1", "C1"),
        ("P1", "C2"),
        ("P2", "C2"),
        ("P3", "C4"),
        ("P3", "CX"),
        ("P1", "CX"),
    ]
    amendments = [(1, None, "Amend", "2026-01-01", "2026-01-01", "P2", "C3")]
    book = source(
        customers=[(f"C{i}",) for i in range(1, 5)],
        policies=policies,
        policy_submissions=amendments,
    )
    assert to_sorted_lines(rework.linked_customer_groups(spark, book)) == [
        "C1|C1|3|2",
        "C2|C1|3|2",
        "C3|C1|3|2",
    ]


def test_profile_orders_amounts_numerically_and_breaks_mode_ties_by_lowest_value(
    spark, source
):
    book = source(
        premiums=[
            make_payment(None, amount)
            for amount in ("10", "10", "9", "9", "-0.5", None)
        ]
    )
    assert to_sorted_lines(
        columns.column_profile(spark, book).filter(
            "column_name IN ('amount', 'payment_date')"
        )
    ) == [
        "premiums|amount|6|1|3|-0.50|10.00|9.00|2",
        "premiums|payment_date|6|6|0||||0",
    ]


def test_reconciliation_splits_changes_into_removed_altered_and_added_rows(
    spark, source, target
):
    unchanged_claim = claim("L1", None, "1")
    null_id_claim = claim(None, None, "2")
    prior = source(
        claims=[
            unchanged_claim,
            unchanged_claim,
            null_id_claim,
            claim("L2", None, "10"),
        ]
    )
    current = source(
        claims=[
            unchanged_claim,
            claim(None, None, "400"),
            claim("L2", None, "30"),
            claim("L2", None, "30"),
        ]
    )
    for _ in range(2):
        reconciliation_df = book_reconciliation(spark, current, target, prior)
    claim_metrics_df = reconciliation_df.filter(
        "view_name = 'claims' OR measure = 'total_claim_amount'"
    )
    assert to_sorted_lines(
        claim_metrics_df.selectExpr(
            "measure", *[f"int({name})" for name in reconciliation_df.columns[4:]]
        )
    ) == [
        "row_count|4|-2|1|1|4",
        "total_claim_amount|14|-3|50|400|461",
    ]
    assert to_sorted_lines(
        spark.table("changes.claims").selectExpr(
            "claim_id", "int(claim_amount)", "load", "change"
        )
    ) == [
        "L1|1|prior|removed",
        "L2|10|prior|altered",
        "L2|30|current|altered",
        "L2|30|current|altered",
        "|2|prior|removed",
        "|400|current|added",
    ]


def test_tracking_classifies_failures_as_open_new_cleared_or_removed(spark, source):
    invalid_policies = [
        policy(policy_id, sum_assured=None) for policy_id in (None, "P1", "P2", "P3")
    ]
    may_start_policy = policy("P4", start_date="2026-05-01")
    book = source(
        policies_prior=[*invalid_policies[:3], may_start_policy],
        policies=[
            invalid_policies[0],
            invalid_policies[0],
            policy("P1"),
            invalid_policies[3],
            may_start_policy,
        ],
    )
    assert to_sorted_lines(
        tracking.dq_failure_tracking(spark, book).filter("rule_id != 'DQ07'")
    ) == [
        "DQ01|P1|High|1|0|cleared|False",
        "DQ01|P2|High|1|0|removed|False",
        "DQ01|P3|High|0|1|new|False",
        "DQ01||High|1|2|open|True",
        "DQ04|P4|High|1|0|cleared|False",
        "DQ06||Critical|0|1|new|False",
    ]


@pytest.mark.usefixtures("far_time_zone")
def test_claims_triangle_projects_recent_months_using_historical_development_factors(
    spark, source
):
    claims = [
        claim("L1", "2026-04-30", "100"),
        claim("L2", "2026-04-01", "100"),
        claim("L3", "2026-04-01", "50"),
        claim("L4", "2026-05-10", "100"),
        claim("L5", "2026-06-01", "70"),
        claim("L6", "2026-03-01", "9", decision="Pending"),
    ]
    payouts = [
        (1, "03-15"),
        (2, "05-31T23:59"),
        (2, "06-02"),
        (3, "06-30"),
        (4, "05-11"),
        (5, "07-01"),
    ]
    book = source(
        claims=claims,
        claim_steps=log(
            *[(f"L{n}", "Payout", f"2026-{paid_at}") for n, paid_at in payouts]
        ),
    )
    assert to_sorted_lines(
        development.claims_development_triangle(spark, book, date(2026, 7, 1))
    ) == [
        "2026-04-01|0|1|100.00|100.00|1.0|87.5",
        "2026-04-01|1|1|100.00|200.00|1.5|50.0",
        "2026-04-01|2|1|50.00|250.00|1.25|0.0",
        "2026-05-01|0|1|100.00|100.00|1.0|87.5",
        "2026-05-01|1|0|0.00|100.00|1.5|25.0",
        "2026-06-01|0|0|0.00|0.00|1.0|0.0",
    ]
