from bookwarden.plans.controls.assessment import claim_approval_control, claim_routing
from bookwarden.plans.controls.capture import GATE_TABLES, capture_gate
from bookwarden.plans.controls.reconciliation import premium_reconciliation
from bookwarden.plans.controls.validation import validated_book_publish
from bookwarden.sources.book import read_book, read_table
from bookwarden.sources.dictionary import POLICIES
from tests.support import to_multiset, to_sorted_lines, stopping_at


def test_capture_gate_splits_policies_without_loss_or_duplication_after_retry(
    spark, odd_book, target
):
    with stopping_at(GATE_TABLES["returned"]):
        capture_gate(spark, odd_book, target)
    capture_gate(spark, odd_book, target)
    accepted_df, returned_df = (
        spark.table(name).select(POLICIES.names) for name in GATE_TABLES.values()
    )
    assert to_multiset(accepted_df) + to_multiset(returned_df) == to_multiset(
        read_table(spark, odd_book, "policies")
    )
    assert set(to_multiset(accepted_df.select("policy_id")).values()) == {1}


def test_stricter_gate_also_blocks_on_customer_rule_failures(spark, worked_book):
    assert to_sorted_lines(
        capture_gate(spark, worked_book, block_on=["Critical", "High"]).drop(
            "customer_id"
        )
    ) == [
        "P1|DQ06|returned",
        "P1||accepted",
        "P2|DQ01,DQ02|returned",
        "P3|DQ05,DQ08|returned",
        "P4|DQ03,DQ04,DQ05|returned",
        "P5|DQ07|returned",
        "P6||accepted",
        "P7|DQ03,DQ05|returned",
    ]


def test_blocks_claims_exceeding_cover_by_one_cent_or_more(spark, worked_book):
    approvals_df = claim_approval_control(spark, worked_book).select(
        "claim_id", "approval_blocked", "excess_amount"
    )
    assert to_sorted_lines(approvals_df) == [
        "L1|False|",
        "L2|True|0.01",
        "L3|True|500.00",
        "L4|False|",
        "L5|False|",
    ]


def test_premium_reconciliation_has_one_cent_tolerance(spark, worked_book):
    assert to_sorted_lines(
        premium_reconciliation(spark, worked_book).select(
            "payment_id", "difference", "outcome"
        )
    ) == [
        "Y1|0.00|matched",
        "Y2|250.00|mismatched",
        "Y3|0.01|matched",
        "Y4|0.02|mismatched",
        "Y6|0.00|matched",
        "Y7||unverifiable",
    ]


def test_routes_claims_by_first_failed_control(spark, source):
    def make_policy(policy_id, customer_id="C1", status="Claimed"):
        return (policy_id, customer_id, None, None, status, None, "100", "10")

    claims = [
        ("gone", "500", "Repudiated"),
        ("orphaned", "500", "Approved"),
        ("idle", "500", "Approved"),
        ("short", "500", "Repudiated"),
        ("short", "100", "Repudiated"),
        ("short", "100", None),
        ("short", "100", "Approved"),
        ("sound", None, "Approved"),
    ]
    book = source(
        customers=[("C1",)],
        policies=[
            *map(make_policy, ("short", "sound")),
            make_policy("orphaned", "CX", "Lapsed"),
            make_policy("idle", "C1", "Lapsed"),
        ],
        premiums=[
            ("Y1", "short", None, "9.98", "Paid"),
            ("Y2", "sound", None, "0", "Missed"),
        ],
        claims=[
            (f"L{claim_number}", policy_id, None, None, *details)
            for claim_number, (policy_id, *details) in enumerate(claims, 1)
        ],
    )
    assert to_sorted_lines(
        claim_routing(spark, book).select("claim_id", "route", "reason")
    ) == [
        "L1|returned|no_policy",
        "L2|returned|invalid_policy",
        "L3|returned|inactive_policy",
        "L4|rejected|over_cover",
        "L5|rejected|repudiated",
        "L6|pending|undecided",
        "L7|held|premium_mismatch",
        "L8|payable|",
    ]


def test_every_row_is_validated_or_quarantined_after_retry(spark, odd_book, target):
    with stopping_at("validated.policies"):
        validated_book_publish(spark, odd_book, target)
    validated_book_publish(spark, odd_book, target)
    for table, source_df in read_book(spark, odd_book).items():
        quarantined_df = spark.table(f"quarantine.unvalidated_{table}").drop(
            "disposition"
        )
        assert to_multiset(spark.table(f"validated.{table}")) + to_multiset(
            quarantined_df
        ) == to_multiset(source_df)
