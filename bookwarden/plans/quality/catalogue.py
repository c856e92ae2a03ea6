"""The ten standard data quality rules, shared by scorecards, row flags, quality gates and streaming jobs.

A Critical failure blocks a release, a High one must be fixed within the reporting cycle, and a Medium one is
monitored. To add a rule, add an entry to :func:`get_standard_rules`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.operators import checks
from bookwarden.operators.rules import Rule
from bookwarden.plans.terms import is_mismatch
from bookwarden.sources.dictionary import OLDEST_AGE, PROVINCES, YOUNGEST_AGE

SEVERITIES = ("Critical", "High", "Medium")

# Control points: the business process steps at which a defect can be caught.
_CAPTURE_TAGS = {"control_point": "capture"}
_ASSESSMENT_TAGS = {"control_point": "assessment"}
_RECONCILIATION_TAGS = {"control_point": "reconciliation"}


def get_standard_rules(
    as_of: date | Column | None = None, spelled: Callable[[str], str] = str
) -> list[Rule]:
    """Return the standard rules for ``as_of``. ``spelled`` normalises their string literals to match the data."""
    as_of = clock.today() if as_of is None else as_of

    def exceeds_sum_assured(policy: Column) -> Column:
        return F.col("claim_amount") > policy["sum_assured"]

    def is_paid_amount_mismatch(policy: Column) -> Column:
        return (F.col("status") == spelled("Paid")) & is_mismatch(
            F.col("amount") - policy["monthly_premium"]
        )

    return [
        Rule(
            "DQ01",
            "Sum assured is populated",
            dimension="Completeness",
            severity="High",
            table="policies",
            check=checks.filled("sum_assured"),
            tags=_CAPTURE_TAGS,
        ),
        Rule(
            "DQ02",
            "Customer gender is populated",
            dimension="Completeness",
            severity="Medium",
            table="customers",
            check=checks.filled("gender"),
            tags=_CAPTURE_TAGS,
        ),
        Rule(
            "DQ03",
            "Monthly premium is positive",
            dimension="Validity",
            severity="Critical",
            table="policies",
            check=checks.positive("monthly_premium"),
            tags=_CAPTURE_TAGS,
        ),
        Rule(
            "DQ04",
            "Policy start date is not in the future",
            dimension="Validity",
            severity="High",
            table="policies",
            check=checks.not_after("start_date", as_of),
            tags=_CAPTURE_TAGS,
        ),
        Rule(
            "DQ05",
            f"Customer age is within {YOUNGEST_AGE}-{OLDEST_AGE}",
            dimension="Validity",
            severity="High",
            table="customers",
            check=checks.age_between("date_of_birth", YOUNGEST_AGE, OLDEST_AGE, as_of),
            tags=_CAPTURE_TAGS,
        ),
        Rule(
            "DQ06",
            "Policy ID is unique",
            dimension="Uniqueness",
            severity="Critical",
            table="policies",
            check=checks.unique("policy_id"),
            tags=_CAPTURE_TAGS,
        ),
        Rule(
            "DQ07",
            "Policy customer exists (referential integrity)",
            dimension="Consistency",
            severity="Critical",
            table="policies",
            check=checks.refers_to("customers", "customer_id"),
            tags=_CAPTURE_TAGS,
        ),
        Rule(
            "DQ08",
            "Province is a valid SA province",
            dimension="Consistency",
            severity="Medium",
            table="customers",
            check=checks.listed("province", map(spelled, PROVINCES)),
            tags=_CAPTURE_TAGS,
        ),
        Rule(
            "DQ09",
            "Claim amount does not exceed sum assured",
            dimension="Accuracy",
            severity="Critical",
            table="claims",
            check=checks.ParentCheck(
                "policies",
                "policy_id",
                ("sum_assured",),
                exceeds_sum_assured,
                reads=("claim_amount",),
            ),
            tags=_ASSESSMENT_TAGS,
        ),
        Rule(
            "DQ10",
            "Paid premium matches policy premium",
            dimension="Accuracy",
            severity="Medium",
            table="premiums",
            check=checks.ParentCheck(
                "policies",
                "policy_id",
                ("monthly_premium",),
                is_paid_amount_mismatch,
                reads=("amount", "status"),
            ),
            tags=_RECONCILIATION_TAGS,
        ),
    ]


def get_standard_rule(rule_id: str, as_of: date | Column | None = None) -> Rule:
    return {rule.rule_id: rule for rule in get_standard_rules(as_of)}[rule_id]


def filter_by_severity(rules: Iterable[Rule], *severities: str) -> list[Rule]:
    return [rule for rule in rules if rule.severity in severities]


def get_capture_rules(as_of: date | Column | None = None) -> list[Rule]:
    """Return the rules that validate a policy at capture. Customer rules apply to the policy's customer."""
    return [
        (
            replace(
                rule,
                table="policies",
                check=checks.on_parent(rule.check, "customers", "customer_id"),
            )
            if rule.table == "customers"
            else rule
        )
        for rule in get_standard_rules(as_of)
        if rule.tags == _CAPTURE_TAGS
    ]
