"""Check the data dictionary's primary keys, foreign keys and allowed values not covered by the standard rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookwarden.operators import checks
from bookwarden.operators.rules import Rule, count_failures
from bookwarden.plans.quality.scorecard import COUNT_COLUMNS, pass_or_fail
from bookwarden.sources import dictionary
from bookwarden.sources.book import read_with_schema_check

_ALLOWED_VALUES = {
    ("customers", "gender"): dictionary.GENDERS,
    ("customers", "smoker_status"): dictionary.SMOKER_STATUSES,
    ("policies", "product"): dictionary.PRODUCTS,
    ("policies", "status"): dictionary.POLICY_STATUSES,
    ("policies", "payment_frequency"): dictionary.PAYMENT_FREQUENCIES,
    ("premiums", "status"): dictionary.PAYMENT_STATUSES,
    ("claims", "claim_type"): dictionary.CLAIM_TYPES,
    ("claims", "decision"): dictionary.DECISIONS,
}
_DIMENSIONS = {"unique": "Uniqueness", "reference": "Consistency", "listed": "Validity"}


def _build_rule(table: str, column: str, kind: str, check: checks.Check) -> Rule:
    tags = {"column_name": column, "check_kind": kind}
    return Rule(
        f"{table}_{column}",
        f"{kind} check of {column}",
        _DIMENSIONS[kind],
        "Medium",
        table,
        check,
        tags,
    )


def get_dictionary_rules() -> list[Rule]:
    """Return rules for three primary keys, two foreign keys to policies and eight allowed-value lists."""
    primary_keys = {
        table: dictionary.PRIMARY_KEYS[table]
        for table in ("customers", "premiums", "claims")
    }
    has_policy = checks.refers_to("policies", "policy_id")
    return [
        *[
            _build_rule(table, key, "unique", checks.unique(key))
            for table, key in primary_keys.items()
        ],
        *[
            _build_rule(table, "policy_id", "reference", has_policy)
            for table in ("premiums", "claims")
        ],
        *[
            _build_rule(table, column, "listed", checks.listed(column, values))
            for (table, column), values in _ALLOWED_VALUES.items()
        ],
    ]


def dq_dictionary_rules(spark: SparkSession, source: str) -> DataFrame:
    """Check the data dictionary's key and allowed-value constraints that the standard rules don't cover."""
    counts = count_failures(
        read_with_schema_check(spark, source), get_dictionary_rules()
    )
    return counts.select(
        "table_name", "column_name", "check_kind", *COUNT_COLUMNS, pass_or_fail()
    )
