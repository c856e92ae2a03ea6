"""Stateless streaming controls: premium reconciliation for finance and cover limit checks for claim assessment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwarden.operators.stacking import split, union_by_name
from bookwarden.plans.controls.assessment import get_policy_covers, enforce_cover
from bookwarden.plans.controls.reconciliation import get_expected_amounts, reconcile
from bookwarden.sources.book import read_with_schema_check
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming.feeds import DEFAULT_BATCHES, replay_table
from bookwarden.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    start_foreach_batch,
)

EXCEPTIONS_TABLE = "finance.premium_exceptions"
CLAIM_TABLES = {True: "assessment.blocked_claims", False: "assessment.cleared_claims"}


def start_premium_reconciliation(
    premiums: DataFrame,
    policies: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append every paid premium that doesn't match its policy, or can't be verified, to the exceptions table."""
    expected_amounts = materialise(get_expected_amounts(policies))

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        warehouse.append(
            EXCEPTIONS_TABLE,
            reconcile(batch_df, expected_amounts).filter(F.col("outcome") != "matched"),
            batch_number,
        )

    return start_foreach_batch(
        premiums,
        warehouse,
        "premium_reconciliation",
        process_batch,
        options,
        stateless=True,
    )


def start_cover_control(
    claims: DataFrame,
    policies: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append claims that exceed their cover to the blocked table and all others to the cleared table."""
    policy_covers = materialise(get_policy_covers(policies))

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        checked_df = materialise(enforce_cover(batch_df, policy_covers))
        warehouse.append_all(
            split(checked_df, "approval_blocked", CLAIM_TABLES), batch_number
        )

    return start_foreach_batch(
        claims, warehouse, "cover_control", process_batch, options, stateless=True
    )


def stream_premium_reconciliation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Reconcile payments as they arrive and record the exceptions for finance."""
    warehouse = Warehouse(spark, target)
    policies = read_with_schema_check(spark, source, "policies")["policies"]
    premiums = replay_table(warehouse, source, "premiums", batches)
    start_premium_reconciliation(premiums, policies, warehouse).awaitTermination()
    return warehouse.read(EXCEPTIONS_TABLE)


def stream_claim_cover_control(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Block incoming claims that exceed their cover and clear the rest for assessment."""
    warehouse = Warehouse(spark, target)
    policies = read_with_schema_check(spark, source, "policies")["policies"]
    claims = replay_table(warehouse, source, "claims", batches)
    start_cover_control(claims, policies, warehouse).awaitTermination()
    checked_df = union_by_name(map(warehouse.read, CLAIM_TABLES.values()))
    return checked_df.select(
        "claim_id", "policy_id", "claim_amount", "sum_assured", "approval_blocked"
    )
