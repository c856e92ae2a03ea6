"""Quarterly loss ratio by product, maintained incrementally from the payment and claim streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwarden.functions.money import coalesce_amount
from bookwarden.operators.joins import lookup_join
from bookwarden.operators.survivors import least_rows
from bookwarden.operators.upserts import update_running_totals
from bookwarden.plans.terms import build_cash_flows, loss_ratio_pct
from bookwarden.sources.book import read_with_schema_check
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming.feeds import DEFAULT_BATCHES, replay_table
from bookwarden.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    start_foreach_batch,
)

LOSS_RATIO_TABLE = "live.quarterly_loss_ratio"

_AMOUNT_COLUMNS = ["earned_premium", "claims_paid"]


def start_loss_ratio(
    premiums: DataFrame,
    claims: DataFrame,
    policies: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Add paid premiums and approved claims, including late arrivals, to running totals by product and quarter."""
    product_lookup = materialise(least_rows(policies, "policy_id", ["product"]))

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        increments = lookup_join(batch_df, product_lookup, "policy_id", "inner").drop(
            "policy_id"
        )
        totals = update_running_totals(
            warehouse,
            LOSS_RATIO_TABLE,
            increments,
            ["product", "quarter_start"],
            batch_number,
        )
        warehouse.replace(
            LOSS_RATIO_TABLE,
            totals.withColumn("loss_ratio_pct", loss_ratio_pct()),
            edition=batch_number,
        )

    amount_cols = [coalesce_amount(name).alias(name) for name in _AMOUNT_COLUMNS]
    cash_flows = (
        build_cash_flows(premiums, claims)
        .dropna("all", subset=_AMOUNT_COLUMNS)
        .select(
            "policy_id", F.trunc("day", "quarter").alias("quarter_start"), *amount_cols
        )
    )
    return start_foreach_batch(
        cash_flows, warehouse, "loss_ratio", process_batch, options, stateless=True
    )


def stream_loss_ratio(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the quarterly loss ratio by product from the payment and claim streams."""
    warehouse = Warehouse(spark, target)
    policies = read_with_schema_check(spark, source, "policies")["policies"]
    premiums, claims = (
        replay_table(warehouse, source, table, batches)
        for table in ("premiums", "claims")
    )
    start_loss_ratio(premiums, claims, policies, warehouse).awaitTermination()
    return warehouse.read(LOSS_RATIO_TABLE)
