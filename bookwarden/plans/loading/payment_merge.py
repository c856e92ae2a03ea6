"""Merge collector payment files into the premiums table and incrementally refresh the earned premium summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.dates import month_start
from bookwarden.functions.money import TOTAL, total
from bookwarden.operators.joins import lookup_join
from bookwarden.operators.stacking import union_by_name
from bookwarden.operators.survivors import least_rows
from bookwarden.operators.upserts import KeyedTable, insert_new_rows
from bookwarden.plans.loading.payment_files import (
    filter_loaded_lines,
    parse_lines,
    filter_rejected_lines,
)
from bookwarden.plans.terms import paid
from bookwarden.sources.book import read_table
from bookwarden.sources.dictionary import PREMIUMS
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse

PREMIUMS_TABLE = "live.premiums"
SUMMARY_TABLE = "live.earned_premium"
PRODUCTS_TABLE = "live.earned_premium_products"
QUARANTINE_TABLE = "quarantine.unmerged_payment_lines"
ARRIVAL_ORDER = ("received_at", "line_id")

_SUMMARY_KEY = ("product", "payment_month")


def get_or_create_premiums_table(
    warehouse: Warehouse, premiums: DataFrame
) -> KeyedTable:
    """Return the premiums table, seeded from ``premiums`` on first use. Each row tracks the line that last wrote it."""
    lineage_defaults = (
        "'kept' AS origin",
        "CAST(NULL AS TIMESTAMP) AS received_at",
        "CAST(NULL AS BIGINT) AS line_id",
    )
    return KeyedTable(warehouse, PREMIUMS_TABLE, "payment_id").open_with(
        premiums.selectExpr("*", *lineage_defaults)
    )


def merge_lines(premiums_table: KeyedTable, lines: DataFrame) -> None:
    """Upsert the latest line for each payment and quarantine rejected lines.

    A line overwrites a payment only if it arrived after the line that last wrote it, so the merge is idempotent and
    files can be applied individually in any order. Only changed rows are written.
    """
    parsed = materialise(parse_lines(lines))
    batch_id = premiums_table.last_number() + 1
    insert_new_rows(
        premiums_table.warehouse,
        QUARANTINE_TABLE,
        filter_rejected_lines(parsed),
        "line_id",
    )
    updates = premiums_table.newer(
        filter_loaded_lines(parsed).select(*PREMIUMS.names, *ARRIVAL_ORDER),
        ARRIVAL_ORDER,
        batch_id,
        recall=["origin"],
    )
    origin = F.when(F.col("stored.origin") != "inserted", "updated").otherwise(
        "inserted"
    )
    premiums_table.upsert(updates.withColumn("origin", origin), batch_id)


def _compute_summary_increments(
    premiums: DataFrame, products: DataFrame, *prefixes: str
) -> DataFrame:
    """Return per-payment deltas, scaled by the policy's ``weight``, for the summary columns with the given prefixes.

    A policy pays about once a month, so pre-aggregating by policy and month would add a shuffle without reducing rows.
    """
    month = month_start("payment_date").alias("payment_month")
    payments = (
        paid(premiums).dropna(subset="amount").select("policy_id", month, "amount")
    )
    product_weights = products.groupBy("policy_id").agg(
        F.collect_list(F.struct("product", "weight")).alias("shares")
    )
    deltas = {
        "payments": F.col("weight"),
        "earned_premium": (F.col("weight") * F.col("amount")).cast(TOTAL),
    }
    return (
        lookup_join(payments, product_weights, "policy_id", "inner", keys_from=premiums)
        .select("*", F.inline("shares"))
        .select(
            *_SUMMARY_KEY,
            *[
                delta.alias(prefix + name)
                for prefix in prefixes
                for name, delta in deltas.items()
            ],
        )
    )


def refresh_summary(premiums_table: KeyedTable, policies: DataFrame) -> DataFrame:
    """Incrementally refresh and return the summary of earned premium by product and month.

    The first call aggregates the full table. Later calls add newly merged payments and subtract the rows they replaced.
    The summary records its last merge batch as a high-water mark, so each batch is counted exactly once. The
    policy-to-product mapping is stored with it, so amounts can be reallocated when a policy is added, removed or
    changes product. The ``opening_`` columns hold the same measures before any merge.
    """

    def with_weight(df: DataFrame, weight: int) -> DataFrame:
        return df.withColumn("weight", F.lit(weight))

    warehouse = premiums_table.warehouse
    latest_batch = premiums_table.last_number()
    summary_batch = max(warehouse.numbers(SUMMARY_TABLE), default=None)
    products = materialise(least_rows(policies, "policy_id", ["product"]))
    previous_products = (
        products.limit(0) if summary_batch is None else warehouse.read(PRODUCTS_TABLE)
    )
    mappings = (
        with_weight(products, 1)
        .union(with_weight(previous_products, -1))
        .groupBy("policy_id", "product")
    )
    product_changes = materialise(
        mappings.agg(F.sum("weight").alias("weight")).filter("weight != 0")
    )
    parts = [] if summary_batch is None else [warehouse.read(SUMMARY_TABLE)]
    if summary_batch not in (None, latest_batch):
        upserted = materialise(premiums_table.changes(summary_batch + 1))
        replaced = materialise(premiums_table.rows(summary_batch, keys=upserted))
        parts += [
            _compute_summary_increments(
                upserted, with_weight(previous_products, 1), ""
            ),
            _compute_summary_increments(
                replaced, with_weight(previous_products, -1), ""
            ),
        ]
    if summary_batch is None or not product_changes.isEmpty():
        if latest_batch:
            parts += [
                _compute_summary_increments(premiums_table.rows(), product_changes, ""),
                _compute_summary_increments(
                    premiums_table.rows(0), product_changes, "opening_"
                ),
            ]
        else:
            parts += [
                _compute_summary_increments(
                    premiums_table.rows(), product_changes, "", "opening_"
                )
            ]
    if summary_batch is not None and len(parts) == 1:
        return parts[0]
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("payments", "opening_payments")
    ]
    amounts = [
        total(name).alias(name) for name in ("earned_premium", "opening_earned_premium")
    ]
    totals = (
        union_by_name(parts)
        .groupBy(*_SUMMARY_KEY)
        .agg(*counts, *amounts)
        .filter("payments + opening_payments > 0")
    )
    return warehouse.replace_all(
        {SUMMARY_TABLE: totals, PRODUCTS_TABLE: products}, edition=latest_batch
    )[SUMMARY_TABLE]


def premiums_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert new and restated payments into the premiums table and return all rows with their ``origin``."""
    premiums_table = get_or_create_premiums_table(
        Warehouse(spark, target), read_table(spark, source, "premiums")
    )
    merge_lines(premiums_table, read_table(spark, source, "payment_lines"))
    return premiums_table.rows().drop(*ARRIVAL_ORDER)


def earned_premium_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh monthly earned premium from incoming payment lines and report the change since the initial load."""
    warehouse = Warehouse(spark, target)
    policies = read_table(spark, source, "policies")
    premiums_table = get_or_create_premiums_table(
        warehouse, read_table(spark, source, "premiums")
    )
    refresh_summary(premiums_table, policies)
    merge_lines(premiums_table, read_table(spark, source, "payment_lines"))
    before = F.col("opening_earned_premium")
    after = F.col("earned_premium")
    change = (after - before).cast(TOTAL).alias("earned_change")
    summary = refresh_summary(premiums_table, policies)
    return summary.select(
        *_SUMMARY_KEY,
        before.alias("earned_before"),
        after.alias("earned_after"),
        change,
    )
