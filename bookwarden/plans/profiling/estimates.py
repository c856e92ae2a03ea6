"""Sketch-based estimates for frequent monitoring, where exact counts would be too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.dates import month_start
from bookwarden.operators.profiling import (
    distinct_sketch,
    estimate_cardinality,
    find_heavy_hitters,
)
from bookwarden.operators.stacking import union_with_source
from bookwarden.plans.terms import filter_approved_claims, paid, with_policy
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.dictionary import PRIMARY_KEYS, PARENT_TABLES
from bookwarden.sources.warehouse import Warehouse

PAYER_SKETCHES_TABLE = "reporting.monthly_payer_sketches"

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def estimate_amount_quantiles(book: Book, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of paid premium and approved claim amounts for each product."""
    amounts_by_table = {
        "premiums": paid(book["premiums"]).select("policy_id", "amount"),
        "claims": filter_approved_claims(book["claims"]).selectExpr(
            "policy_id", "claim_amount AS amount"
        ),
    }
    estimates = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        with_policy(
            union_with_source(amounts_by_table).dropna(),
            book["policies"],
            ["product"],
            "inner",
        )
        .groupBy("table_name", "product")
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("found"),
        )
        .select("*", F.explode("found").alias("percentile", "amount_estimate"))
        .select("table_name", "product", "percentile", "value_count", "amount_estimate")
    )


def monthly_payer_sketches(book: Book) -> DataFrame:
    """Return the paid premium count and a mergeable HLL sketch of paying policies for each product and month."""
    return (
        with_policy(
            paid(book["premiums"]).dropna(subset="payment_date"),
            book["policies"],
            ["product"],
            "inner",
        )
        .groupBy("product", month_start("payment_date").alias("payment_month"))
        .agg(
            F.count("*").alias("payments"), distinct_sketch("policy_id").alias("payers")
        )
    )


def estimate_trailing_payers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct paying policies per month and over the trailing ``months`` months, using only the sketches."""
    is_current_month = F.col("months_ago") == 0
    monthly_payers = F.max(
        F.when(is_current_month, F.least(F.hll_sketch_estimate("payers"), "payments"))
    )
    return (
        sketches.withColumn(
            "months_ago", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .groupBy(
            "product",
            F.add_months("payment_month", "months_ago").alias("payment_month"),
        )
        .agg(
            F.max(F.when(is_current_month, F.col("payments"))).alias("payments"),
            monthly_payers.alias("policies_month"),
            F.greatest(
                F.hll_sketch_estimate(F.hll_union_agg("payers")), monthly_payers
            ).alias(f"policies_{months}m"),
        )
        .dropna(subset="payments")
    )


def approx_key_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of every ID column, as an early warning of mass duplication or missing keys."""
    return union_with_source(
        {
            table: estimate_cardinality(
                df, [name for name in df.columns if name in PRIMARY_KEYS.values()]
            )
            for table, df in read_book(spark, source).items()
        }
    )


def approx_heavy_keys(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among each table's foreign keys, such as group schemes and placeholder IDs."""
    book = read_book(spark, source, *PARENT_TABLES)
    return union_with_source(
        {
            table: find_heavy_hitters(df, PRIMARY_KEYS[PARENT_TABLES[table]], share)
            for table, df in book.items()
        }
    )


def approx_amount_quantiles(
    spark: SparkSession, source: str, percentiles: Sequence[int] = (5, 25, 50, 95, 99)
) -> DataFrame:
    """Estimate the distribution of paid premiums and approved claims by product, for instance to set range checks."""
    return estimate_amount_quantiles(
        read_book(spark, source, "policies", "premiums", "claims"), percentiles
    )


def approx_paying_policies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write monthly payer sketches and use them to estimate distinct paying policies per month and trailing year."""
    sketches = monthly_payer_sketches(read_book(spark, source, "policies", "premiums"))
    return estimate_trailing_payers(
        Warehouse(spark, target).replace(PAYER_SKETCHES_TABLE, sketches)
    )
