"""Reconcile the loss ratio by product with the headline loss ratio.

The headline counts every amount once. The per-product totals exclude orphan records, double-count amounts on duplicate
policies, and drop claims whose product is null or has no earned premium.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwarden.functions.money import TOTAL, total
from bookwarden.operators.stacking import union_by_name
from bookwarden.plans.metrics.definitions import LOSS_RATIO
from bookwarden.plans.terms import filter_approved_claims, paid
from bookwarden.sources.book import Book, read_book

_MEASURES = ("earned_premium", "claims_paid")


def _aggregate_bridge_steps(measure: str) -> Column:
    """Return an expression that aggregates the per-product totals into one measure's bridge row."""
    base_amount = F.col(f"{measure}_once")
    fanout_amount = F.col(f"{measure}_per_copy")
    is_orphan = F.col("is_orphan")
    is_dropped = (F.isnull("product") | ~F.col("has_earned")) & F.lit(
        measure == "claims_paid"
    )
    return F.struct(
        F.lit(measure).alias("measure"),
        total(base_amount).alias("headline_total"),
        total(F.when(is_orphan, base_amount)).alias("orphan_amount"),
        (total(fanout_amount) - total(F.when(~is_orphan, base_amount)))
        .cast(TOTAL)
        .alias("duplicate_amount"),
        total(F.when(is_dropped, fanout_amount)).alias("dropped_amount"),
        total(F.when(~is_dropped, fanout_amount)).alias("product_total"),
    )


def build_loss_ratio_bridge(book: Book) -> DataFrame:
    """Return the headline total, adjustments and total by product, for premiums and for claims."""
    premiums = paid(book["premiums"]).selectExpr(
        "policy_id", "amount AS earned_premium", "true AS has_earned"
    )
    claims = filter_approved_claims(book["claims"]).selectExpr(
        "policy_id", "claim_amount AS claims_paid", "false AS has_earned"
    )
    has_earned = F.bool_or("has_earned").alias("has_earned")
    per_policy = (
        union_by_name([premiums, claims])
        .groupBy("policy_id")
        .agg(has_earned, *[F.sum(m).alias(m) for m in _MEASURES])
    )
    # Duplicates of a policy may have different products. Flag one row per policy so the headline counts amounts once.
    is_first = (
        F.row_number().over(Window.partitionBy("policy_id").orderBy("product")) == 1
    )
    policy_counts = (
        book["policies"]
        .groupBy("policy_id", "product")
        .count()
        .withColumn("is_first", is_first)
    )
    agg_exprs = [has_earned]
    for measure in _MEASURES:
        agg_exprs.append(
            F.sum(F.when(F.coalesce("is_first", F.lit(True)), F.col(measure))).alias(
                f"{measure}_once"
            )
        )
        agg_exprs.append(
            F.sum((F.col(measure) * F.col("count")).cast(TOTAL)).alias(
                f"{measure}_per_copy"
            )
        )
    joined_df = per_policy.join(policy_counts, "policy_id", "left")
    per_product = joined_df.groupBy(
        F.isnull("count").alias("is_orphan"), "product"
    ).agg(*agg_exprs)
    return per_product.agg(
        F.array(*map(_aggregate_bridge_steps, _MEASURES)).alias("steps")
    ).select(F.inline("steps"))


def loss_ratio_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the loss-ratio totals by product with the headline totals, to the cent."""
    return build_loss_ratio_bridge(read_book(spark, source, *LOSS_RATIO.tables))
