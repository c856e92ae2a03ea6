"""Anomaly detection for policies that pass every quality rule, e.g. cover that is 100x too high for its premium."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.functions.conditions import any_of
from bookwarden.functions.dates import month_index
from bookwarden.operators.sequences import add_sequence_columns
from bookwarden.plans.controls.capture import validate_policies
from bookwarden.plans.terms import has_mismatch, min_max_paid_amounts
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.dictionary import PRODUCTS
from bookwarden.sources.scratch import materialise

# In a normal distribution, the 5th and 95th percentiles lie this many standard deviations from the median.
_PERCENTILES = [0.05, 0.5, 0.95]
_DEVIATIONS = 1.645


@dataclass(frozen=True)
class Measure:
    """A SQL expression over policy activity, with a minimum spread for peer groups with near-zero variance."""

    value: str
    least_spread: float


MEASURES = {
    "cover": Measure("sum_assured", 0.25),
    "cover_per_rand_of_premium": Measure("sum_assured / monthly_premium", 0.1),
    "transactions_per_month": Measure("transactions / months_billed", 0.2),
    "missed_share": Measure("missed / transactions", 0.15),
    "claims": Measure("COALESCE(claims, 0)", 0.4),
    "claimed_share_of_cover": Measure(
        "TRY_DIVIDE(COALESCE(claimed, 0), sum_assured)", 0.15
    ),
}


def get_valid_policy_activity(book: Book, as_of: date) -> DataFrame:
    """Return policies with their activity totals where the policy, customer, payments and claims pass every rule."""
    month = month_index("payment_date")
    payment_stats = (
        book["premiums"]
        .groupBy("policy_id")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(F.col("status") == "Missed").alias("missed"),
            (F.max(month) - F.min(month) + 1).alias("months_billed"),
            *min_max_paid_amounts(),
        )
    )
    claim_stats = (
        book["claims"]
        .groupBy("policy_id")
        .agg(
            F.count("*").alias("claims"),
            F.sum("claim_amount").alias("claimed"),
            F.max("claim_amount").alias("top_claim"),
        )
    )
    return (
        validate_policies(book, as_of)
        .filter("failed_rules = '' AND policy_id IS NOT NULL")
        .join(payment_stats, "policy_id", "left")
        .join(claim_stats, "policy_id", "left")
        .filter(~any_of([has_mismatch(), F.col("top_claim") > F.col("sum_assured")]))
    )


def _asinh_transform(name: str) -> Column:
    """Apply the inverse hyperbolic sine, a log-like transform that also handles zero and negative values.

    Rounding to three decimals leaves fewer than 100,000 distinct values even for the widest range of amounts, which
    bounds the memory needed for exact percentiles.
    """
    return F.rint(F.asinh(name) * 1000) / 1000


def _robust_z_score(name: str) -> Column:
    """Return a struct of a measure's absolute robust z-score, name, observed value and peer group median.

    The spread is estimated separately on each side of the median because counts and amounts are skewed.
    """
    value, (p05, median, p95) = _asinh_transform(name), (
        F.col(f"usual_{name}")[index] for index in range(3)
    )
    spread = F.when(value > median, p95 - median).otherwise(median - p05) / _DEVIATIONS
    z_score = F.abs(value - median) / F.greatest(
        spread, F.lit(MEASURES[name].least_spread)
    )
    return F.struct(
        F.coalesce(z_score, F.lit(0.0)).alias("distance"),
        F.lit(name).alias("main_reason"),
        F.col(name).alias("observed_value"),
        F.round(F.sinh(median), 2).alias("usual_value"),
    )


def rank_anomalies(activity: DataFrame) -> DataFrame:
    """Score each policy by the Euclidean norm of its robust z-scores within its product, then rank globally."""
    peer_group = F.when(F.col("product").isin(*PRODUCTS), F.col("product")).otherwise(
        ""
    )
    measure_cols = [
        F.expr(measure.value).cast("double").alias(name)
        for name, measure in MEASURES.items()
    ]
    features = materialise(
        activity.select(
            "policy_id", "product", peer_group.alias("peers"), *measure_cols
        )
    )
    peer_percentiles = features.groupBy("peers").agg(
        *[
            F.percentile(_asinh_transform(name), _PERCENTILES).alias(f"usual_{name}")
            for name in MEASURES
        ]
    )
    sum_of_squares = sum(
        F.pow(F.col("oddities")[index]["distance"], 2) for index in range(len(MEASURES))
    )
    scored = materialise(
        features.join(F.broadcast(peer_percentiles), "peers")
        .withColumn("oddities", F.array(*map(_robust_z_score, MEASURES)))
        .withColumns(
            {
                "anomaly_score": F.round(F.sqrt(sum_of_squares), 4),
                "oddest": F.array_max("oddities"),
            }
        )
        .select("policy_id", "product", "anomaly_score", "oddest.*")
        .drop("distance")
    )
    with_rank_keys = scored.withColumns(
        {"queue": F.lit(0), "usualness": -F.col("anomaly_score")}
    )
    ranked = add_sequence_columns(with_rank_keys, "queue", ["usualness", "policy_id"])
    return ranked.select(F.col("position").alias("anomaly_rank"), *scored.columns)


def policy_anomaly_scores(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Rank policies that pass all ten rules by anomaly score, and report the top contributing measure for each."""
    return rank_anomalies(
        get_valid_policy_activity(read_book(spark, source), as_of or clock.today())
    )
