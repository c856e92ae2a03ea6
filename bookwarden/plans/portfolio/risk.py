"""Risk reports: claim frequency and severity by segment, and the customers with the largest exposure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bookwarden import clock
from bookwarden.functions.money import MONEY, RATIO, percent, quotient
from bookwarden.operators.joins import join_groups, lookup_join
from bookwarden.operators.quantiles import exact_quantiles
from bookwarden.operators.survivors import least_rows, get_top_n_per_key
from bookwarden.plans.terms import (
    filter_approved_claims,
    insurable_age,
    join_policies_to_customers,
)
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.scratch import materialise

_SEGMENT_COLUMNS = ["product", "smoker_status", "age_band"]
_CLAIM_QUANTILES = {"median_claim": 50, "p95_claim": 95}
_RAND_PER_BAND = 10_000


def frequency_and_severity(book: Book, as_of: date) -> DataFrame:
    """Return each segment's policy count, approved claims per 1,000 policies, and exact mean, median and p95 claim."""
    age = insurable_age(as_of)
    policies = join_policies_to_customers(
        book, ["product"], ["smoker_status", "date_of_birth"]
    )
    segments = materialise(
        policies.withColumn("age_band", age - age % 10).select(
            "policy_id", *_SEGMENT_COLUMNS
        )
    )
    claim_amounts = (
        filter_approved_claims(book["claims"])
        .select("policy_id", "claim_amount")
        .dropna()
    )
    claims = materialise(
        lookup_join(claim_amounts, segments, "policy_id", "inner").drop("policy_id")
    )

    exposure = segments.groupBy(*_SEGMENT_COLUMNS).agg(
        F.count("*").alias("policy_count")
    )
    totals = claims.groupBy(*_SEGMENT_COLUMNS).agg(
        F.count("*").alias("claim_count"), F.sum("claim_amount").alias("claimed")
    )
    quantiles = exact_quantiles(
        claims, _SEGMENT_COLUMNS, "claim_amount", _CLAIM_QUANTILES, _RAND_PER_BAND
    )
    return (
        join_groups(
            exposure, join_groups(totals, quantiles, _SEGMENT_COLUMNS), _SEGMENT_COLUMNS
        )
        .fillna(0, ["claim_count"])
        .select(
            *exposure.columns,
            "claim_count",
            quotient("claim_count", "policy_count", RATIO, times=1000).alias(
                "claims_per_1000"
            ),
            quotient("claimed", "claim_count", MONEY).alias("mean_claim"),
            *_CLAIM_QUANTILES,
        )
    )


def largest_exposures(book: Book, per_province: int) -> DataFrame:
    """Return each province's top customers by in-force sum assured, with their share of the province total."""
    exposures = (
        least_rows(
            book["policies"], "policy_id", ["customer_id", "status", "sum_assured"]
        )
        .filter("status = 'In-Force' AND sum_assured > 0")
        .groupBy("customer_id")
        .agg(F.count("*").alias("policy_count"), F.sum("sum_assured").alias("exposure"))
    )
    customers = materialise(
        exposures.join(
            least_rows(book["customers"], "customer_id", ["province"]), "customer_id"
        )
    )
    top_customers = get_top_n_per_key(
        customers,
        ["province"],
        [F.desc("exposure"), F.asc("customer_id")],
        per_province,
        "exposure_rank",
    )
    province_totals = customers.groupBy("province").agg(
        F.sum("exposure").alias("province_exposure")
    )
    share = percent("exposure", "province_exposure", DecimalType(7, 4)).alias(
        "share_pct"
    )
    return join_groups(top_customers, province_totals, ["province"]).select(
        "province", "exposure_rank", *exposures.columns, share
    )


def claims_frequency_severity(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Report claim frequency and severity by product, smoker status and ten-year age band."""
    return frequency_and_severity(
        read_book(spark, source, "customers", "policies", "claims"),
        as_of or clock.today(),
    )


def top_exposure_customers(
    spark: SparkSession, source: str, per_province: int = 10
) -> DataFrame:
    """Report the customers with the most in-force cover in each province, and their share of its exposure."""
    return largest_exposures(
        read_book(spark, source, "customers", "policies"), per_province
    )
