"""Claim repudiation and claim severity models."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label
from bookwarden.operators.linear_models import (
    fit_logistic,
    fit_trimmed_linear,
    indicator,
    levels,
    scale,
)
from bookwarden.plans.models.rating_factors import (
    GROSS_ERROR,
    business_features,
    demographic_features,
    get_claim_attributes,
    years_in_force,
)
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.dictionary import CLAIM_TYPES
from bookwarden.sources.scratch import materialise

HOLDOUT_START = date(2026, 1, 1)

# Placeholder for unknown cover. A missing-value indicator lets the model learn an adjustment for these claims.
_NOMINAL_COVER = 200_000


def _claim_features() -> dict[str, Column]:
    return (
        levels("claim_type", CLAIM_TYPES)
        | business_features()
        | demographic_features(F.col("claim_date"))
    )


def score_repudiations(book: Book, held_out_from: date) -> DataFrame:
    """Fit a logistic regression on decided claims dated before ``held_out_from`` and score all dated claims."""
    repudiated = F.when(
        F.col("decision").isin("Approved", "Repudiated"),
        F.col("decision") == "Repudiated",
    )
    claims = materialise(
        get_claim_attributes(book)
        .dropna(subset="claim_date")
        .withColumns(
            {"repudiated": repudiated, "held_out": F.col("claim_date") >= held_out_from}
        )
    )
    tenure_years = years_in_force(F.col("claim_date"))
    features = {
        **_claim_features(),
        **scale("years in force", tenure_years, 0, 10, steps=10),
        **indicator("in the first year", tenure_years < 1),
        **indicator("in the first three years", tenure_years < 3),
        **indicator("above the cover", F.col("claim_amount") > F.col("sum_assured")),
    }
    model = fit_logistic(
        claims.filter("repudiated IS NOT NULL AND NOT held_out"),
        features,
        F.col("repudiated"),
    )
    score = model.probability(features).alias("repudiation_probability")
    return claims.select("claim_id", "repudiated", "held_out", score)


def predict_settlements(book: Book, held_out_from: date) -> DataFrame:
    """Predict each claim's settlement amount with a trimmed linear regression of the log payout-to-cover ratio."""
    is_settled = (F.col("decision") == "Approved") & (F.col("claim_amount") > 0)
    is_before_holdout = F.col("claim_date") < held_out_from
    data_split = first_matching_label(
        {
            "train": is_settled & is_before_holdout,
            "test": is_settled & ~is_before_holdout,
        },
        "score",
    )
    claims = materialise(get_claim_attributes(book).withColumn("data_role", data_split))

    log_cover = F.coalesce(F.log("sum_assured"), F.lit(math.log(_NOMINAL_COVER)))
    features = _claim_features() | indicator("no cover", F.isnull(F.log("sum_assured")))
    train_df = claims.filter(F.col("data_role") == "train")
    model = fit_trimmed_linear(
        train_df, features, F.log("claim_amount") - log_cover, GROSS_ERROR
    )
    prediction = F.exp(log_cover + model.predictor(features)).alias("expected_amount")
    return claims.select("claim_id", "claim_amount", "data_role", prediction)


def repudiation_model(
    spark: SparkSession, source: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Train the repudiation model and score claims, including pending ones, to prioritise assessor review."""
    return score_repudiations(
        read_book(spark, source, "customers", "policies", "claims"), held_out_from
    )


def claim_severity_model(
    spark: SparkSession, source: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Predict settlement amounts from claim type, cover and customer attributes to help identify outliers."""
    return predict_settlements(
        read_book(spark, source, "customers", "policies", "claims"), held_out_from
    )
