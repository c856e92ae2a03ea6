"""Policy lapse model for targeting retention efforts."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.operators.linear_models import fit_logistic, indicator, scale
from bookwarden.plans.models.rating_factors import (
    business_features,
    demographic_features,
    get_policy_attributes,
    years_in_force,
)
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.scratch import materialise


def score_lapses(book: Book, as_of: date, held_out_from: date) -> DataFrame:
    """Score lapsed and in-force policies with a logistic regression fit on those started before ``held_out_from``."""
    policies = materialise(
        get_policy_attributes(book)
        .filter(F.isnotnull("start_date") & F.col("status").isin("Lapsed", "In-Force"))
        .withColumns(
            {
                "lapsed": F.col("status") == "Lapsed",
                "held_out": F.col("start_date") >= held_out_from,
            }
        )
    )
    features = {
        **business_features(),
        **demographic_features(as_of),
        **indicator("pays annually", F.col("payment_frequency") == "Annual"),
        **scale(
            "premium", F.log("monthly_premium"), math.log(10), math.log(5_000), steps=6
        ),
        **scale("years in force", years_in_force(as_of), 0, 20),
    }
    model = fit_logistic(policies.filter(~F.col("held_out")), features, F.col("lapsed"))
    return policies.select(
        "policy_id",
        "lapsed",
        "held_out",
        model.probability(features).alias("lapse_probability"),
    )


def lapse_model(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    held_out_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Train the lapse model on policy and customer attributes and score the book."""
    return score_lapses(
        read_book(spark, source, "customers", "policies"),
        as_of or clock.today(),
        held_out_from,
    )
