"""Impute missing policy cover to quantify unrecorded exposure."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label
from bookwarden.operators.linear_models import fit_trimmed_linear
from bookwarden.plans.models.rating_factors import (
    GROSS_ERROR,
    business_features,
    demographic_features,
    get_policy_attributes,
)
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.scratch import materialise

# Baseline cover per rand (ZAR) of premium. The model learns adjustments relative to this value.
_NOMINAL_COVER_PER_RAND = 1_000


def estimate_covers(book: Book, held_out_from: date) -> DataFrame:
    """Regress the log cover-to-premium ratio on the rating factors and estimate cover from each policy's premium."""
    split_conditions = {
        "impute": F.isnull(F.log("sum_assured")),
        "test": F.col("start_date") >= held_out_from,
    }
    policies = materialise(
        get_policy_attributes(book)
        .filter(F.col("monthly_premium") > 0)
        .withColumn("data_role", first_matching_label(split_conditions, "train"))
    )
    features = business_features() | demographic_features(
        F.col("start_date"), years_per_step=1
    )
    log_baseline = F.log("monthly_premium") + math.log(_NOMINAL_COVER_PER_RAND)
    train_df = policies.filter(F.col("data_role") == "train")
    model = fit_trimmed_linear(
        train_df, features, F.log("sum_assured") - log_baseline, GROSS_ERROR
    )
    estimate = F.exp(log_baseline + model.predictor(features)).alias("estimated_cover")
    return policies.select("policy_id", "sum_assured", "data_role", estimate)


def cover_imputation(
    spark: SparkSession, source: str, held_out_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Estimate each policy's cover from its premium and rating factors, primarily to impute missing values."""
    return estimate_covers(
        read_book(spark, source, "customers", "policies"), held_out_from
    )
