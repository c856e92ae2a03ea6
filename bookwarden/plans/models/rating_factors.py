"""Policy and customer features shared by the models."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.operators.joins import lookup_join
from bookwarden.operators.linear_models import levels, scale
from bookwarden.operators.survivors import least_rows
from bookwarden.plans.terms import insurable_age, join_policies_to_customers
from bookwarden.sources import dictionary
from bookwarden.sources.book import Book

_POLICY_COLUMNS = dictionary.POLICIES.names[2:]
_CUSTOMER_COLUMNS = ["date_of_birth", "gender", "smoker_status"]
_DAYS_PER_YEAR = 365.25

# Amounts are modelled on a log scale. A residual above this threshold is treated as a misplaced decimal point.
GROSS_ERROR = math.log(5)


def get_policy_attributes(book: Book) -> DataFrame:
    """Return one row per policy with its policy and customer attributes."""
    return join_policies_to_customers(book, _POLICY_COLUMNS, _CUSTOMER_COLUMNS)


def get_claim_attributes(book: Book) -> DataFrame:
    """Return one row per claim with its policy and customer attributes."""
    return lookup_join(
        least_rows(book["claims"], "claim_id"),
        get_policy_attributes(book),
        "policy_id",
        keys_from=book["claims"],
    )


def business_features() -> dict[str, Column]:
    """Return the product and sales channel features."""
    return levels("product", dictionary.PRODUCTS) | levels(
        "channel", dictionary.CHANNELS
    )


def age_features(as_of: date | Column, years_per_step: int) -> dict[str, Column]:
    min_age = dictionary.YOUNGEST_AGE
    max_age = dictionary.OLDEST_AGE
    return scale(
        "age",
        insurable_age(as_of),
        min_age,
        max_age,
        steps=(max_age - min_age) // years_per_step,
    )


def demographic_features(
    as_of: date | Column, years_per_step: int = 4
) -> dict[str, Column]:
    """Return the gender, smoker status and age features, using the age reached in the year of ``as_of``."""
    categorical_features = levels("gender", dictionary.GENDERS) | levels(
        "smoker_status", dictionary.SMOKER_STATUSES
    )
    return categorical_features | age_features(as_of, years_per_step)


def years_in_force(as_of: date | Column) -> Column:
    return F.datediff(F.lit(as_of), "start_date") / _DAYS_PER_YEAR
