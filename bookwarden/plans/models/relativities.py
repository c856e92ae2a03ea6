"""Multiplicative claim frequency model that separates rating factor effects confounded in one-way averages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.plans.terms import (
    filter_approved_claims,
    insurable_age,
    join_policies_to_customers,
)
from bookwarden.sources.book import Book, read_book, create_literal_df
from bookwarden.sources.dictionary import GENDERS, PRODUCTS, SMOKER_STATUSES

AGE_BANDS = (18, 35, 50, 65)
FACTORS = {
    "product": PRODUCTS,
    "smoker_status": SMOKER_STATUSES,
    "gender": GENDERS,
    "age_band": AGE_BANDS,
}

_MAX_NEWTON_ITERATIONS = 200
_TOLERANCE = 1e-9


def build_rating_cells(book: Book, as_of: date) -> DataFrame:
    """Count policies and approved claims per rating cell. Only levels in ``FACTORS`` are kept (at most 80 cells)."""
    age = insurable_age(as_of)
    claim_counts = (
        filter_approved_claims(book["claims"])
        .groupBy("policy_id")
        .agg(F.count("*").alias("claims"))
    )
    policies = join_policies_to_customers(
        book, ["product"], ["date_of_birth", "gender", "smoker_status"]
    ).withColumn(
        "age_band", F.greatest(*[F.when(age >= band, band) for band in AGE_BANDS])
    )
    for factor, levels in FACTORS.items():
        policies = policies.filter(F.col(factor).isin(*levels))
    return (
        policies.join(claim_counts, "policy_id", "left")
        .groupBy(*FACTORS)
        .agg(
            F.count("*").alias("policy_count"),
            F.coalesce(F.sum("claims"), F.lit(0)).alias("claim_count"),
        )
    )


def fit_poisson_model(cells: Sequence[Row]) -> list[float]:
    """Return fitted claim counts per cell from the multiplicative model that matches the observed marginal totals.

    This is the Poisson maximum-likelihood fit. Unlike iterative proportional fitting, Newton's method converges
    quickly even when sparse data drives some cells towards zero.
    """
    factor_levels = [(factor, level) for factor in FACTORS for level in FACTORS[factor]]
    design = np.array(
        [[cell[factor] == level for factor, level in factor_levels] for cell in cells],
        dtype=float,
    )
    design = design.reshape(len(cells), len(factor_levels))
    policy_counts = np.array([cell.policy_count for cell in cells], dtype=float)
    claim_counts = np.array([cell.claim_count for cell in cells], dtype=float)
    marginals = design.T @ claim_counts
    nonzero_mask = ~design[:, marginals == 0].any(axis=1)
    fitted = (
        nonzero_mask * policy_counts * claim_counts.sum() / max(policy_counts.sum(), 1)
    )
    for _ in range(_MAX_NEWTON_ITERATIONS):
        gradient = marginals - design.T @ fitted
        if np.all(np.abs(gradient) <= _TOLERANCE * marginals):
            return fitted.tolist()
        scale = np.sqrt(np.maximum(marginals, 1))
        hessian = (design / scale).T @ (design / scale * fitted[:, None])
        step = nonzero_mask * (
            design / scale @ np.linalg.lstsq(hessian, gradient / scale)[0]
        )
        fitted *= np.exp(step / max(1, step.max()))
    raise ArithmeticError("The rating factors did not settle.")


def fit_relativities(cells: DataFrame) -> DataFrame:
    """Add fitted claims and frequency relative to the whole book to the output of :func:`build_rating_cells`."""
    rows = sorted(cells.collect())
    total_policies = sum(row.policy_count for row in rows)
    total_claims = sum(row.claim_count for row in rows)
    results = [
        (
            *row,
            fitted,
            (
                fitted / row.policy_count * total_policies / total_claims
                if total_claims
                else None
            ),
        )
        for row, fitted in zip(rows, fit_poisson_model(rows))
    ]
    schema = (
        f"{cells.schema.toNullable().toDDL()}, fitted_claims double, relativity double"
    )
    return create_literal_df(cells.sparkSession, results, schema)


def rating_relativities(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Fit multiplicative claim frequency relativities for product, smoker status, gender and age band."""
    book = read_book(spark, source, "customers", "policies", "claims")
    return fit_relativities(build_rating_cells(book, as_of or clock.today()))
