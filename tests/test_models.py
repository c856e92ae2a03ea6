"""Tests for model accuracy on held-out data, label leakage, and behaviour on edge-case or empty input."""

import math
import random
from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bookwarden.crosscheck import render_sql
from bookwarden.operators.linear_models import (
    fit_logistic,
    fit_trimmed_linear,
    indicator,
    scale,
)
from bookwarden.operators.survivors import least_rows
from bookwarden.plans.models.anomalies import (
    policy_anomaly_scores,
    rank_anomalies,
    get_valid_policy_activity,
)
from bookwarden.plans.models.claims import (
    claim_severity_model,
    repudiation_model,
    score_repudiations,
)
from bookwarden.plans.models.cover import cover_imputation
from bookwarden.plans.models.lapses import lapse_model, score_lapses
from bookwarden.plans.models.missed_premiums import (
    missed_premium_model,
    score_missed_premiums,
)
from bookwarden.plans.models.relativities import (
    FACTORS,
    fit_poisson_model,
    rating_relativities,
)
from bookwarden.plans.testbook.generation import generate_book
from bookwarden.sources.book import read_book
from bookwarden.sources.dictionary import VALUATION_DATE
from tests.support import to_multiset, connect_duckdb

MODELS = [
    lapse_model,
    missed_premium_model,
    repudiation_model,
    claim_severity_model,
    cover_imputation,
]


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def swap_values(df, column, value_a, value_b, condition):
    swapped = F.when(F.col(column) == value_a, value_b).when(
        F.col(column) == value_b, value_a
    )
    return df.withColumn(column, F.coalesce(F.when(F.expr(condition), swapped), column))


def assert_margins_match(cells, fitted):
    for factor in FACTORS:
        actual, modelled = Counter(), Counter()
        for cell, claims in zip(cells, fitted):
            actual[cell[factor]] += cell["claim_count"]
            modelled[cell[factor]] += claims
        assert dict(modelled) == pytest.approx(dict(actual), rel=1e-7, abs=0)


@pytest.mark.parametrize(
    "model, outcome, least_area",
    [
        (lapse_model, "lapsed", 0.62),
        (missed_premium_model, "missed", 0.72),
        (repudiation_model, "repudiated", 0.65),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds_on_held_out_data(
    spark, large_sample_book, model, outcome, least_area
):
    held_out = (
        model(spark, large_sample_book)
        .where("held_out")
        .dropna(subset=outcome)
        .toArrow()
        .to_pandas()
    )
    labels = held_out[outcome]
    scores = held_out.iloc[:, -1]
    assert len(held_out) > 500
    assert area_under_curve(labels, scores) >= least_area
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.04)


@pytest.mark.parametrize(
    "model, tolerance", [(claim_severity_model, 0.33), (cover_imputation, 0.12)]
)
def test_at_least_half_of_held_out_estimates_are_within_tolerance(
    spark, large_sample_book, model, tolerance
):
    held_out = model(spark, large_sample_book).where("data_role = 'test'").collect()
    within_tolerance = [
        abs(estimate / float(actual) - 1) <= tolerance
        for _, actual, _, estimate in held_out
    ]
    assert len(within_tolerance) > 500
    assert sum(within_tolerance) >= len(within_tolerance) / 2


def test_held_out_labels_do_not_leak_into_lapse_scores(spark, sample_book):
    book = read_book(spark, sample_book)
    policies_df = least_rows(book["policies"], "policy_id")
    variants = policies_df, swap_values(
        policies_df, "status", "Lapsed", "In-Force", "start_date >= '2024-01-01'"
    ).repartition(3)
    baseline_df, swapped_df = (
        score_lapses(book | {"policies": df}, VALUATION_DATE, date(2024, 1, 1))
        for df in variants
    )
    assert to_multiset(baseline_df.drop("lapsed")) == to_multiset(
        swapped_df.drop("lapsed")
    )


def test_held_out_labels_do_not_leak_into_repudiation_scores(spark, sample_book):
    book = read_book(spark, sample_book)
    variants = book["claims"], swap_values(
        book["claims"], "decision", "Approved", "Repudiated", "claim_date >= '2026'"
    )
    baseline_df, swapped_df = (
        score_repudiations(book | {"claims": df}, date(2026, 1, 1)) for df in variants
    )
    assert to_multiset(baseline_df.drop("repudiated")) == to_multiset(
        swapped_df.drop("repudiated")
    )


def test_same_month_labels_do_not_leak_into_missed_premium_scores(spark, sample_book):
    book = read_book(spark, sample_book)
    variants = book["premiums"], swap_values(
        book["premiums"], "status", "Paid", "Missed", "payment_date >= '2026-05-01'"
    )
    baseline_df, swapped_df = (
        score_missed_premiums(book | {"premiums": df}, date(2026, 4, 1)).where(
            "payment_month <= '2026-05-01'"
        )
        for df in variants
    )
    assert to_multiset(baseline_df.drop("missed")) == to_multiset(
        swapped_df.drop("missed")
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_score_edge_cases_and_books_without_training_data(
    spark, odd_book, source, model
):
    only_new_business = source(
        policies=[("P1", None, None, None, "In-Force", "2026-05-01", None, "10")],
        premiums=[("Y1", "P1", "2026-05-01", None, "Paid")],
        claims=[("L1", "PX", "2026-05-01")],
    )
    for book in (odd_book, only_new_business):
        result_df = model(spark, book)
        upper_bound = 1 if result_df.columns[-1].endswith("probability") else math.inf
        scores = [row[-1] for row in result_df.collect()]
        assert scores and all(0 < score < upper_bound for score in scores)


def test_logistic_fit_recovers_known_rates(spark):
    df = spark.range(20_000).selectExpr(
        "id % 2 = 0 AS exposed", "id DIV 2 % 10 < IF(exposed, 6, 1) AS event"
    )
    features = indicator("exposed", F.col("exposed")) | indicator("never", F.lit(False))
    model = fit_logistic(df, features, F.col("event"))
    rates = dict(df.select("exposed", model.probability(features)).distinct().collect())
    assert rates == pytest.approx({True: 0.6, False: 0.1}, abs=0.002)


def test_trimmed_linear_fit_is_robust_to_outliers(spark):
    df = spark.range(2_000).selectExpr(
        "id % 11 AS x", "2 + 0.5 * x + IF(id % 50 = 0, 20, 0) AS y"
    )
    model = fit_trimmed_linear(
        df, scale("x", F.col("x"), 0, 10, steps=10), F.col("y").cast("double"), 2
    )
    assert (model.intercept, model.weights["x"]) == pytest.approx((4.5, 2.5), abs=0.01)


@pytest.mark.parametrize(
    "book", ["sample_book", "odd_book", "worked_book", "empty_book"]
)
def test_fitted_claims_match_actual_claims_for_each_factor_level(spark, request, book):
    book_path = request.getfixturevalue(book)
    cells = rating_relativities(spark, book_path).collect()
    expected = connect_duckdb(book_path).sql(f"""SELECT product, smoker_status, gender,
                   list_max([band FOR band IN [18, 35, 50, 65] IF band <= 2026 - year(date_of_birth)]),
                   count(DISTINCT policy_id), count(*) FILTER (decision = 'Approved')
        FROM ({render_sql("plans/policy_least_rows")})
        JOIN ({render_sql("plans/customer_least_rows")}) USING (customer_id) LEFT JOIN claims USING (policy_id)
        WHERE year(date_of_birth) BETWEEN 1936 AND 2008 GROUP BY ALL""")
    valid_combinations = set(product(*FACTORS.values()))
    assert {cell[:6] for cell in cells} == {
        row for row in expected.fetchall() if row[:4] in valid_combinations
    }
    assert_margins_match(cells, [cell.fitted_claims for cell in cells])
    total_policies = sum(cell.policy_count for cell in cells)
    assert sum(cell.relativity * cell.policy_count for cell in cells) == pytest.approx(
        total_policies
    )


def test_poisson_fit_matches_marginal_totals_on_sparse_and_skewed_data():
    rng = random.Random(5)
    combinations = list(product(*FACTORS.values()))
    make_cell = Row(*FACTORS, "policy_count", "claim_count")

    def sample_counts():
        return rng.choice([1, 3, 10 ** rng.randrange(10)]), rng.choice(
            [0, 0, 1, 10 ** rng.randrange(9)]
        )

    for _ in range(500):
        cells = [
            make_cell(*levels, *sample_counts())
            for levels in rng.sample(combinations, rng.randint(1, 80))
        ]
        assert_margins_match(cells, fit_poisson_model(cells))


def test_injected_anomalies_that_pass_validation_rank_first(spark):
    book = generate_book(spark, customers=1_500, policies=2_000, seed=3)
    inflated_id, overpriced_id, overbilled_id = (
        row[0] for row in book["policies"].where("status = 'In-Force'").head(3)
    )

    def multiply_by_100(column, policy_id):
        return {
            column: F.when(F.col("policy_id") == policy_id, 100).otherwise(1)
            * F.col(column)
        }

    outlier_columns = multiply_by_100("sum_assured", inflated_id) | multiply_by_100(
        "monthly_premium", overpriced_id
    )
    extra_debits_df = (
        book["premiums"]
        .where(F.col("policy_id") == overbilled_id)
        .withColumn("n", F.explode(F.lit([1] * 19)))
    )
    book["policies"] = book["policies"].withColumns(outlier_columns)
    book["premiums"] = (
        book["premiums"]
        .withColumns(multiply_by_100("amount", overpriced_id))
        .union(extra_debits_df.drop("n"))
    )

    ranking_df = rank_anomalies(get_valid_policy_activity(book, VALUATION_DATE)).where(
        "anomaly_rank <= 3"
    )
    assert dict(ranking_df.select("policy_id", "main_reason").collect()) == {
        inflated_id: "cover",
        overpriced_id: "cover_per_rand_of_premium",
        overbilled_id: "transactions_per_month",
    }


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("book", ["sample_book", "odd_book"])
def test_anomaly_ranking_contains_exactly_the_valid_policies(spark, request, book):
    book_path = request.getfixturevalue(book)
    ranking = sorted(
        policy_anomaly_scores(spark, book_path).collect(),
        key=lambda row: row.anomaly_rank,
    )
    valid_policies = connect_duckdb(book_path).sql(
        f"""SELECT policy_id FROM ({render_sql("plans/controls/capture_gate")}) WHERE failed_rules = ''
        EXCEPT SELECT policy_id FROM ({render_sql("plans/controls/claim_approval_control")}) WHERE approval_blocked
        EXCEPT SELECT policy_id FROM ({render_sql("plans/controls/premium_reconciliation")}) WHERE outcome = 'mismatched'
        EXCEPT SELECT NULL"""
    )
    assert sorted((row.policy_id,) for row in ranking) == sorted(
        valid_policies.fetchall()
    )
    assert [row.anomaly_rank for row in ranking] == list(range(1, len(ranking) + 1))
    assert [row.anomaly_score for row in ranking] == sorted(
        (row.anomaly_score for row in ranking), reverse=True
    )
