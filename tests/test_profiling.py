"""Test approximations and samples against exact results, and suggested rules against known properties of the book."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookwarden.crosscheck import render_sql
from bookwarden.operators.profiling import exact_profile
from bookwarden.operators.suggestion import suggest_rules
from bookwarden.plans.profiling import estimates
from bookwarden.plans.profiling.audit_sample import audit_sample
from bookwarden.plans.profiling.rule_suggestion import as_custom_rules, rule_suggestion
from bookwarden.plans.quality.custom_rules import run_custom_rules
from bookwarden.plans.quality.scorecard import COUNT_COLUMNS
from bookwarden.sources.book import read_book
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    connect_duckdb,
    to_sorted_lines,
    get_physical_plan,
    recorded_plans,
)

POLICY_SUBQUERY = f"({render_sql('plans/policy_least_rows')})"
PAID_PREMIUMS_SUBQUERY = "(FROM premiums WHERE status = 'Paid')"


@pytest.fixture(params=["large_sample_book", "odd_book"])
def book(request):
    return request.getfixturevalue(request.param)


def close_to(expected):
    return pytest.approx(expected, rel=0.03, abs=3)


def test_approx_key_cardinality_is_within_tolerance(spark, book):
    profile = estimates.approx_key_cardinality(spark, book).collect()
    assert len(profile) == 7
    for table, column, row_count, null_count, estimate in profile:
        [exact] = (
            connect_duckdb(book)
            .sql(
                f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
            )
            .fetchall()
        )
        assert (row_count, row_count - null_count, estimate) == (
            exact[0],
            exact[1],
            close_to(exact[2]),
        )
        assert estimate <= row_count - null_count


def test_approx_key_cardinality_counts_empty_string_but_not_null(spark, source):
    profile_df = estimates.approx_key_cardinality(spark, source(claims=[("", None)]))
    assert {
        "claims|claim_id|1|0|1",
        "claims|policy_id|1|1|0",
        "customers|customer_id|0|0|0",
    } <= set(to_sorted_lines(profile_df))


def test_approx_heavy_keys_finds_all_heavy_hitters_and_no_rare_keys(spark, book):
    heavy_keys = estimates.approx_heavy_keys(spark, book).collect()
    for table, key in [
        ("policies", "customer_id"),
        ("premiums", "policy_id"),
        ("claims", "policy_id"),
    ]:
        exact = dict(
            connect_duckdb(book)
            .sql(f"SELECT {key}, count(*) FROM {table} WHERE {key} NOTNULL GROUP BY 1")
            .fetchall()
        )
        non_null_count, reported = sum(exact.values()), {
            row.key_value: row for row in heavy_keys if row.table_name == table
        }
        assert {
            value for value, count in exact.items() if count >= non_null_count / 100
        } <= reported.keys()
        for value, row in reported.items():
            assert exact[value] >= non_null_count / 200
            assert (row.keyed_rows, row.rows_estimate) == (
                non_null_count,
                pytest.approx(exact[value], abs=non_null_count / 400 + 1),
            )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, book):
    amounts_sql = f"""
        SELECT 'premiums' AS name, policy_id, amount FROM {PAID_PREMIUMS_SUBQUERY}
        UNION ALL SELECT 'claims', policy_id, claim_amount FROM claims WHERE decision = 'Approved'
    """
    groups = connect_duckdb(book).sql(
        f"""SELECT name, product, list(amount ORDER BY amount)
        FROM ({amounts_sql}) JOIN {POLICY_SUBQUERY} USING (policy_id) WHERE amount NOTNULL GROUP BY ALL"""
    )
    amounts_by_group = {
        (table, product): values for table, product, values in groups.fetchall()
    }
    quantiles = estimates.approx_amount_quantiles(spark, book).collect()
    assert Counter(row[:2] for row in quantiles) == dict.fromkeys(amounts_by_group, 5)
    for table, product, percentile, count, estimate in quantiles:
        values, tolerance = amounts_by_group[table, product], 0.002 * count + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_stored_sketches_estimate_paying_policies_for_any_trailing_window(
    spark, book, target
):
    def get_expected_counts(months):
        counts = connect_duckdb(book).sql(
            f"""SELECT product, (date_trunc('month', payment_date) + to_months(ago::INT))::DATE,
                       count(*) FILTER (ago = 0) AS payments, count(DISTINCT policy_id) FILTER (ago = 0),
                       count(DISTINCT policy_id)
            FROM (SELECT *, unnest(range({months})) AS ago FROM {PAID_PREMIUMS_SUBQUERY} WHERE payment_date NOTNULL)
            JOIN {POLICY_SUBQUERY} USING (policy_id) GROUP BY ALL HAVING payments > 0"""
        )
        return {
            row[:2]: (row[2], close_to(row[3]), close_to(row[4]))
            for row in counts.fetchall()
        }

    yearly_rows = estimates.approx_paying_policies(spark, book, target).collect()
    assert {row[:2]: row[2:] for row in yearly_rows} == get_expected_counts(12)
    assert all(row.policies_12m >= row.policies_month for row in yearly_rows)
    quarterly_df = estimates.estimate_trailing_payers(
        Warehouse(spark, target).read(estimates.PAYER_SKETCHES_TABLE), months=3
    )
    assert {row[:2]: row[2:] for row in quarterly_df.collect()} == get_expected_counts(
        3
    )


def test_audit_sample_is_stratified_and_extrapolates_to_population_total(spark, book):
    columns = "product, channel, payment_id, policy_id, payment_date, amount"
    population = (
        connect_duckdb(book)
        .sql(
            f"SELECT {columns} FROM {PAID_PREMIUMS_SUBQUERY} LEFT JOIN {POLICY_SUBQUERY} USING (policy_id)"
        )
        .fetchall()
    )
    strata = {}
    for row in population:
        strata.setdefault(row[:2], []).append(float(row[-1] or 0))
    sample = audit_sample(spark, book).collect()

    assert Counter(row[:6] for row in sample) <= Counter(population)
    assert Counter((*row[:2], row.stratum_rows) for row in sample) == {
        (*stratum, len(amounts)): min(50, len(amounts))
        for stratum, amounts in strata.items()
    }
    variance = sum(
        len(a) * (len(a) - 50) * statistics.variance(a) / 50
        for a in strata.values()
        if len(a) > 50
    )
    estimated_total = sum(float(row.amount or 0) * row.sample_weight for row in sample)
    assert estimated_total == pytest.approx(
        sum(map(sum, strata.values())), abs=5 * math.sqrt(variance)
    )


def test_audit_sample_depends_on_seed_but_not_row_order(
    spark, odd_book, reordered_odd_book
):
    sample = to_multiset(audit_sample(spark, odd_book))
    assert to_multiset(audit_sample(spark, reordered_odd_book)) == sample
    assert to_multiset(audit_sample(spark, odd_book, seed=43)) != sample


def test_rule_suggestion_infers_data_dictionary_from_dirty_data(spark, sample_book):
    suggestions_df = materialise(rule_suggestion(spark, sample_book))

    def get_rules(kind):
        return to_sorted_lines(
            suggestions_df.filter(F.col("check_kind") == kind).select(
                "table_name", "rule_name"
            )
        )

    assert get_rules("unique") == [
        "claims|claim_id has no value twice",
        "customers|customer_id has no value twice",
        "policies|policy_id has no value twice",
        "premiums|payment_id has no value twice",
    ]
    assert get_rules("link") == [
        "claims|policy_id is found in policies.policy_id",
        "policies|customer_id is found in customers.customer_id",
        "premiums|policy_id is found in policies.policy_id",
    ]
    assert (
        "policies|status is one of Cancelled, Claimed, In-Force, Lapsed"
        in get_rules("listed")
    )
    assert "premiums|payment_id is written like PAY999999999" in get_rules("format")
    assert "premiums|payment_date lies from 2024-01-01 to 2026-06-30" in get_rules(
        "period"
    )
    assert "premiums|amount is 0.00 where status is Missed" in get_rules("dependency")
    assert as_custom_rules(suggestions_df).count() > 40


@pytest.mark.parametrize(
    "book, least_conforming, kinds",
    [
        ("sample_book", 0.95, {"filled", "unique", "listed", "length", "range"}),
        ("odd_book", 0.75, {"filled", "listed", "range"}),
    ],
    indirect=["book"],
)
def test_suggestions_run_as_custom_rules_match_predicted_failure_counts(
    spark, book, least_conforming, kinds
):
    suggestions_df = materialise(rule_suggestion(spark, book, least_conforming))
    results_df = run_custom_rules(
        read_book(spark, book), as_custom_rules(suggestions_df)
    )
    rule_id = F.concat_ws("_", "table_name", "column_name", "check_kind")
    runnable_df = suggestions_df.filter(
        F.col("check_kind").isin("filled", "unique", "listed", "length", "range")
    )
    assert set(to_sorted_lines(runnable_df.select("check_kind"))) == kinds
    assert to_multiset(results_df.select("rule_id", *COUNT_COLUMNS)) == to_multiset(
        runnable_df.select(rule_id, *COUNT_COLUMNS)
    )


def test_empty_book_produces_no_suggestions(spark, empty_book):
    assert rule_suggestion(spark, empty_book).isEmpty()


@pytest.fixture
def many_serials(spark):
    serial = F.when(F.col("id") % 100 > 0, F.format_string("S%06d", "id"))
    return spark.range(700_000).select(
        serial.alias("serial"), (F.col("id") % 2).alias("side")
    )


def assert_serials_repartitioned_before_count(plan):
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning(serial" in line
    ]
    assert len(shuffles) == 1 and "REPARTITION_BY_NUM" in shuffles[0]


def test_exact_profile_repartitions_high_cardinality_column_to_limit_memory(
    many_serials,
):
    profile_df = exact_profile(many_serials)
    assert_serials_repartitioned_before_count(get_physical_plan(profile_df))
    assert to_sorted_lines(profile_df) == [
        "serial|700000|7000|693000|S000001|S699999|S000001|1",
        "side|700000|0|2|0|1|0|350000",
    ]


def test_suggest_rules_repartitions_high_cardinality_column_to_limit_memory(
    many_serials,
):
    with recorded_plans() as plans:
        suggestions_df = suggest_rules({"parts": many_serials})
    assert_serials_repartitioned_before_count(plans[0])
    serial_rules = to_sorted_lines(
        suggestions_df.filter("column_name = 'serial'").select(
            "check_kind", *COUNT_COLUMNS
        )
    )
    assert serial_rules == [
        "filled|700000|7000",
        "format|700000|0",
        "length|700000|0",
        "unique|700000|6999",
    ]
