import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from bookwarden.crosscheck import render_sql
from bookwarden.functions.conditions import any_of
from bookwarden.operators.rules import count_failures
from bookwarden.plans.loading.book_tables import exceeds_max_length
from bookwarden.plans.quality.catalogue import get_standard_rule, get_standard_rules
from bookwarden.plans.quality.scorecard import dq_scorecard
from bookwarden.plans.testbook import defects, generators, single_defects
from bookwarden.plans.testbook.detection import inject_and_detect
from bookwarden.plans.testbook.generation import book_generate, generate_book
from bookwarden.sources import dictionary
from bookwarden.sources.book import read_book, read_table
from bookwarden.sources.warehouse import Warehouse
from tests.support import to_multiset, connect_duckdb, to_sorted_lines, stopping_at

INJECTED_DEFECT_COUNTS = dict(
    zip(
        (rule.rule_id for rule in get_standard_rules()),
        (15, 20, 18, 10, 15, 1, 12, 18, 8, 30),
    )
)

# Maps each job to its rule ID, the column it modifies (None if it adds rows) and a predicate the affected rows satisfy.
SINGLE_DEFECTS = {
    single_defects.inject_null_cover: ("DQ01", "sum_assured", "sum_assured IS NULL"),
    single_defects.inject_null_gender: ("DQ02", "gender", "gender IS NULL"),
    single_defects.inject_negative_premium: (
        "DQ03",
        "monthly_premium",
        "status = 'Cancelled' AND monthly_premium <= 0",
    ),
    single_defects.inject_future_start: (
        "DQ04",
        "start_date",
        "start_date = '2027-03-01'",
    ),
    single_defects.inject_bad_birth_date: (
        "DQ05",
        "date_of_birth",
        "date_of_birth = '2030-01-01'",
    ),
    single_defects.inject_duplicate: ("DQ06", None, "policy_id IS NOT NULL"),
    single_defects.inject_orphans: (
        "DQ07",
        None,
        "policy_id LIKE 'P9000__' AND customer_id = 'C99999'",
    ),
    single_defects.inject_bad_province: (
        "DQ08",
        "province",
        "province IN ('Unknown', 'XX', 'Gautng', 'Cape Town')",
    ),
    single_defects.inject_overclaim: (
        "DQ09",
        "claim_amount",
        "claim_amount % 0.03 = 0",
    ),
    single_defects.inject_payment_mismatch: (
        "DQ10",
        "amount",
        "status = 'Paid' AND amount >= 150",
    ),
}


@pytest.fixture(scope="module")
def clean(spark):
    return generate_book(spark, customers=15_000, policies=20_000, seed=42)


def make_uniform_weights(values):
    return dict.fromkeys(values, 1)


@pytest.mark.parametrize(
    "table, value, weights",
    [
        ("customers", "gender", make_uniform_weights(dictionary.GENDERS)),
        ("customers", "smoker_status", {"Non-Smoker": 3, "Smoker": 1}),
        ("customers", "province", make_uniform_weights(dictionary.PROVINCES)),
        (
            "policies",
            "product || channel",
            make_uniform_weights(
                a + b for a in dictionary.PRODUCTS for b in dictionary.CHANNELS
            ),
        ),
        (
            "policies",
            "status",
            {"In-Force": 70, "Lapsed": 18, "Cancelled": 7, "Claimed": 5},
        ),
        ("policies", "payment_frequency", {"Monthly": 3, "Annual": 1}),
        (
            "policies",
            "ROUND(10000 * monthly_premium / sum_assured, 2)",
            make_uniform_weights(range(5, 16)),
        ),
        ("premiums", "status || (amount = 0)", {"Paidfalse": 92, "Missedtrue": 8}),
        ("claims", "claim_type", make_uniform_weights(dictionary.CLAIM_TYPES)),
        ("claims", "decision", {"Approved": 750, "Repudiated": 225, "Pending": 25}),
    ],
)
def test_generated_values_match_expected_distribution(clean, table, value, weights):
    counts = dict(clean[table].groupBy(F.expr(value)).count().collect())
    assert counts.keys() == weights.keys()
    row_count = sum(counts.values())
    for category, weight in weights.items():
        proportion = weight / sum(weights.values())
        assert counts[category] == pytest.approx(
            row_count * proportion,
            abs=5 * math.sqrt(row_count * proportion * (1 - proportion)),
        )


@pytest.mark.parametrize(
    "table, column, low, high",
    [
        ("customers", "date_of_birth", date(1950, 7, 2), date(2008, 7, 1)),
        ("policies", "start_date", date(2016, 1, 1), date(2026, 6, 1)),
        ("policies", "sum_assured", 20_000, 1_999_999),
        ("premiums", "payment_date", date(2024, 1, 1), date(2026, 6, 30)),
        ("claims", "claim_date", date(2024, 1, 1), date(2026, 6, 30)),
    ],
)
def test_generated_values_span_expected_range(clean, table, column, low, high):
    min_value, max_value = clean[table].agg(F.min(column), F.max(column)).first()
    assert low <= min_value and max_value <= high
    assert (max_value - min_value) * 100 > (high - low) * 98


def test_generated_book_passes_all_rules_with_unique_keys_and_valid_lengths(clean):
    assert (
        to_sorted_lines(
            count_failures(clean, get_standard_rules()).select("records_failed")
        )
        == ["0"] * 10
    )
    for table, df in clean.items():
        key = dictionary.PRIMARY_KEYS[table]
        is_too_long = any_of(exceeds_max_length(table).values())
        assert to_sorted_lines(
            df.agg(F.count("*") - F.count_distinct(key), F.count_if(is_too_long))
        ) == ["0|0"]


def test_payment_count_per_policy_is_independent_of_seed(spark, sample_book):
    seed1_df, seed2_df = (
        generators.gen_premiums(spark, sample_book, seed) for seed in (1, 2)
    )
    counts = to_multiset(seed1_df.select("policy_id"))
    assert counts == to_multiset(seed2_df.select("policy_id"))
    assert set(counts.values()) == set(range(12, 49))
    assert to_multiset(seed1_df) != to_multiset(seed2_df)


@pytest.mark.parametrize(
    "job, condition",
    [
        (generators.gen_premiums, "status != 'Cancelled'"),
        (generators.gen_claims, "status = 'Claimed'"),
    ],
)
def test_child_rows_are_generated_from_deduplicated_policies_and_have_unique_ids(
    spark, odd_book, job, condition
):
    generated_df = job(spark, odd_book)
    dedup_sql = "SELECT DISTINCT ON (policy_id) * FROM policies WHERE policy_id IS NOT NULL ORDER BY ALL"
    expected = (
        connect_duckdb(odd_book)
        .sql(f"SELECT policy_id FROM ({dedup_sql}) WHERE {condition}")
        .fetchall()
    )
    assert set(to_multiset(generated_df.select("policy_id"))) == set(expected)
    assert set(to_multiset(generated_df.select(generated_df.columns[0])).values()) == {
        1
    }


@pytest.mark.parametrize(
    "job",
    [
        generators.gen_customers,
        generators.gen_policies,
        generators.gen_premiums,
        generators.gen_claims,
        defects.inject_policy_defects,
        defects.inject_customer_defects,
        defects.inject_amount_defects,
    ],
    ids=lambda job: job.__name__,
)
def test_seeded_output_is_independent_of_input_order_and_partitioning(
    spark, odd_book, reordered_odd_book, job
):
    assert to_multiset(job(spark, odd_book)) == to_multiset(
        job(spark, reordered_odd_book)
    )


@pytest.mark.parametrize("job", SINGLE_DEFECTS, ids=lambda job: job.__name__)
def test_injected_defect_affects_only_target_rows_and_column(spark, odd_book, job):
    rule_id, column, predicate = SINGLE_DEFECTS[job]
    before_df = read_table(spark, odd_book, get_standard_rule(rule_id).table)
    after_df = job(spark, odd_book)
    affected_df = after_df.filter(F.col("planted") == rule_id)
    unaffected_df = after_df.filter("planted = ''").drop("planted")
    assert to_sorted_lines(
        affected_df.selectExpr("COUNT(*)", f"BOOL_AND({predicate})")
    ) == [f"{INJECTED_DEFECT_COUNTS[rule_id]}|True"]
    if column:
        assert to_multiset(unaffected_df) <= to_multiset(before_df)
        assert to_multiset(after_df.drop(column, "planted")) == to_multiset(
            before_df.drop(column)
        )
    else:
        assert to_multiset(unaffected_df) == to_multiset(before_df)


def test_defect_injection_counts_duplicate_rows_individually(spark, source):
    corrupted_df = defects.inject_customer_defects(
        spark, source(files_per_table=3, customers=[(None, None, "F")] * 50)
    )
    counts = Counter(
        label
        for (labels,) in to_multiset(corrupted_df.select("planted")).elements()
        for label in labels.split(",")
    )
    assert (counts["DQ02"], counts["DQ05"], counts["DQ08"], corrupted_df.count()) == (
        20,
        15,
        18,
        50,
    )


def test_defect_injection_modifies_all_rows_of_small_table_before_adding_duplicate(
    spark, worked_book
):
    corrupted_df = defects.inject_policy_defects(spark, worked_book)
    assert to_sorted_lines(corrupted_df.groupBy("planted").count()) == [
        "DQ01,DQ03,DQ04|1",
        "DQ01,DQ04|7",
        "DQ06|1",
        "DQ07|12",
    ]
    assert (
        "P1|C1|Life Cover|Broker|In-Force|2027-03-01||100.00|Monthly|DQ06"
        in to_sorted_lines(corrupted_df)
    )


def test_inflating_maximum_amounts_does_not_overflow(spark, source):
    book = source(
        claims=[
            {"claim_id": "L1", "claim_amount": "999999999999.99"},
            {"claim_id": "L2"},
        ],
        premiums=[
            ("Y1", None, None, "999999999999.99", "Paid"),
            ("Y2", None, None, "1", "paid"),
        ],
    )
    assert to_sorted_lines(defects.inject_amount_defects(spark, book)) == [
        "claims|L1|999999999999.99|2999999999999.97|DQ09",
        "claims|L2|||DQ09",
        "premiums|Y1|999999999999.99|1000000000249.99|DQ10",
        "premiums|Y2|1.00|1.00|",
    ]


def test_generated_warehouse_fails_only_on_injected_defects(spark, sample_book, target):
    with stopping_at("dw.claims"):
        book_generate(spark, sample_book, target)
    assert not Warehouse(spark, target).numbers("dw.policies")
    uncommitted_policies = to_multiset(
        spark.read.parquet(*Warehouse(spark, target).superseded("dw.policies"))
    )
    counts = {
        row.table_name: row
        for row in book_generate(spark, sample_book, target).collect()
    }

    source_tables = read_book(spark, sample_book)
    assert counts["customers"][1:] == (source_tables["customers"].count(), None)
    assert counts["policies"][1:] == (source_tables["policies"].count() + 13, None)
    assert counts["claims"].row_count == counts["claims"].source_policies
    assert counts["premiums"].row_count == pytest.approx(
        30 * counts["premiums"].source_policies, rel=0.05
    )
    assert to_multiset(spark.table("dw.policies")) == uncommitted_policies
    assert {
        table: spark.table(f"dw.{table}").schema for table in source_tables
    } == dictionary.BOOK_SCHEMAS
    assert spark.table("dq.results").isEmpty()

    failures = dict(
        dq_scorecard(spark, target, target)
        .select("rule_id", "records_failed")
        .collect()
    )
    assert 0 < failures["DQ09"] <= INJECTED_DEFECT_COUNTS["DQ09"]
    assert failures == INJECTED_DEFECT_COUNTS | {"DQ09": failures["DQ09"]}


def test_each_rule_detects_its_injected_defects_in_cleaned_book(spark, sample_book):
    report = {
        row.rule_id: row for row in inject_and_detect(spark, sample_book).collect()
    }
    assert {
        rule_id: row.planted for rule_id, row in report.items()
    } == INJECTED_DEFECT_COUNTS
    assert {row.failed_before for row in report.values()} == {0}
    assert report.pop("DQ09").detected <= INJECTED_DEFECT_COUNTS["DQ09"]
    assert all(row.detected == row.planted for row in report.values())


@pytest.mark.usefixtures("large_table_plans")
def test_cleaning_edge_case_book_keeps_exactly_the_valid_rows(spark, odd_book):
    clean_row_counts = dict(
        connect_duckdb(odd_book)
        .sql(render_sql("plans/testbook/clean_row_counts"))
        .fetchall()
    )
    report = inject_and_detect(spark, odd_book).collect()
    expected = {
        rule.rule_id: (clean_row_counts[rule.table], 0) for rule in get_standard_rules()
    }
    assert {
        row.rule_id: (row.clean_rows, row.failed_before) for row in report
    } == expected
    assert all(
        row.detected <= row.planted <= INJECTED_DEFECT_COUNTS[row.rule_id]
        for row in report
    )
