"""Compare defect detection on candidate rows with detection on full tables. The edge-case book is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from bookwarden.operators import checks
from bookwarden.operators.corruption import (
    INJECTED_DEFECTS_COLUMN,
    Addition,
    Duplication,
    Edit,
    inject_defects,
    select_defect_candidates,
)
from bookwarden.operators.rules import evaluate
from bookwarden.plans.quality.catalogue import get_standard_rule, get_standard_rules
from bookwarden.plans.testbook.defects import DEFECTS
from bookwarden.plans.testbook.detection import (
    drop_failing_rows,
    build_detection_report,
    inject_and_detect,
)
from bookwarden.sources.book import read_book, create_literal_df
from tests.support import to_multiset, to_sorted_lines, get_physical_plan

SEED = 3


def assert_matches_full_copy_evaluation(book, rules):
    report = {
        row.rule_id: (row.planted, row.detected)
        for row in build_detection_report(book, rules, SEED).collect()
    }
    for rule in rules:
        defects = [
            defect for defect in DEFECTS[rule.table] if defect.label == rule.rule_id
        ]
        evaluated_df = evaluate(
            inject_defects(book[rule.table], defects, SEED), [rule], book
        )
        assert (
            report[rule.rule_id]
            == evaluated_df.agg(
                F.count_if(F.col(INJECTED_DEFECTS_COLUMN) != ""),
                F.count_if(rule.failed),
            ).first()
        )


def test_detection_plan_scans_only_parent_tables(spark, sample_book):
    plan = get_physical_plan(inject_and_detect(spark, sample_book))
    assert plan.count("FileScan") == sum(
        isinstance(rule.check, checks.ParentCheck) for rule in get_standard_rules()
    )


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("is_cleaned", [True, False])
def test_detection_counts_match_full_table_evaluation(spark, odd_book, is_cleaned):
    book = read_book(spark, odd_book)
    rules = get_standard_rules()
    assert_matches_full_copy_evaluation(
        drop_failing_rows(book, rules) if is_cleaned else book, rules
    )


def test_unmodified_rows_are_reevaluated_when_they_may_fail(spark, source):
    sums_assured = [None, *map(str, range(1, 200))]
    book = read_book(
        spark,
        source(
            policies=[
                {"policy_id": f"P{amount}", "sum_assured": amount}
                for amount in sums_assured
            ]
        ),
    )
    rule = get_standard_rule("DQ01")
    assert_matches_full_copy_evaluation(
        book, [replace(rule, check=checks.unique("sum_assured"))]
    )
    assert_matches_full_copy_evaluation(
        book, [replace(rule, scope=F.col("sum_assured") > 0)]
    )


def test_empty_book_reports_only_inserted_policies(spark, empty_book):
    report_df = inject_and_detect(spark, empty_book)
    assert to_sorted_lines(report_df) == [
        f"DQ{rule_number:02}|0|0|" + ("12|12" if rule_number == 7 else "0|0")
        for rule_number in range(1, 11)
    ]


@pytest.mark.parametrize(
    "defect",
    [
        Edit(
            "some", 6, "text", lambda _, draws: draws.choice("wrong", ["x", "y", "z"])
        ),
        Edit("too few", 20, "text", lambda *_: F.lit("x"), among="key = 1"),
        Edit("none", 3, "text", lambda *_: F.lit("x"), among="key > 9"),
        Duplication("copied", 5),
        Addition("added", [(7, "x")]),
    ],
    ids=lambda defect: defect.label,
)
def test_defect_affects_same_rows_in_candidates_and_full_table(spark, defect):
    records = [(key, text) for key in (None, 1, 2) for text in (None, "", "a")] * 4
    source_df = create_literal_df(spark, records, "key long, text string")
    full_df, candidates_df = (
        inject_defects(df, [defect], SEED)
        for df in (source_df, select_defect_candidates(source_df, defect, SEED))
    )
    assert to_multiset(
        candidates_df.filter(F.col(INJECTED_DEFECTS_COLUMN) != "")
    ) == to_multiset(full_df.filter(F.col(INJECTED_DEFECTS_COLUMN) != ""))
