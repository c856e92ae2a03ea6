"""Test load comparison on synthetic datasets too large for a single task."""

from threading import get_ident
from unittest.mock import patch

import pytest

from bookwarden.plans.audit.load_comparison import book_reconciliation, compare_rows
from bookwarden.plans.metrics.views import figures
from bookwarden.sources.book import create_literal_df
from tests.support import to_sorted_lines, get_physical_plan, recorded_plans

pytestmark = pytest.mark.usefixtures("large_table_plans")

UNCHANGED_ROW_COUNT = 260_000


def load(spark, *extra_rows):
    unchanged_df = spark.range(UNCHANGED_ROW_COUNT).selectExpr(
        "concat('R', id) AS key", "'plain' AS text"
    )
    return unchanged_df.union(
        create_literal_df(spark, extra_rows, "key string, text string")
    )


def test_large_loads_are_shuffled_before_any_aggregation(spark):
    with recorded_plans() as plans:
        compare_rows(load(spark), load(spark), "key")
    after_shuffle, before_shuffle = plans[0].split("Exchange")
    assert "Aggregate" in after_shuffle
    assert "Aggregate" not in before_shuffle


def test_large_load_diff_handles_nulls_empty_strings_and_duplicates(spark):
    prior_df = load(
        spark,
        (None, None),
        (None, None),
        (None, "a"),
        ("A", None),
        ("B", "b"),
        ("B", "b"),
        ("", "c"),
    )
    current_df = load(
        spark,
        (None, None),
        ("a", None),
        ("A", ""),
        ("A", ""),
        ("B", "b"),
        ("", "c "),
        (None, "d"),
    )
    unchanged_df, changed_df = compare_rows(prior_df, current_df, "key")
    assert to_sorted_lines(unchanged_df.groupBy("text").count()) == [
        "b|1",
        f"plain|{UNCHANGED_ROW_COUNT}",
        "|1",
    ]
    assert to_sorted_lines(changed_df.fillna("null")) == [
        "A|null|prior|altered",
        "A||current|altered",
        "A||current|altered",
        "B|b|prior|removed",
        "a|null|current|added",
        "null|a|prior|removed",
        "null|d|current|added",
        "null|null|prior|removed",
        "|c |current|altered",
        "|c|prior|altered",
    ]


def test_unchanged_rows_are_read_in_one_scan_unless_heavily_duplicated(spark):
    unchanged_df, _ = compare_rows(load(spark), load(spark), "key")
    assert get_physical_plan(unchanged_df).count("FileScan") == 1
    assert "Exchange" not in get_physical_plan(unchanged_df)

    prior_df, current_df = (
        spark.range(row_count).selectExpr("'A' AS key")
        for row_count in (250_001, 400_000)
    )
    unchanged_df, changed_df = compare_rows(prior_df, current_df, "key")
    assert unchanged_df.count() == 250_001
    assert to_sorted_lines(changed_df.groupBy(*changed_df.columns).count()) == [
        "A|current|added|149999"
    ]


def test_metrics_for_all_four_books_are_computed_sequentially_even_when_empty(
    spark, empty_book
):
    thread_ids = []

    def figures_spy(views):
        thread_ids.append(get_ident())
        return figures(views)

    with patch("bookwarden.plans.audit.load_comparison.figures", figures_spy):
        effects_df = book_reconciliation(spark, empty_book)
    assert thread_ids == [get_ident()] * 4
    assert (
        to_sorted_lines(
            effects_df.filter("measure = 'row_count'").selectExpr("int(current_value)")
        )
        == ["0"] * 4
    )
