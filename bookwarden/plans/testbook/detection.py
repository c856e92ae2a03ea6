"""Verify against the real book that each rule detects its corresponding injected defect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.operators.checks import UniqueCheck
from bookwarden.operators.corruption import (
    INJECTED_DEFECTS_COLUMN,
    Defect,
    Duplication,
    inject_defects,
    select_defect_candidates,
)
from bookwarden.operators.rules import Rule, count_failures, evaluate
from bookwarden.operators.stacking import union_with_source
from bookwarden.plans.controls.validation import filter_valid_rows, with_disposition
from bookwarden.plans.quality.catalogue import get_standard_rules
from bookwarden.plans.testbook.defects import DEFECTS
from bookwarden.plans.testbook.generators import DEFAULT_SEED
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.dictionary import BOOK_SCHEMAS, VALUATION_DATE
from bookwarden.sources.scratch import materialise


def drop_failing_rows(book: Book, rules: Sequence[Rule]) -> Book:
    """Return a copy of the book without rows that fail any rule, cascading the removal to their child rows."""
    clean_book = {}
    for table in BOOK_SCHEMAS:
        clean_book[table] = materialise(
            filter_valid_rows(with_disposition(table, book[table], rules, clean_book))
        )
    return clean_book


def _unmodified_rows_pass(
    rule: Rule, defects: Sequence[Defect], baseline_failures: int
) -> bool:
    """Return whether unmodified rows are guaranteed to pass the rule after the defect is injected.

    This holds if all rows passed before, as a row's result depends only on the row and its clean parents. Uniqueness is
    the exception: an edited or new key may collide with any row, whereas a duplicate collides only with its original.
    """
    if baseline_failures or rule.scope is not None or len(defects) != 1:
        return False
    return not isinstance(rule.check, UniqueCheck) or isinstance(
        defects[0], Duplication
    )


def build_detection_report(
    clean_book: Book, rules: Sequence[Rule], seed: int
) -> DataFrame:
    """Count each rule's baseline failures, rows with an injected defect, and failures after injection.

    Each rule is evaluated once on its full table. After injection, it is re-evaluated on the rows that could now fail.
    """
    baseline = {
        counts.rule_id: counts for counts in count_failures(clean_book, rules).collect()
    }
    results = {}
    for rule in rules:
        defects = [
            defect for defect in DEFECTS[rule.table] if defect.label == rule.rule_id
        ]
        df, counts = clean_book[rule.table], baseline[rule.rule_id]
        if _unmodified_rows_pass(rule, defects, counts.records_failed):
            df = select_defect_candidates(df, defects[0], seed)
        results[rule.rule_id] = evaluate(
            inject_defects(df, defects, seed), [rule], clean_book
        ).agg(
            F.lit(counts.records_checked).cast("long").alias("clean_rows"),
            F.lit(counts.records_failed).cast("long").alias("failed_before"),
            F.count_if(F.col(INJECTED_DEFECTS_COLUMN) != "").alias("planted"),
            F.count_if(rule.failed).alias("detected"),
        )
    return union_with_source(results, "rule_id")


def inject_and_detect(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Clean a copy of the book, inject each defect in isolation and count the failures its rule detects.

    A tripled claim may still be within its sum assured, so that rule can correctly flag fewer rows than were modified.
    """
    rules = get_standard_rules(VALUATION_DATE)
    return build_detection_report(
        drop_failing_rows(read_book(spark, source), rules), rules, seed
    )
