"""Flag each record with the rules it fails so it can be sent back for correction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label
from bookwarden.operators.rules import (
    Rule,
    evaluate,
    failed_any,
    failed_rule_ids,
    rules_for_table,
)
from bookwarden.operators.stacking import union_with_source
from bookwarden.plans.quality.catalogue import (
    SEVERITIES,
    get_standard_rules,
    filter_by_severity,
)
from bookwarden.sources.book import Book, read_with_schema_check, store_book
from bookwarden.sources.dictionary import PRIMARY_KEYS
from bookwarden.sources.warehouse import Warehouse

CORRECTION_NAMESPACE = "correction"


def get_failing_rows(book: Book, rules: Sequence[Rule]) -> dict[str, DataFrame]:
    """Return each table's failing rows with all original columns plus ``failed_rules`` and ``worst_severity``."""
    failing_by_table = {}
    for table, df in book.items():
        table_rules = rules_for_table(table, rules)
        worst_severity = first_matching_label(
            {
                severity: failed_any(filter_by_severity(table_rules, severity))
                for severity in SEVERITIES
            }
        )
        failing_by_table[table] = (
            evaluate(df, table_rules, book)
            .filter(failed_any(table_rules))
            .select(
                *df.columns,
                failed_rule_ids(table_rules).alias("failed_rules"),
                worst_severity.alias("worst_severity"),
            )
        )
    return failing_by_table


def dq_row_flags(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write failing records to ``correction.<table>`` and return their IDs, failed rules and worst severity."""
    failing_by_table = get_failing_rows(
        read_with_schema_check(spark, source), get_standard_rules(as_of)
    )
    stored_tables = store_book(
        Warehouse(spark, target), failing_by_table, CORRECTION_NAMESPACE
    )
    return union_with_source(
        {
            table: df.select(
                F.col(PRIMARY_KEYS[table]).alias("record_id"),
                "failed_rules",
                "worst_severity",
            )
            for table, df in stored_tables.items()
        }
    )
