"""Run user-defined rules from a configuration table, so checks can be added without code changes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DecimalType, StringType

from bookwarden.operators import checks
from bookwarden.operators.rules import Rule, count_failures
from bookwarden.operators.stacking import union_by_name
from bookwarden.plans.quality.scorecard import COUNT_COLUMNS, pass_or_fail
from bookwarden.sources.book import (
    Book,
    read_with_schema_check,
    read_table,
    create_literal_df,
)
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse

CUSTOM_RESULTS_TABLE = "dq.custom_results"

# Each rule adds expressions to the query plan, so rules are batched to limit the plan size.
_RULES_PER_BATCH = 200
_RESULT_SCHEMA = "rule_id string, severity string, records_checked long, records_failed long, result string"


def _parse_check(row: Row, book: Book) -> checks.Check | None:
    """Parse a row into a check. Return None for an unknown table, column or kind, or an unsupported column type."""
    if (
        row.table_name not in book
        or row.column_name not in book[row.table_name].columns
    ):
        return None
    column = row.column_name
    match row.check_kind, book[row.table_name].schema[column].dataType:
        case "filled", _:
            return checks.filled(column)
        case "unique", _:
            return checks.unique(column)
        case "range", DecimalType():
            return checks.in_range(column, row.low_bound, row.high_bound)
        case "length", StringType():
            return checks.length_in_range(column, row.low_bound, row.high_bound)
        case "listed", StringType():
            return checks.listed(column, row.allowed_values or [])
    return None


def run_custom_rules(book: Book, definitions: DataFrame) -> DataFrame:
    """Return one result per rule definition. Rules that cannot run are marked INVALID without blocking the rest."""
    spark = definitions.sparkSession
    batches = batched(
        definitions.orderBy("table_name").toLocalIterator(), _RULES_PER_BATCH
    )
    results = [materialise(_run_rule_batch(spark, book, batch)) for batch in batches]
    return union_by_name([create_literal_df(spark, [], _RESULT_SCHEMA), *results])


def _run_rule_batch(
    spark: SparkSession, book: Book, definitions: Sequence[Row]
) -> DataFrame:
    rules, invalid_results = [], []
    for row in definitions:
        if check := _parse_check(row, book):
            rules.append(
                Rule(
                    row.rule_id,
                    row.rule_name,
                    row.dimension,
                    row.severity,
                    row.table_name,
                    check,
                )
            )
        else:
            invalid_results.append((row.rule_id, row.severity, None, None, "INVALID"))
    valid_results = (
        [
            count_failures(book, rules).select(
                "rule_id", "severity", *COUNT_COLUMNS, pass_or_fail()
            )
        ]
        if rules
        else []
    )
    return union_by_name(
        [create_literal_df(spark, invalid_results, _RESULT_SCHEMA), *valid_results]
    )


def dq_custom_rules(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the rules in the ``custom_rules`` table against the book and store the results."""
    results = run_custom_rules(
        read_with_schema_check(spark, source), read_table(spark, source, "custom_rules")
    )
    return Warehouse(spark, target).replace(CUSTOM_RESULTS_TABLE, results)
