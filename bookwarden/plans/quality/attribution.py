"""Attribute rule failures to control points (business process steps) and sales channels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.money import percent
from bookwarden.operators.rules import (
    Rule,
    evaluate,
    parent_struct,
    rules_for_table,
    count_rule_results,
)
from bookwarden.operators.stacking import union_by_name
from bookwarden.plans.quality.catalogue import get_standard_rules
from bookwarden.plans.quality.row_flags import get_failing_rows
from bookwarden.plans.quality.scorecard import COUNT_COLUMNS
from bookwarden.sources.book import Book, read_with_schema_check, create_literal_df
from bookwarden.sources.scratch import materialise

_GROUP_COLUMNS = ("control_point", "dimension", "severity")


def failures_by_control_point(book: Book, rules: Sequence[Rule]) -> DataFrame:
    """Count rule failures and failing rows by control point, dimension and severity, with all subtotals.

    Rows are pre-aggregated by failure pattern (the set of rules they fail). The rule catalogue bounds the number of
    patterns, so each row can be counted once per subtotal without a distinct count over the book.
    """
    patterns = union_by_name(
        df.select("failed_rules") for df in get_failing_rows(book, rules).values()
    )
    rule_patterns = (
        patterns.groupBy("failed_rules")
        .agg(F.count("*").alias("rows"))
        .select(
            F.struct("*").alias("pattern"),
            F.explode(F.split("failed_rules", ",")).alias("rule_id"),
        )
    )
    rule_metadata = [
        (rule.rule_id, rule.tags["control_point"], rule.dimension, rule.severity)
        for rule in rules
    ]
    catalogue = create_literal_df(
        rule_patterns.sparkSession,
        rule_metadata,
        ", ".join(f"{name} string" for name in ("rule_id", *_GROUP_COLUMNS)),
    )
    zero = F.lit(0).cast("long")
    return (
        catalogue.join(rule_patterns, "rule_id", "left")
        .cube(*_GROUP_COLUMNS)
        .agg(
            F.size(F.collect_set("rule_id")).cast("long").alias("rule_count"),
            F.coalesce(F.sum("pattern.rows"), zero).alias("rule_failures"),
            F.aggregate(
                F.collect_set("pattern"),
                zero,
                lambda acc, pattern: acc + pattern["rows"],
            ).alias("rows_failed"),
        )
        .fillna("ALL", _GROUP_COLUMNS)
    )


def failures_by_channel(book: Book, rules: Sequence[Rule]) -> DataFrame:
    """Return counts per rule and channel, with the channel's failure rate and share of the rule's failures."""
    table_counts = []
    for table in ("policies", "premiums", "claims"):
        table_rules = rules_for_table(table, rules)
        if table == "policies":
            evaluated = evaluate(book[table], table_rules, book)
        else:
            evaluated = evaluate(
                book[table], table_rules, book, parent_columns=["channel"]
            )
            evaluated = evaluated.withColumn(
                "channel", parent_struct("policies", "policy_id")["channel"]
            )
        table_counts.append(count_rule_results(evaluated, table_rules, by=["channel"]))
    counts = materialise(
        union_by_name(table_counts).select("rule_id", "channel", *COUNT_COLUMNS)
    )
    rule_totals = counts.groupBy("rule_id").agg(
        F.sum("records_failed").alias("rule_failures")
    )
    return counts.join(F.broadcast(rule_totals), "rule_id").select(
        *counts.columns,
        percent("records_failed", "records_checked").alias("failure_pct"),
        percent("records_failed", "rule_failures").alias("share_pct"),
    )


def dq_by_control_point(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Report standard rule failures by control point, dimension and severity, with all subtotals."""
    return failures_by_control_point(
        read_with_schema_check(spark, source), get_standard_rules(as_of)
    )


def dq_failure_origins(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Report each rule's failures by sales channel. Premiums and claims inherit their policy's channel."""
    return failures_by_channel(
        read_with_schema_check(spark, source), get_standard_rules(as_of)
    )
