"""Candidate data quality rules inferred from the book, for analysts to review and add to the custom rules table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label
from bookwarden.functions.money import MONEY
from bookwarden.operators.suggestion import SuggestionThresholds, suggest_rules
from bookwarden.plans.quality.scorecard import COUNT_COLUMNS, pass_rate
from bookwarden.sources.book import Book, read_book
from bookwarden.sources.dictionary import CUSTOM_RULES

_KINDS_BY_DIMENSION = {
    "Completeness": ("filled",),
    "Uniqueness": ("unique",),
    "Validity": ("listed", "format", "length", "range", "period"),
    "Consistency": ("link", "dependency"),
}
_CUSTOM_RULE_KINDS = ("filled", "unique", "listed", "length", "range")


def build_candidate_rules(
    book: Book, thresholds: SuggestionThresholds = SuggestionThresholds()
) -> DataFrame:
    """Return candidate rules in scorecard format, with bounds as strings and allowed values as JSON."""
    dimension = first_matching_label(
        {
            name: F.col("check_kind").isin(*kinds)
            for name, kinds in _KINDS_BY_DIMENSION.items()
        }
    )
    return suggest_rules(book, thresholds).select(
        "table_name",
        "column_name",
        "check_kind",
        F.concat_ws(" ", "column_name", "expectation").alias("rule_name"),
        dimension.alias("dimension"),
        F.col("low").alias("low_bound"),
        F.col("high").alias("high_bound"),
        F.to_json("allowed").alias("allowed_values"),
        *COUNT_COLUMNS,
        pass_rate(),
    )


def as_custom_rules(candidates: DataFrame, severity: str = "Medium") -> DataFrame:
    """Convert the candidates that ``dq_custom_rules`` supports to the custom rules table schema."""
    rule_columns = {
        "rule_id": F.concat_ws("_", "table_name", "column_name", "check_kind"),
        "severity": F.lit(severity),
        "low_bound": F.col("low_bound").try_cast(MONEY),
        "high_bound": F.col("high_bound").try_cast(MONEY),
        "allowed_values": F.from_json("allowed_values", "array<string>"),
    }
    supported_rules = candidates.filter(F.col("check_kind").isin(*_CUSTOM_RULE_KINDS))
    return supported_rules.withColumns(rule_columns).select(CUSTOM_RULES.names)


def rule_suggestion(
    spark: SparkSession,
    source: str,
    least_conforming: float = SuggestionThresholds.least_conforming,
    least_value_share: float = SuggestionThresholds.least_value_share,
    most_listed_values: int = SuggestionThresholds.most_listed_values,
    range_tail: float = SuggestionThresholds.range_tail,
    least_rows: int = SuggestionThresholds.least_rows,
) -> DataFrame:
    """Infer allowed values, ranges, formats, unique keys, foreign keys and dependencies that nearly all rows satisfy."""
    thresholds = SuggestionThresholds(
        least_conforming, least_value_share, most_listed_values, range_tail, least_rows
    )
    return build_candidate_rules(read_book(spark, source), thresholds)
