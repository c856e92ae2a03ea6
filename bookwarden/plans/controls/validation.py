"""Build the validated book from records that pass the blocking rules and whose parent record is also validated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label
from bookwarden.functions.money import MONEY
from bookwarden.operators import checks
from bookwarden.operators.rules import Rule, evaluate, failed_any, rules_for_table
from bookwarden.operators.skew import fits_broadcast
from bookwarden.operators.stacking import union_by_name, union_with_source
from bookwarden.plans.controls.capture import BLOCKING_SEVERITIES
from bookwarden.plans.quality.catalogue import get_standard_rules, filter_by_severity
from bookwarden.sources.book import Book, read_with_schema_check
from bookwarden.sources.dictionary import AMOUNT_COLUMNS, BOOK_SCHEMAS, PARENT_TABLES
from bookwarden.sources.scratch import materialise, scratch_scope
from bookwarden.sources.warehouse import Warehouse

VALIDATED_NAMESPACE = "validated"
KEPT = "kept"


def with_disposition(
    table: str, df: DataFrame, rules: Sequence[Rule], validated: Book
) -> DataFrame:
    """Add a ``disposition`` column: whether each row is kept, failed a rule, or has no policy in ``validated``."""
    table_rules = rules_for_table(table, rules)
    reject_conditions = {"failed_rule": failed_any(table_rules)}
    if PARENT_TABLES.get(table) == "policies":
        check = checks.refers_to("policies", "policy_id")
        fk_rule = Rule(
            "no_valid_policy",
            "Policy is validated",
            "Consistency",
            "Critical",
            table,
            check,
        )
        table_rules = [*table_rules, fk_rule]
        reject_conditions = {fk_rule.rule_id: fk_rule.failed, **reject_conditions}
    return evaluate(df, table_rules, validated).select(
        *df.columns, first_matching_label(reject_conditions, KEPT).alias("disposition")
    )


def filter_valid_rows(labelled_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`with_disposition` marked as kept, with their original columns."""
    return labelled_df.filter(F.col("disposition") == KEPT).drop("disposition")


def store_validated_book(
    book: Book,
    warehouse: Warehouse,
    as_of: date | None = None,
    block_on: Sequence[str] = BLOCKING_SEVERITIES,
) -> tuple[Book, Book]:
    """Overwrite the validated and quarantine tables, parent tables first, and return both sets as stored."""
    rules = filter_by_severity(get_standard_rules(as_of), *block_on)
    validated, quarantined = {}, {}
    for table in BOOK_SCHEMAS:
        with scratch_scope():
            labelled_df = with_disposition(table, book[table], rules, validated)
            # This feeds two writes. A broadcast join is cheaper to recompute than to materialise; a shuffle join isn't.
            if table in PARENT_TABLES and not fits_broadcast(
                validated[PARENT_TABLES[table]]
            ):
                labelled_df = materialise(labelled_df)
            outputs = {
                f"{VALIDATED_NAMESPACE}.{table}": filter_valid_rows(labelled_df),
                f"quarantine.unvalidated_{table}": labelled_df.filter(
                    F.col("disposition") != KEPT
                ),
            }
            validated[table], quarantined[table] = warehouse.replace_all(
                outputs
            ).values()
    return validated, quarantined


def validated_book_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    block_on: Sequence[str] = BLOCKING_SEVERITIES,
) -> DataFrame:
    """Publish the validated book and return row counts and total amounts by table and disposition."""
    validated, quarantined = store_validated_book(
        read_with_schema_check(spark, source), Warehouse(spark, target), as_of, block_on
    )
    dispositions = {}
    for table, valid_df in validated.items():
        amount = (
            F.col(AMOUNT_COLUMNS[table])
            if table in AMOUNT_COLUMNS
            else F.lit(None).cast(MONEY)
        )
        combined_df = union_by_name(
            [valid_df.withColumn("disposition", F.lit(KEPT)), quarantined[table]]
        )
        dispositions[table] = combined_df.select("disposition", amount.alias("amount"))
    return (
        union_with_source(dispositions)
        .groupBy("table_name", "disposition")
        .agg(F.count("*").alias("row_count"), F.sum("amount").alias("total_amount"))
    )
