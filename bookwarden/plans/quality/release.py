"""Release the book to downstream consumers only when no Critical rule fails."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.functions.conditions import first_matching_label
from bookwarden.operators.rules import count_failures
from bookwarden.operators.stacking import cross_join_single_rows, row_counts
from bookwarden.plans.controls.validation import store_validated_book
from bookwarden.plans.loading.book_tables import load_book, read_loaded_book
from bookwarden.plans.metrics.views import publish_views
from bookwarden.plans.quality.catalogue import SEVERITIES, get_standard_rules
from bookwarden.sources.book import Book, read_with_schema_check
from bookwarden.sources.dictionary import BOOK_SCHEMAS
from bookwarden.sources.warehouse import Warehouse

DECISIONS_TABLE = "dq.release_decisions"
RELEASE_NAMESPACE = "released"
RELEASE_NOTE_TABLE = f"{RELEASE_NAMESPACE}.release_note"

_BOOK_SCOPE = "book"
_VERDICTS = dict(zip(SEVERITIES, ("block", "fix", "monitor")))


def release_decision(counts: DataFrame) -> DataFrame:
    """Return failure counts by severity and the resulting verdict, per table and for the whole book."""
    failure_columns = {
        severity: f"{severity.lower()}_failures" for severity in SEVERITIES
    }
    failure_aggs = [
        F.sum(
            F.when(F.col("severity") == severity, F.col("records_failed")).otherwise(0)
        ).alias(name)
        for severity, name in failure_columns.items()
    ]
    verdict = first_matching_label(
        {
            _VERDICTS[severity]: F.col(name) > 0
            for severity, name in failure_columns.items()
        },
        "clean",
    )
    return (
        counts.withColumn("scope", F.explode(F.array("table_name", F.lit(_BOOK_SCOPE))))
        .groupBy("scope")
        .agg(*failure_aggs)
        .withColumn("verdict", verdict)
        .withColumn("releasable", F.col("verdict") != "block")
    )


def get_book_verdict(decision: DataFrame) -> DataFrame:
    """Return the book-level row of a release decision, with its failure counts by severity and its verdict."""
    return decision.filter(F.col("scope") == _BOOK_SCOPE).drop("scope", "releasable")


def release_book(book: Book, warehouse: Warehouse, as_of: date | None) -> DataFrame:
    """Record and return the release decision, publishing the book and its metric views if it is releasable.

    All tables are written before any is swapped in, so an interrupted release leaves the previous one intact.
    """
    release_no = warehouse.next_number(DECISIONS_TABLE)
    as_of = as_of or clock.today()
    decision = release_decision(count_failures(book, get_standard_rules(as_of)))
    audit_columns = {
        "release_no": F.lit(release_no),
        "as_of": F.lit(as_of),
        "decided_at": F.current_timestamp(),
    }
    stored_decision = warehouse.append(
        DECISIONS_TABLE, decision.withColumns(audit_columns), release_no
    )
    if stored_decision.filter(~F.col("releasable")).isEmpty():
        tables = {f"{RELEASE_NAMESPACE}.{table}": df for table, df in book.items()}
        warehouse.replace_all(
            tables | {RELEASE_NOTE_TABLE: stored_decision}, release_no
        )
        publish_views(warehouse, RELEASE_NAMESPACE)
    return stored_decision.drop(*audit_columns)


def read_current_release(warehouse: Warehouse) -> Book | None:
    """Read the four tables of the latest complete release, or return None if there is no release yet."""
    release_numbers = warehouse.numbers(RELEASE_NOTE_TABLE)
    if not release_numbers:
        return None
    return {
        table: warehouse.read(f"{RELEASE_NAMESPACE}.{table}", last=release_numbers[-1])
        for table in BOOK_SCHEMAS
    }


def release_gate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run the standard rules, release the book unless a Critical rule fails, and return the decision."""
    return release_book(
        read_with_schema_check(spark, source), Warehouse(spark, target), as_of
    )


def validated_release_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load and validate the raw book, then release only the valid records for management reporting.

    Every excluded row is quarantined with a reason. The release has its own six metric views,
    ``released.vw_*``, and ``<target>/released`` can be used as the source for any other report.
    """
    warehouse = Warehouse(spark, target)
    as_of = as_of or clock.today()
    load_counts = load_book(read_with_schema_check(spark, source), warehouse)
    validated, withheld = store_validated_book(
        read_loaded_book(warehouse), warehouse, as_of
    )
    decision = release_book(validated, warehouse, as_of)
    return cross_join_single_rows(
        load_counts.agg(F.sum("rows_quarantined").alias("rows_quarantined")),
        row_counts(withheld).agg(F.sum("row_count").alias("rows_withheld")),
        row_counts(read_current_release(warehouse)).agg(
            F.sum("row_count").alias("rows_released")
        ),
        get_book_verdict(decision),
        spark.table(
            warehouse.catalog.qualified(f"{RELEASE_NAMESPACE}.vw_exec_summary")
        ),
    )
