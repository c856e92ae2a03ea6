"""Period close: apply the three change feeds to the book, rerun the quality checks and publish the result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.functions.dates import add_months
from bookwarden.operators.joins import anti_join
from bookwarden.operators.rules import count_failures
from bookwarden.operators.stacking import cross_join_single_rows, union_with_source
from bookwarden.operators.survivors import get_latest_rows
from bookwarden.plans.loading.customer_corrections import (
    apply_corrections,
    validate_corrections,
)
from bookwarden.plans.loading.payment_files import (
    filter_loaded_lines,
    parse_lines,
    filter_rejected_lines,
)
from bookwarden.plans.loading.payment_merge import ARRIVAL_ORDER
from bookwarden.plans.loading.policy_versions import (
    CAPTURE_ORDER,
    validate_submissions,
    filter_valid_submissions,
)
from bookwarden.plans.metrics.definitions import EXEC_SUMMARY
from bookwarden.plans.metrics.views import publish_views
from bookwarden.plans.quality.catalogue import get_standard_rules
from bookwarden.plans.quality.release import get_book_verdict, release_decision
from bookwarden.plans.quality.scorecard import check_book
from bookwarden.sources.book import (
    Book,
    read_with_schema_check,
    create_literal_df,
    table_path,
)
from bookwarden.sources.dictionary import BOOK_SCHEMAS
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse

OPENING_TABLE = "dw.period_opening"
FEEDS = ("customer_corrections", "policy_submissions", "payment_lines")

_ROW_COUNTS = dict(
    zip(BOOK_SCHEMAS, ("customer_rows", "policy_rows", "premium_rows", "claim_rows"))
)


def _upsert_by_key(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    updates = materialise(updates.select(existing.columns))
    return anti_join(existing, updates, key).unionByName(updates)


def apply_feeds(opening: Book, feeds: Book) -> tuple[Book, Book]:
    """Return the closing book and each feed's rejected rows with their ``reason``.

    Feed rows are validated against the opening book and the latest valid row is applied, so the result is unaffected
    by out-of-order or duplicate deliveries.
    """
    corrections = materialise(
        validate_corrections(feeds["customer_corrections"], opening["customers"])
    )
    submissions = materialise(
        validate_submissions(feeds["policy_submissions"].distinct(), opening)
    )
    lines = materialise(parse_lines(feeds["payment_lines"]))
    is_rejected = F.isnotnull("reason")
    policy_updates = get_latest_rows(
        filter_valid_submissions(submissions), "policy_id", CAPTURE_ORDER
    )
    payment_updates = get_latest_rows(
        filter_loaded_lines(lines).drop("raw_line", "file_name"),
        "payment_id",
        ARRIVAL_ORDER,
    )
    closing = {
        "customers": apply_corrections(
            opening["customers"], corrections.filter(~is_rejected)
        ).drop("fields_corrected"),
        "policies": _upsert_by_key(opening["policies"], policy_updates, "policy_id"),
        "premiums": _upsert_by_key(opening["premiums"], payment_updates, "payment_id"),
        "claims": opening["claims"],
    }
    rejected = [
        corrections.filter(is_rejected),
        submissions.filter(is_rejected),
        filter_rejected_lines(lines),
    ]
    return closing, dict(zip(FEEDS, rejected))


def _resolve_opening_paths(
    warehouse: Warehouse, source: str, as_of: date
) -> dict[str, str]:
    """Return the opening table paths. Rerunning an in-place close for the same date reuses the original paths."""
    paths = {
        table: table_path(warehouse.spark, source, table) for table in BOOK_SCHEMAS
    }
    is_in_place = warehouse.folders("dw.policies") == [paths["policies"]]
    if is_in_place and warehouse.written_together(OPENING_TABLE, "dw.policies"):
        manifest = warehouse.read(OPENING_TABLE).filter(F.col("closed_on") == as_of)
        paths |= dict(manifest.select("table_name", "folder").collect())
    return paths


def _summarise_book(book: Book, failure_counts: DataFrame) -> DataFrame:
    row_counts = [
        book[table].agg(F.count("*").alias(name)) for table, name in _ROW_COUNTS.items()
    ]
    return cross_join_single_rows(
        *row_counts,
        get_book_verdict(release_decision(failure_counts)).drop("verdict"),
        EXEC_SUMMARY.on(book),
    )


def close_period(
    spark: SparkSession,
    source: str,
    feeds: str,
    target: str | None = None,
    as_of: date | None = None,
    opened_on: date | None = None,
) -> DataFrame:
    """Apply the ``feeds`` directory to the book, write the result to ``dw`` and return opening and closing summaries.

    The four tables are replaced atomically, and the target can be the source for the next period. The opening book is
    validated as of ``opened_on``, which defaults to one month before ``as_of``.
    """
    warehouse = Warehouse(spark, target)
    as_of = as_of or clock.today()
    book = read_with_schema_check(spark, source)
    paths = _resolve_opening_paths(warehouse, source, as_of)
    opening = {
        table: spark.read.schema(df.schema).parquet(paths[table])
        for table, df in book.items()
    }
    closing, rejected = apply_feeds(
        opening, read_with_schema_check(spark, feeds, *FEEDS)
    )
    manifest = create_literal_df(
        spark, paths.items(), "table_name string, folder string"
    ).withColumn("closed_on", F.lit(as_of))
    stored = warehouse.replace_all(
        {f"dw.{table}": df for table, df in closing.items()}
        | {f"quarantine.period_{feed}": df for feed, df in rejected.items()}
        | {OPENING_TABLE: manifest}
    )
    stored_book = {table: stored[f"dw.{table}"] for table in closing}
    closing_results = check_book(stored_book, warehouse, as_of)
    publish_views(warehouse)
    opening_failures = count_failures(
        opening, get_standard_rules(opened_on or add_months(as_of, -1))
    )
    return union_with_source(
        {
            "opening": _summarise_book(opening, opening_failures),
            "closing": _summarise_book(stored_book, closing_results),
        },
        "book_state",
    )


def book_roll_forward(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    opened_on: date | None = None,
) -> DataFrame:
    """Roll the book forward one month from ``opened_on`` (default: today) using the feeds in ``source``."""
    opened_on = opened_on or clock.today()
    return close_period(
        spark, source, source, target, add_months(opened_on, 1), opened_on
    )
