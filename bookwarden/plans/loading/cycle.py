"""Run the reporting cycle, from raw book to scorecard and views, as a single resumable job."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.operators.stacking import row_counts
from bookwarden.plans.loading.book_tables import load_book, read_loaded_book
from bookwarden.plans.metrics.views import publish_views
from bookwarden.plans.quality.scorecard import (
    RESULTS_TABLE,
    check_book,
    publish_scorecard,
)
from bookwarden.sources.book import read_with_schema_check, list_table_files
from bookwarden.sources.dictionary import BOOK_SCHEMAS
from bookwarden.sources.files import Location
from bookwarden.sources.warehouse import Warehouse


def _source_fingerprint(spark: SparkSession, source: str) -> int:
    """Hash the book's file metadata to detect added, removed or rewritten files without reading their contents."""
    return list_table_files(spark, source).agg(F.bit_xor(F.xxhash64("*"))).first()[0]


def _run_stage(
    warehouse: Warehouse,
    inputs: object,
    outputs: Sequence[str],
    stage_fn: Callable[[], object],
) -> None:
    """Run a stage, unless it already produced the current output tables from the same inputs."""

    def get_completion_marker() -> Location:
        state = repr((inputs, [warehouse.folders(name) for name in outputs]))
        return (
            warehouse.root
            / f"_finished_stages/{hashlib.sha256(state.encode()).hexdigest()}"
        )

    if get_completion_marker().exists():
        for name in outputs:
            warehouse.register(name)
    else:
        stage_fn()
        get_completion_marker().touch()


def reporting_cycle_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load and check the book, publish the scorecard and metric views, and return a one-row summary.

    A rerun with the same source, target and date resumes after the last completed stage. Rule failures are reported
    but don't fail the run; ``release_gate`` is the job that acts on them.
    """
    raw_book, as_of = read_with_schema_check(spark, source), as_of or clock.today()
    warehouse = Warehouse(spark, target)
    dw_tables = [f"dw.{table}" for table in BOOK_SCHEMAS]
    _run_stage(
        warehouse,
        _source_fingerprint(spark, source),
        dw_tables,
        lambda: load_book(raw_book, warehouse),
    )

    loaded_book = read_loaded_book(warehouse)
    check_inputs = (as_of, [warehouse.folders(name) for name in dw_tables])
    _run_stage(
        warehouse,
        check_inputs,
        [RESULTS_TABLE],
        lambda: check_book(loaded_book, warehouse, as_of),
    )

    publish_scorecard(warehouse)
    results = warehouse.read(RESULTS_TABLE)
    return publish_views(warehouse)["vw_exec_summary"].select(
        row_counts(loaded_book).agg(F.sum("row_count")).scalar().alias("rows_loaded"),
        results.agg(F.count_if(F.col("records_failed") > 0))
        .scalar()
        .alias("rules_failed"),
        results.agg(F.sum("records_failed")).scalar().alias("rule_failures"),
        "*",
    )
