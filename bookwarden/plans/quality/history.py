"""Record dated rule runs in ``dq.history`` and report pass rate trends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.functions.money import RATE
from bookwarden.operators.rules import Rule, count_failures
from bookwarden.plans.quality.catalogue import get_standard_rules
from bookwarden.plans.quality.scorecard import (
    COUNT_COLUMNS,
    RESULTS_TABLE,
    latest_run,
    pass_rate,
    with_check_metadata,
)
from bookwarden.sources.book import Book, read_with_schema_check
from bookwarden.sources.dictionary import RULE_RESULTS
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse

HISTORY_TABLE = "dq.history"
QUARTERLY_RUNS = (
    date(2025, 7, 1),
    date(2025, 10, 1),
    date(2026, 1, 1),
    date(2026, 4, 1),
    date(2026, 7, 1),
)

_TRANSACTION_DATES = {"premiums": "payment_date", "claims": "claim_date"}


def _scope_rule_to_run(rule: Rule, run_id: int, run_date: date) -> Rule:
    """Scope a rule to a run: all customers and policies, and transactions that are undated or before ``run_date``."""
    date_column = _TRANSACTION_DATES.get(rule.table)
    scope = (
        F.isnull(date_column) | (F.col(date_column) < F.lit(run_date))
        if date_column
        else None
    )
    return replace(rule, tags={"run_id": run_id, "run_date": run_date}, scope=scope)


def record_runs(
    book: Book, warehouse: Warehouse, runs: Mapping[int, date]
) -> DataFrame:
    """Append the runs to the history, overwrite ``dq.results`` with the latest run, and return the history.

    All runs share a single pass over the book. Recording a run again overwrites only that run's rows.
    """
    rules = [
        _scope_rule_to_run(rule, run_id, run_date)
        for run_id, run_date in runs.items()
        for rule in get_standard_rules(run_date)
    ]
    counts = materialise(
        with_check_metadata(count_failures(book, rules)).select(
            *RULE_RESULTS.names, "run_date"
        )
    )
    for run_id in runs:
        warehouse.append(
            HISTORY_TABLE,
            counts.filter(F.col("run_id") == run_id).coalesce(1),
            part=run_id,
        )
    history = warehouse.read(HISTORY_TABLE)
    warehouse.replace(RESULTS_TABLE, latest_run(history).select(RULE_RESULTS.names))
    return history


def pass_rate_trend(history: DataFrame) -> DataFrame:
    """Return the pass rate per rule and run, with the change from the previous run."""
    previous_rate = F.lag("pass_rate_pct").over(
        Window.partitionBy("rule_id").orderBy("run_id")
    )
    return history.select(
        "run_id", "run_date", "rule_id", *COUNT_COLUMNS, pass_rate()
    ).withColumns(
        {
            "rate_change": (F.col("pass_rate_pct") - previous_rate).cast(RATE),
            "is_latest": F.col("run_id") == history.select(F.max("run_id")).scalar(),
        }
    )


def dq_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_dates: Sequence[date] = QUARTERLY_RUNS,
    first_run_id: int = 1,
) -> DataFrame:
    """Record a rule run for each date and return the pass rate trend across the full history."""
    runs = dict(enumerate(run_dates, first_run_id))
    return pass_rate_trend(
        record_runs(
            read_with_schema_check(spark, source), Warehouse(spark, target), runs
        )
    )


def dq_latest_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Append one run to the history under the next available ID and return the latest stored run.

    Intended for scheduled jobs: a retry with the same date as the latest run overwrites that run.
    """
    warehouse = Warehouse(spark, target)
    as_of = as_of or clock.today()
    last_run_id = max(warehouse.numbers(HISTORY_TABLE), default=None)
    is_retry = (
        last_run_id is not None
        and warehouse.read(HISTORY_TABLE, first=last_run_id).first().run_date == as_of
    )
    run_id = last_run_id if is_retry else warehouse.next_number(HISTORY_TABLE)
    history = record_runs(
        read_with_schema_check(spark, source), warehouse, {run_id: as_of}
    )
    return latest_run(history).select(
        "run_id", "run_date", "rule_id", *COUNT_COLUMNS, pass_rate()
    )
