"""Track failing records between loads to show which were fixed within the reporting cycle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden import clock
from bookwarden.functions.conditions import first_matching_label
from bookwarden.functions.dates import add_months
from bookwarden.operators.joins import semi_join, flag_matches
from bookwarden.operators.rules import evaluate, rules_for_table
from bookwarden.operators.stacking import union_by_name, union_with_source
from bookwarden.plans.quality.catalogue import get_standard_rules
from bookwarden.session import run_concurrently
from bookwarden.sources.book import Book, read_with_schema_check, read_prior
from bookwarden.sources.dictionary import CYCLE_MONTHS, PRIMARY_KEYS
from bookwarden.sources.scratch import materialise

_SEVERITIES_DUE_IN_ONE_CYCLE = ("Critical", "High")


def _failures(book: Book, table: str, as_of: date) -> DataFrame:
    """Return one row per input row and failed rule. The ID is wrapped in a struct for null-safe joins."""
    rules = rules_for_table(table, get_standard_rules(as_of))
    failure_structs = [
        F.when(
            rule.failed,
            F.struct(
                F.lit(rule.rule_id).alias("rule_id"),
                F.lit(rule.severity).alias("severity"),
            ),
        )
        for rule in rules
    ]
    evaluated = evaluate(book[table], rules, book)
    return evaluated.select(
        F.struct(PRIMARY_KEYS[table]).alias("record"),
        F.inline(F.array_compact(F.array(*failure_structs))),
    )


def track_failures(
    prior: Book, prior_as_of: date, current: Book, as_of: date
) -> DataFrame:
    """Return failure counts, ``state`` and ``overdue`` for each rule and record ID that fails in either load."""

    def track_table(table: str) -> DataFrame:
        failures_by_load = {
            "prior": _failures(prior, table, prior_as_of),
            "current": _failures(current, table, as_of),
        }
        count_aggs = [
            F.count_if(F.col("load") == load).alias(f"{load}_failures")
            for load in failures_by_load
        ]
        failure_counts = materialise(
            union_with_source(failures_by_load, "load")
            .groupBy("rule_id", "record", "severity")
            .agg(*count_aggs)
        )
        # Look up only the IDs that no longer fail, so no task has to hold all of the table's IDs in memory.
        current_ids = current[table].select(
            F.struct(PRIMARY_KEYS[table]).alias("record")
        )
        cleared_ids = materialise(
            semi_join(
                current_ids, failure_counts.filter("current_failures = 0"), "record"
            ).distinct()
        )
        flagged = flag_matches(failure_counts, cleared_ids, "record", "is_there")
        return flagged.withColumn(
            "record", F.col("record")[PRIMARY_KEYS[table]]
        ).withColumnRenamed("record", "record_id")

    failed_in_prior = F.col("prior_failures") > 0
    failed_in_current = F.col("current_failures") > 0
    state = first_matching_label(
        {
            "open": failed_in_prior & failed_in_current,
            "new": failed_in_current,
            "cleared": F.col("is_there"),
        },
        "removed",
    )
    overdue = (
        failed_in_prior
        & failed_in_current
        & F.col("severity").isin(*_SEVERITIES_DUE_IN_ONE_CYCLE)
    )
    results_by_table = run_concurrently(
        current["policies"].sparkSession, track_table, current
    )
    return (
        union_by_name(results_by_table.values())
        .withColumns({"state": state, "overdue": overdue})
        .drop("is_there")
    )


def dq_failure_tracking(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    prior: str | None = None,
    prior_as_of: date | None = None,
) -> DataFrame:
    """Classify each failing record as new, open, cleared or removed relative to the prior load.

    A Critical or High failure that is still open after a full reporting cycle is overdue.
    """
    as_of = as_of or clock.today()
    prior_as_of = prior_as_of or add_months(as_of, -CYCLE_MONTHS)
    return track_failures(
        read_prior(spark, source, prior),
        prior_as_of,
        read_with_schema_check(spark, source),
        as_of,
    )
