"""Diff two loads of the book and attribute metric changes to each change type.

Identical rows are matched one-to-one. An unmatched row is *altered* if its id has unmatched rows in both loads, and
otherwise *removed* or *added*. Effects are measured by applying removals, alterations and additions in that order.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.operators.counting import aggregate_by_key
from bookwarden.operators.joins import flag_matches
from bookwarden.operators.stacking import (
    repeat_rows,
    row_counts,
    union_by_name,
    union_with_source,
)
from bookwarden.plans.metrics.definitions import VIEWS
from bookwarden.plans.metrics.views import METRIC_VALUE_TYPE, METRIC_KEY, figures
from bookwarden.session import run_concurrently
from bookwarden.sources.book import Book, read_with_schema_check, read_prior, store_book
from bookwarden.sources.dictionary import PRIMARY_KEYS
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse

CHANGES_NAMESPACE = "changes"

_BRIDGE_STEPS = ("prior", "removed", "altered", "added")


def compare_rows(
    prior: DataFrame, current: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the unchanged rows, and the changed rows labelled with their ``load`` and ``change`` type."""
    loads = union_with_source({"prior": prior, "current": current}, "load")
    combined_df = loads.select(
        *current.columns, (F.col("load") == "prior").alias("is_prior")
    )
    prior_count = F.count_if("is_prior")
    current_count = F.count_if(~F.col("is_prior"))
    agg_exprs = [
        F.least(prior_count, current_count).alias("in_both"),
        (current_count - prior_count).alias("gain"),
    ]
    counts_df = materialise(aggregate_by_key(combined_df, current.columns, agg_exprs))
    count_delta = F.col("gain")
    unmatched_df = materialise(counts_df.filter(count_delta != 0))
    altered_ids = (
        unmatched_df.groupBy(key)
        .agg(((F.min(count_delta) < 0) & (F.max(count_delta) > 0)).alias("both"))
        .filter("both")
    )
    labelled_df = flag_matches(
        unmatched_df, altered_ids, key, "is_altered"
    ).withColumns(
        {
            "load": F.when(count_delta > 0, "current").otherwise("prior"),
            "change": F.when(F.col("is_altered"), "altered")
            .when(count_delta > 0, "added")
            .otherwise("removed"),
        }
    )
    return (
        repeat_rows(counts_df, F.col("in_both")).select(current.columns),
        repeat_rows(labelled_df, F.abs(count_delta)).select(
            *current.columns, "load", "change"
        ),
    )


def _compute_all_metrics(book: Book) -> DataFrame:
    count = F.col("row_count").cast(METRIC_VALUE_TYPE).alias("measure_value")
    table_counts = row_counts(book).select(
        F.col("table_name").alias("view_name"),
        F.lit("row_count").alias("measure"),
        count,
    )
    return union_by_name(
        [
            figures({view: metric.on(book) for view, metric in VIEWS.items()}),
            table_counts,
        ]
    )


def explain_changes(prior: Book, current: Book, warehouse: Warehouse) -> DataFrame:
    """Write changed rows to ``changes.<table>`` and break down each metric's change by change type."""
    diffs = run_concurrently(
        warehouse.spark,
        lambda name: compare_rows(prior[name], current[name], PRIMARY_KEYS[name]),
        current,
    )
    changes = store_book(
        warehouse,
        {table: changed_df for table, (_, changed_df) in diffs.items()},
        CHANGES_NAMESPACE,
    )

    def build_intermediate_book(load: str) -> Book:
        is_altered_in_load = (F.col("change") == "altered") & (F.col("load") == load)
        return {
            table: unchanged_df.unionByName(
                changes[table].filter(is_altered_in_load).select(unchanged_df.columns)
            )
            for table, (unchanged_df, _) in diffs.items()
        }

    books = dict(
        zip(
            _BRIDGE_STEPS,
            [
                prior,
                build_intermediate_book("prior"),
                build_intermediate_book("current"),
                current,
            ],
        )
    )
    # One book's metrics already run as many concurrent stages. Planning all four at once would only use more memory.
    step_metrics = {
        step: materialise(_compute_all_metrics(book)) for step, book in books.items()
    }
    step_values = {
        step: F.max(F.when(F.col("step") == step, F.col("measure_value")))
        for step in _BRIDGE_STEPS
    }
    effects = [
        (F.zeroifnull(step_values[step]) - F.zeroifnull(step_values[prev_step]))
        .cast(METRIC_VALUE_TYPE)
        .alias(f"{step}_effect")
        for prev_step, step in pairwise(_BRIDGE_STEPS)
    ]
    by_metric = union_with_source(step_metrics, "step").groupBy(*METRIC_KEY)
    return by_metric.agg(
        step_values["prior"].alias("prior_value"),
        *effects,
        step_values["added"].alias("current_value"),
    )


def book_reconciliation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    prior: str | None = None,
) -> DataFrame:
    """Compare two loads row by row and attribute each metric's change to removed, altered and added rows."""
    return explain_changes(
        read_prior(spark, source, prior),
        read_with_schema_check(spark, source),
        Warehouse(spark, target),
    )
