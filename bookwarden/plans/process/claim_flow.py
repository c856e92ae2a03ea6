"""Conformance checks and step transition times for the claim-handling process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.functions.conditions import any_of, first_matching_label
from bookwarden.functions.dates import SECONDS_PER_DAY, seconds_between
from bookwarden.operators.joins import join_groups
from bookwarden.operators.quantiles import exact_quantiles
from bookwarden.operators.sequences import add_sequence_columns
from bookwarden.plans.process.design import (
    FINAL_STEPS,
    FIRST_STEP,
    NEXT_STEPS,
    RETURN_STEP,
    STEP_ORDER,
)
from bookwarden.sources.book import read_table
from bookwarden.sources.scratch import materialise

_TRANSITION_KEY = ["from_step", "to_step"]
_WAIT_QUANTILES = {"median_seconds": 50, "p90_seconds": 90}
_STEPS_PER_CHUNK = 10_000


def _sequence_steps(steps: DataFrame) -> DataFrame:
    """Deduplicate steps and add each one's ``position`` in its claim and its ``previous`` and ``following`` steps."""
    distinct_steps = steps.select("claim_id", "step_name", *STEP_ORDER).distinct()
    return add_sequence_columns(
        distinct_steps,
        "claim_id",
        STEP_ORDER,
        F.struct("step_name", "occurred_at"),
        keys_from=steps,
    )


def _merge_path_chunks(chunks: DataFrame, *group_cols: Column) -> DataFrame:
    """Concatenate path chunks in position order, grouped by claim and ``group_cols``."""
    return chunks.groupBy("claim_id", *group_cols).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "path")))["path"], ">"
        ).alias("path"),
        F.min("position").alias("position"),
        F.min("deviation_at").alias("deviation_at"),
        F.max("last_step").alias("last_step"),
    )


def check_paths(steps: DataFrame, steps_per_chunk: int = _STEPS_PER_CHUNK) -> DataFrame:
    """Return each claim's path, the position of its first deviation from the process model, and a verdict.

    Steps are validated row by row before aggregation. The path is built in chunks to handle skew: for a claim with
    a very long log, only the concatenated strings are shuffled to a single task.
    """
    step_name = F.col("step_name")
    previous = F.col("previous")
    valid_transitions = [
        (previous["step_name"] == step) & step_name.isin(*next_steps)
        for step, next_steps in NEXT_STEPS.items()
    ]
    valid_transitions.append(previous.isNull() & (step_name == FIRST_STEP))
    checked_steps = _sequence_steps(steps).select(
        "claim_id",
        "position",
        F.coalesce(step_name, F.lit("?")).alias("path"),
        F.when(~any_of(valid_transitions), F.col("position")).alias("deviation_at"),
        F.when(F.isnull("following"), step_name).alias("last_step"),
    )
    verdict_conditions = {
        "deviates": F.isnotnull("deviation_at"),
        "complete": F.col("last_step").isin(*FINAL_STEPS),
        "returned": F.col("last_step") == RETURN_STEP,
    }
    paths = _merge_path_chunks(
        _merge_path_chunks(checked_steps, F.floor(F.col("position") / steps_per_chunk))
    )
    verdict = first_matching_label(verdict_conditions, "open").alias("verdict")
    return paths.select("claim_id", "path", F.col("deviation_at").cast("int"), verdict)


def summarise_transition_times(steps: DataFrame) -> DataFrame:
    """Return transition and claim counts and the total, median and p90 wait for each pair of consecutive steps."""
    steps_with_previous = _sequence_steps(steps).filter(F.isnotnull("previous"))
    transitions = materialise(
        steps_with_previous.select(
            "claim_id",
            F.col("previous.step_name").alias("from_step"),
            F.col("step_name").alias("to_step"),
            seconds_between("previous.occurred_at", "occurred_at").alias("wait"),
        )
    )
    totals = transitions.groupBy(*_TRANSITION_KEY).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("claim_id").alias("claim_count"),
        F.sum("wait").alias("total_seconds"),
    )
    return join_groups(
        totals,
        exact_quantiles(
            transitions, _TRANSITION_KEY, "wait", _WAIT_QUANTILES, SECONDS_PER_DAY
        ),
        _TRANSITION_KEY,
    )


def claim_process_conformance(spark: SparkSession, source: str) -> DataFrame:
    """Check each claim's logged steps against the process model and report the first deviation."""
    return check_paths(read_table(spark, source, "claim_steps"))


def claim_step_durations(spark: SparkSession, source: str) -> DataFrame:
    """Report the frequency and duration of each observed transition between claim steps."""
    return summarise_transition_times(read_table(spark, source, "claim_steps"))
