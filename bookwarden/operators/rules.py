"""Evaluate data quality rules as row-level flags or aggregate counts.

Regardless of the number of rules, a table is scanned once for all its value and parent checks and joined once to each
parent table. For counts, a large parent is aggregated and materialised as one row per key, which also gives its
duplicate count, and child rows are pre-aggregated by their checked values before the join.
"""

from __future__ import annotations

import json
import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.functions.conditions import any_of, matching_labels
from bookwarden.operators.checks import Check, ParentCheck, UniqueCheck, ValueCheck
from bookwarden.operators.joins import lookup_join
from bookwarden.operators.skew import fits_broadcast, is_small
from bookwarden.operators.stacking import union_by_name
from bookwarden.operators.survivors import (
    least_rows,
    min_row_values,
    flag_duplicates,
    row_sort_order,
)
from bookwarden.sources.scratch import materialise

_COPIES_COLUMN = "_copies"
_LABEL_TYPES = {str: "string", int: "int", date: "date"}


@dataclass(frozen=True, eq=False)
class Rule:
    """A named check on one table.

    ``tags`` are extra labels that become columns in the aggregated results. ``scope`` filters the rows that are counted.
    """

    rule_id: str
    name: str
    dimension: str
    severity: str
    table: str
    check: Check
    tags: Mapping[str, str | int | date] = field(default_factory=dict)
    scope: Column | None = None

    @property
    def labels(self) -> dict[str, str | int | date]:
        base_labels = {
            "rule_id": self.rule_id,
            "rule_name": self.name,
            "dimension": self.dimension,
            "severity": self.severity,
        }
        return {**base_labels, "table_name": self.table, **self.tags}

    @property
    def verdict_column(self) -> str:
        return f"fails_{self.rule_id}"

    @property
    def failed(self) -> Column:
        """Whether a row returned by :func:`evaluate` failed this rule; never null."""
        return F.col(f"`{self.verdict_column}`")


def rules_for_table(table: str, rules: Iterable[Rule]) -> list[Rule]:
    return [rule for rule in rules if rule.table == table]


def failed_rule_ids(rules: Iterable[Rule]) -> Column:
    """Return the sorted, comma-separated IDs of the rules that an evaluated row failed."""
    return matching_labels(
        {
            rule.rule_id: rule.failed
            for rule in sorted(rules, key=lambda rule: rule.rule_id)
        }
    )


def failed_any(rules: Iterable[Rule]) -> Column:
    """Return whether an evaluated row failed at least one of the rules."""
    return any_of(rule.failed for rule in rules)


def parent_struct(parent: str, key: str) -> Column:
    """Return the struct of parent columns joined to an evaluated row."""
    return F.col(_parent_column_name(parent, key))


def evaluate(
    df: DataFrame,
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    parent_columns: Sequence[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a failure flag per rule to ``df``, looking up parents in ``tables``. No rows are dropped or duplicated.

    ``parent_columns`` are fetched by the rules' existing lookup joins and exposed through :func:`parent_struct`.
    ``keys_from`` is forwarded to those joins.
    """
    key_source_df = df if keys_from is None else keys_from
    flagged_df = df
    failure_flags = {}
    for rule in rules:
        if isinstance(rule.check, UniqueCheck):
            flagged_df = _flag_duplicates(flagged_df, rule, row_sort_order(df.columns))
        else:
            failure_flags[rule.verdict_column] = _failure_condition(rule.check)
    return _join_parents(
        flagged_df, rules, _parent_tables(rules, tables, parent_columns), key_source_df
    ).withColumns(failure_flags)


def materialize_parents(
    rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialise the parent lookups the rules need. The result can be passed as ``tables`` to :func:`evaluate`."""
    return {
        name: materialise(parent_df)
        for name, parent_df in _parent_tables(rules, tables).items()
    }


def count_rule_results(
    evaluated_df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    """Count evaluated rows as :func:`count_failures` does, grouped by the ``by`` columns."""
    return _aggregate_rule_counts(
        evaluated_df,
        [
            (rule, _count_in_scope(rule), _count_in_scope(rule, rule.failed))
            for rule in rules
        ],
        by,
    )


def count_failures(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its labels, ``records_checked`` and ``records_failed`` (both 0 for an empty table)."""
    rules_by_table = defaultdict(list)
    unique_rules_by_key = defaultdict(list)
    for rule in rules:
        if isinstance(rule.check, UniqueCheck):
            unique_rules_by_key[rule.table, rule.check.key].append(rule)
        else:
            rules_by_table[rule.table].append(rule)
    parents, key_summaries = {}, {}
    for (parent, key), required_columns in _required_parent_columns(rules).items():
        columns = [name for name in tables[parent].columns if name in required_columns]
        if columns and not fits_broadcast(tables[parent]):
            summary_df = (
                tables[parent]
                .groupBy(key)
                .agg(F.count("*"), min_row_values(tables[parent], key, columns))
            )
            key_summaries[parent, (key,)] = summary_df = materialise(
                summary_df.toDF(key, _COPIES_COLUMN, _parent_column_name(parent, key))
            )
            parents[_parent_column_name(parent, key)] = summary_df.drop(_COPIES_COLUMN)
    parents = _parent_tables(rules, {**tables, **parents})
    count_dfs = [
        _count_failing_rows(tables[table], rule_group, parents)
        for table, rule_group in rules_by_table.items()
    ]
    for (table, key), rule_group in unique_rules_by_key.items():
        if (table, key) in key_summaries and all(
            rule.scope is None for rule in rule_group
        ):
            checked = F.coalesce(F.sum(_COPIES_COLUMN), F.lit(0))
            count_dfs.append(
                _aggregate_rule_counts(
                    key_summaries[table, key],
                    [(rule, checked, checked - F.count("*")) for rule in rule_group],
                )
            )
        else:
            count_dfs.append(_count_duplicates(tables[table], key, rule_group))
    return union_by_name(count_dfs)


def _count_failing_rows(
    df: DataFrame, rules: Sequence[Rule], parents: Mapping[str, DataFrame]
) -> DataFrame:
    parent_checks = [
        rule.check for rule in rules if isinstance(rule.check, ParentCheck)
    ]
    needs_shuffle = any(
        not fits_broadcast(parents[_parent_column_name(check.parent, check.key)])
        for check in parent_checks
    )
    if not needs_shuffle or any(check.reads is None for check in parent_checks):
        rule_aggs = [
            (
                rule,
                _count_in_scope(rule),
                _count_in_scope(rule, _failure_condition(rule.check)),
            )
            for rule in rules
        ]
        return _aggregate_rule_counts(_join_parents(df, rules, parents), rule_aggs)
    partial_aggs, rule_aggs = [], []
    for index, rule in enumerate(rules):
        checked, failed = F.col(f"_seen_{index}"), F.col(f"_failed_{index}")
        partial_aggs.append(_count_in_scope(rule).alias(f"_seen_{index}"))
        if isinstance(rule.check, ParentCheck):
            failed = F.when(_failure_condition(rule.check), checked)
        else:
            partial_aggs.append(
                _count_in_scope(rule, _failure_condition(rule.check)).alias(
                    f"_failed_{index}"
                )
            )
        rule_aggs.append(
            (
                rule,
                *[
                    F.coalesce(F.sum(partial_count), F.lit(0))
                    for partial_count in (checked, failed)
                ],
            )
        )
    group_columns = list(
        dict.fromkeys(
            name for check in parent_checks for name in (check.key, *check.reads)
        )
    )
    aggregated_df = df.groupBy(*group_columns).agg(*partial_aggs)
    if len(group_columns) > 1:
        return _aggregate_rule_counts(
            _join_parents(materialise(aggregated_df), rules, parents), rule_aggs
        )
    # There is one row per join key, so no skew handling is needed.
    for name in dict.fromkeys(
        _parent_column_name(check.parent, check.key) for check in parent_checks
    ):
        aggregated_df = aggregated_df.join(parents[name], group_columns, "left")
    return _aggregate_rule_counts(aggregated_df, rule_aggs)


def _count_duplicates(
    df: DataFrame, key: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    rules_by_count_column = {
        f"_copies_{index}": rule for index, rule in enumerate(rules)
    }
    key_counts_df = df.groupBy(*key).agg(
        *[
            _count_in_scope(rule).alias(name)
            for name, rule in rules_by_count_column.items()
        ]
    )
    rule_aggs = []
    for name, rule in rules_by_count_column.items():
        checked = F.coalesce(F.sum(name), F.lit(0))
        rule_aggs.append((rule, checked, checked - F.count_if(F.col(name) > 0)))
    return _aggregate_rule_counts(key_counts_df, rule_aggs)


def _aggregate_rule_counts(
    df: DataFrame,
    rule_aggs: Sequence[tuple[Rule, Column, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute all rules' (checked, failed) aggregates in one pass and explode them into one row per rule."""
    rules, checked, failed = zip(*rule_aggs)
    entries = F.arrays_zip(
        _labels(rules).alias("_labels"), "records_checked", "records_failed"
    )
    return (
        df.groupBy(*by)
        .agg(
            F.array(*checked).alias("records_checked"),
            F.array(*failed).alias("records_failed"),
        )
        .select(*by, F.inline(entries))
        .select(*by, "_labels.*", "records_checked", "records_failed")
    )


def _labels(rules: Sequence[Rule]) -> Column:
    """Return the rules' labels as one constant array of structs, which keeps the query plan small for large rule sets."""
    labels = [rule.labels for rule in rules]
    fields = {
        f"{name} {_LABEL_TYPES[type(value)]}": None
        for entry in labels
        for name, value in entry.items()
    }
    return F.from_json(
        F.lit(json.dumps(labels, default=str)), f"array<struct<{', '.join(fields)}>>"
    )


def _count_in_scope(rule: Rule, condition: Column | None = None) -> Column:
    """Build an aggregate that counts the rows in the rule's scope that match ``condition``."""
    conditions = [
        predicate for predicate in (condition, rule.scope) if predicate is not None
    ]
    return F.count_if(reduce(operator.and_, conditions)) if conditions else F.count("*")


def _failure_condition(check: ValueCheck | ParentCheck) -> Column:
    checked_column = (
        parent_struct(check.parent, check.key)
        if isinstance(check, ParentCheck)
        else F.col(check.column)
    )
    return F.coalesce(check.fails(checked_column), F.lit(False))


def _parent_column_name(parent: str, key: str) -> str:
    return f"_{parent}_by_{key}"


def _flag_duplicates(
    df: DataFrame, rule: Rule, order_by: Sequence[Column]
) -> DataFrame:
    """Add the failure flag for a uniqueness rule. For large tables, only rows with duplicate keys are sorted."""
    if is_small(df):
        return flag_duplicates(df, rule.check.key, order_by, rule.verdict_column)
    keyed_df = df.withColumn("_key", F.struct(*rule.check.key))
    duplicate_keys_df = materialise(
        keyed_df.groupBy("_key").count().filter("count > 1").select("_key")
    )
    unique_df, duplicates_df = (
        lookup_join(keyed_df, duplicate_keys_df, "_key", how).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    flagged_df = flag_duplicates(
        duplicates_df, rule.check.key, order_by, rule.verdict_column
    )
    return unique_df.withColumn(rule.verdict_column, F.lit(False)).unionByName(
        flagged_df
    )


def _required_parent_columns(
    rules: Sequence[Rule], extra_columns: Sequence[str] = ()
) -> dict[tuple[str, str], set[str]]:
    """Return the columns the rules require for each (parent, key) pair."""
    required_columns = defaultdict(set)
    for rule in rules:
        if isinstance(rule.check, ParentCheck):
            required_columns[rule.check.parent, rule.check.key].update(
                rule.check.columns, extra_columns
            )
    return required_columns


def _parent_tables(
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    extra_columns: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Map each parent column name to a lookup deduplicated by key, reusing any lookup already in ``tables``."""
    lookups = {}
    for (parent, key), required_columns in _required_parent_columns(
        rules, extra_columns
    ).items():
        name = _parent_column_name(parent, key)
        if name in tables:
            lookups[name] = tables[name]
        else:
            columns = [
                column
                for column in tables[parent].columns
                if column in required_columns
            ]
            lookup_value = F.struct(*columns) if columns else F.lit(True)
            lookups[name] = least_rows(tables[parent], key, columns).select(
                key, lookup_value.alias(name)
            )
    return lookups


def _join_parents(
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Mapping[str, DataFrame],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    for parent, key in _required_parent_columns(rules):
        df = lookup_join(
            df, parents[_parent_column_name(parent, key)], key, keys_from=keys_from
        )
    return df
