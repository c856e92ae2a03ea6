"""Inject known defects into a table to verify that data quality checks detect them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.functions.conditions import matching_labels
from bookwarden.functions.draws import RandomDraws
from bookwarden.operators.sampling import flag_bottom_k
from bookwarden.operators.stacking import union_by_name
from bookwarden.operators.survivors import row_sort_order
from bookwarden.sources.book import create_literal_df

INJECTED_DEFECTS_COLUMN = "planted"


@dataclass(frozen=True)
class Edit:
    """Modify one column in exactly ``count`` rows matching the SQL predicate ``among``, or all matches if fewer."""

    label: str
    count: int
    column: str
    change: Callable[[Column, RandomDraws], Column]
    among: str = "true"

    def ticket(self, draws: RandomDraws) -> Column:
        """Return the sampling key, which is null for ineligible rows. Rows with the lowest keys are modified."""
        return F.when(F.expr(self.among), draws.ticket(self.label))


@dataclass(frozen=True)
class Duplication:
    """Append a duplicate of each of the first ``count`` rows in sort order, with any edits applied."""

    label: str
    count: int = 1


@dataclass(frozen=True)
class Addition:
    """Append the given rows."""

    label: str
    rows: Sequence[tuple]


Defect = Edit | Duplication | Addition


def inject_defects(df: DataFrame, defects: Sequence[Defect], seed: int) -> DataFrame:
    """Inject ``defects`` and record the labels of those applied to each row in the ``planted`` column.

    Row selection depends only on the seed and row values, so it is independent of ordering and partitioning and needs
    no primary key. Edits sample rows independently and may overlap. The table is not shuffled.
    """
    draws = RandomDraws.of_whole_row(seed, df.columns)
    sample_specs = {}
    column_exprs = {name: F.col(name) for name in df.columns}
    edit_flags = {}
    for edit in sorted(
        (defect for defect in defects if isinstance(defect, Edit)),
        key=lambda edit: edit.label,
    ):
        flag_col = f"_hit_{len(edit_flags)}"
        sample_specs[flag_col] = (edit.ticket(draws), edit.count)
        edit_flags[edit.label], old_value = F.col(flag_col), column_exprs[edit.column]
        column_exprs[edit.column] = F.when(
            F.col(flag_col), edit.change(old_value, draws)
        ).otherwise(old_value)

    flagged_df = flag_bottom_k(df, sample_specs)
    edited_cols = [expr.alias(name) for name, expr in column_exprs.items()]
    output_dfs = [
        flagged_df.select(
            *edited_cols, matching_labels(edit_flags).alias(INJECTED_DEFECTS_COLUMN)
        )
    ]
    for defect in defects:
        if isinstance(defect, Duplication):
            added_df = (
                flagged_df.orderBy(row_sort_order(flagged_df.columns))
                .limit(defect.count)
                .select(edited_cols)
            )
        elif isinstance(defect, Addition):
            added_df = create_literal_df(
                df.sparkSession, defect.rows, df.schema.toNullable().toDDL()
            )
        else:
            continue
        output_dfs.append(
            added_df.withColumn(INJECTED_DEFECTS_COLUMN, F.lit(defect.label))
        )
    return union_by_name(output_dfs)


def select_defect_candidates(df: DataFrame, defect: Defect, seed: int) -> DataFrame:
    """Return up to ``defect.count`` rows on which :func:`inject_defects` applies the defect as on the full table.

    The rows are collected in a single scan and embedded in the query plan, so using them doesn't rescan the source.
    """
    if isinstance(defect, Addition):
        return df.limit(0)
    if isinstance(defect, Edit):
        sortable_df = df.select(
            defect.ticket(RandomDraws.of_whole_row(seed, df.columns)).alias("_ticket"),
            "*",
        )
    else:
        sortable_df = df
    candidates_df = (
        sortable_df.orderBy(row_sort_order(sortable_df.columns))
        .limit(defect.count)
        .select(df.columns)
    )
    return df.sparkSession.createDataFrame(candidates_df.toArrow(), df.schema).coalesce(
        1
    )
