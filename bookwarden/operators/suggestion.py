"""Profile tables and suggest data quality rules that nearly all rows already satisfy.

Most rule types are derived from one materialised table of value counts. Anything broadcast or collected has one row
per column or per *frequent* value, and a column has at most ``1 / least_value_share`` frequent values.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwarden.operators.counting import value_counts
from bookwarden.operators.stacking import union_by_name, union_with_source
from bookwarden.sources.scratch import materialise

_COLUMN_KEY = ["table_name", "column_name"]
_CANDIDATE_COLUMNS = [
    *_COLUMN_KEY,
    "check_kind",
    "expectation",
    "low",
    "high",
    "allowed",
    "records_checked",
    "records_failed",
]


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds that a pattern in the data must meet to be suggested as a rule."""

    least_conforming: float = 0.95
    least_value_share: float = 0.01
    most_listed_values: int = 20
    range_tail: float = 0.005
    least_rows: int = 30

    def suffices(self) -> Column:
        checked = F.col("records_checked")
        return (checked >= self.least_rows) & (
            F.col("records_failed") <= checked * (1 - self.least_conforming)
        )

    def is_common(self) -> Column:
        return (F.col("rows") > 1) & (
            F.col("rows") >= self.least_value_share * F.col("records_checked")
        )


def suggest_rules(
    tables: Mapping[str, DataFrame],
    thresholds: SuggestionThresholds = SuggestionThresholds(),
) -> DataFrame:
    """Return candidate rules, each with the exact number of rows that would currently fail it.

    The ``check_kind`` values are filled, listed, format, length, unique, link, range, period and dependency.
    """
    counts_df = materialise(
        union_with_source({name: _count_values(df) for name, df in tables.items()})
    )
    column_totals_df = counts_df.groupBy(*_COLUMN_KEY).agg(
        *_row_count_aggregates(F.isnull("value")), F.count("*").alias("different")
    )
    column_stats_df = materialise(
        column_totals_df.withColumnRenamed("records_failed", "nulls")
    )
    value_stats_df = counts_df.join(F.broadcast(column_stats_df), _COLUMN_KEY)
    text_rules_df = materialise(
        _drop_redundant_rules(
            _profile_text_columns(value_stats_df, thresholds).filter(
                thresholds.suffices()
            )
        )
    )
    unique_keys_df = _suggest_unique_keys(column_stats_df, text_rules_df).filter(
        thresholds.suffices()
    )
    candidate_dfs = [
        _build_candidates(
            column_stats_df.withColumnRenamed("nulls", "records_failed"),
            "filled",
            F.lit("is not null"),
        ),
        text_rules_df,
        unique_keys_df,
        _suggest_foreign_keys(
            counts_df, column_stats_df.select(_COLUMN_KEY), unique_keys_df
        ),
        *_suggest_ranges(tables, counts_df, thresholds),
        *_suggest_dependencies(
            tables,
            value_stats_df.filter(thresholds.is_common()),
            text_rules_df,
            thresholds,
        ),
    ]
    return (
        union_by_name(candidate_dfs)
        .filter(thresholds.suffices())
        .select(_CANDIDATE_COLUMNS)
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Return each column's distinct values as strings, including null, with their counts in the ``rows`` column."""
    text_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return union_by_name(
        counts_df.select(
            F.col("_column").alias("column_name"),
            F.col("_column").isin(text_columns).alias("is_text"),
            F.coalesce(*[F.col(name).cast("string") for name in columns]).alias(
                "value"
            ),
            F.col("_times").alias("rows"),
        )
        for columns, counts_df in value_counts(df).items()
    )


def _row_count_aggregates(failure_condition: Column) -> list[Column]:
    """Build aggregates over value counts for the total rows and the rows that match ``failure_condition``."""
    failed_count = F.when(failure_condition, F.col("rows")).otherwise(0)
    return [
        F.sum("rows").alias("records_checked"),
        F.sum(failed_count).alias("records_failed"),
    ]


def _build_candidates(df: DataFrame, check_kind: str, expectation: Column) -> DataFrame:
    return df.withColumns({"check_kind": F.lit(check_kind), "expectation": expectation})


def _profile_text_columns(
    value_stats_df: DataFrame, thresholds: SuggestionThresholds
) -> DataFrame:
    """Find the frequent values, formats and lengths of string columns. A format is a value with each digit masked as 9."""
    check_kind = F.col("check_kind")
    feature = F.col("trait")
    features = {
        "listed": F.when(thresholds.is_common(), F.col("value")),
        "format": F.translate("value", "012345678", "9" * 9),
        "length": F.length("value").cast("string"),
    }
    group_columns = [*_COLUMN_KEY, "records_checked", "nulls"]
    length = F.when(check_kind == "length", feature.try_cast("int"))
    profile_df = (
        value_stats_df.filter("is_text")
        .withColumns(features)
        .unpivot([*group_columns, "rows"], list(features), "check_kind", "trait")
        .dropna(subset="trait")
        .groupBy(*group_columns, "check_kind", "trait")
        .agg(F.sum("rows").alias("rows"))
        .filter(
            thresholds.is_common() & ((check_kind != "format") | feature.contains("9"))
        )
        .groupBy(*group_columns, "check_kind")
        .agg(
            F.sort_array(F.collect_list(feature)).alias("allowed"),
            F.min(length).alias("low"),
            F.max(length).alias("high"),
            F.expr("records_checked - nulls - SUM(rows)").alias("records_failed"),
        )
    )
    allowed_text = F.array_join("allowed", ", ")
    allowed_count = F.size("allowed")
    is_contiguous = F.col("high") - F.col("low") + 1 == allowed_count
    expectation = (
        F.when(
            check_kind == "length",
            F.format_string("has %d to %d characters", "low", "high"),
        )
        .when(
            check_kind == "format", F.format_string("is written like %s", allowed_text)
        )
        .otherwise(F.format_string("is one of %s", allowed_text))
    )
    bounds = {bound: F.col(bound).cast("string") for bound in ("low", "high")}
    return profile_df.filter(
        F.coalesce(is_contiguous, allowed_count <= thresholds.most_listed_values)
    ).withColumns(
        {
            "expectation": expectation,
            "allowed": F.when(check_kind != "length", F.col("allowed")),
            **bounds,
        }
    )


def _drop_redundant_rules(text_rules_df: DataFrame) -> DataFrame:
    """Drop format and length rules for columns with an allowed-values rule, which already implies both."""
    is_list = F.col("check_kind") == "listed"
    has_list = F.bool_or(is_list).over(Window.partitionBy(*_COLUMN_KEY))
    return text_rules_df.withColumn("is_implied", has_list & ~is_list).filter(
        "NOT is_implied"
    )


def _suggest_unique_keys(
    column_stats_df: DataFrame, text_rules_df: DataFrame
) -> DataFrame:
    """Suggest uniqueness rules only for columns with an ID-like format, since amounts can be unique by chance."""
    id_columns_df = column_stats_df.join(
        text_rules_df.filter("check_kind = 'format'"), _COLUMN_KEY, "left_semi"
    )
    duplicate_counts_df = id_columns_df.withColumn(
        "records_failed", F.col("records_checked") - F.col("different")
    )
    return _build_candidates(duplicate_counts_df, "unique", F.lit("has no value twice"))


def _suggest_foreign_keys(
    counts_df: DataFrame, columns_df: DataFrame, unique_keys_df: DataFrame
) -> DataFrame:
    """Suggest foreign keys for columns whose values appear in another table's unique key of the same name."""
    pairs_df = unique_keys_df.selectExpr("table_name AS parent", "column_name").join(
        columns_df, "column_name"
    )
    pairs_df = F.broadcast(materialise(pairs_df.filter("table_name != parent")))
    parent_values_df = counts_df.selectExpr(
        "table_name AS parent", "column_name", "value", "true AS found"
    )
    joined_df = counts_df.join(pairs_df, _COLUMN_KEY).join(
        parent_values_df.join(pairs_df, ["parent", "column_name"], "left_semi"),
        ["parent", "column_name", "value"],
        "left",
    )
    foreign_keys_df = joined_df.groupBy(*_COLUMN_KEY, "parent").agg(
        *_row_count_aggregates(F.isnull("found"))
    )
    return _build_candidates(
        foreign_keys_df,
        "link",
        F.format_string("is found in %s.%s", "parent", "column_name"),
    )


def _suggest_ranges(
    tables: Mapping[str, DataFrame],
    counts_df: DataFrame,
    thresholds: SuggestionThresholds,
) -> list[DataFrame]:
    """Suggest bounds for decimal (``range``) and date (``period``) columns, excluding outliers.

    The central interval runs from the ``range_tail`` quantile to the ``1 - range_tail`` quantile. An outlier lies
    outside it by more than a tenth of its width or, for decimals, has a lower sign than the lower quantile.
    """

    def build_quantile_agg(name: str, dtype: str) -> Column:
        numeric_value, check_kind = (
            (F.unix_date(name), "period") if dtype == "date" else (F.col(name), "range")
        )
        quantiles = F.percentile_approx(
            numeric_value.cast("double"),
            [thresholds.range_tail, 1 - thresholds.range_tail],
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(check_kind).alias("check_kind"),
            quantiles.alias("bulk"),
        )

    quantiles_by_table = {}
    for table, df in tables.items():
        if quantile_aggs := [
            build_quantile_agg(name, dtype)
            for name, dtype in df.dtypes
            if dtype.startswith(("decimal", "date"))
        ]:
            quantiles_by_table[table] = (
                df.agg(F.array(*quantile_aggs).alias("bulks"))
                .select(F.inline("bulks"))
                .dropna()
            )
    if not quantiles_by_table:
        return []
    is_date = F.col("check_kind") == "period"
    value = F.col("value")
    low = F.col("bulk")[0]
    high = F.col("bulk")[1]
    numeric_value = F.when(is_date, F.unix_date(value.try_cast("date"))).otherwise(
        value.try_cast("double")
    )
    margin = (high - low) / 10
    is_inlier = numeric_value.between(low - margin, high + margin) & (
        is_date | (F.signum(numeric_value) >= F.signum(low))
    )
    ranges_df = (
        counts_df.join(F.broadcast(union_with_source(quantiles_by_table)), _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY, "check_kind")
        .agg(
            *_row_count_aggregates(~is_inlier),
            F.min_by(value, F.when(is_inlier, numeric_value)).alias("low"),
            F.max_by(value, F.when(is_inlier, numeric_value)).alias("high"),
        )
    )
    return [
        ranges_df.withColumn(
            "expectation", F.format_string("lies from %s to %s", "low", "high")
        )
    ]


def _count_co_occurrences(
    df: DataFrame, frequent_values: Mapping[str, list[str]]
) -> DataFrame:
    """Count co-occurrences of each frequent ``given`` value with other columns' values. Infrequent values become null."""
    string_exprs = {name: F.col(name).cast("string") for name in frequent_values}
    masked_columns = [
        F.when(text.isin(frequent_values[name]), text).alias(name)
        for name, text in string_exprs.items()
    ]
    value_map = F.create_map(
        *[expr for name in frequent_values for expr in (F.lit(name), F.col(name))]
    )
    return (
        df.groupBy(*masked_columns)
        .agg(F.count("*").alias("_rows"))
        .select(value_map.alias("cells"), F.col("_rows").alias("rows"))
        .select("*", F.explode("cells").alias("given_column", "given"))
        .select(
            "given_column",
            "given",
            "rows",
            F.explode("cells").alias("column_name", "value"),
        )
        .filter("given IS NOT NULL AND given_column != column_name")
    )


def _suggest_dependencies(
    tables: Mapping[str, DataFrame],
    frequent_values_df: DataFrame,
    text_rules_df: DataFrame,
    thresholds: SuggestionThresholds,
) -> list[DataFrame]:
    """Suggest rules where a category almost always determines another column's value, unless all categories share it."""
    frequent_values: dict[str, dict[str, list[str]]] = {}
    for table, column, values in (
        frequent_values_df.groupBy(*_COLUMN_KEY).agg(F.collect_list("value")).collect()
    ):
        frequent_values.setdefault(table, {})[column] = values
    if not frequent_values:
        return []
    categorical_columns_df = text_rules_df.filter("check_kind = 'listed'").selectExpr(
        "table_name", "column_name AS given_column"
    )
    modes_df = (
        union_with_source(
            {
                table: _count_co_occurrences(tables[table], values_by_column)
                for table, values_by_column in frequent_values.items()
            }
        )
        .join(
            F.broadcast(categorical_columns_df),
            categorical_columns_df.columns,
            "left_semi",
        )
        .groupBy(*_COLUMN_KEY, "given_column", "given", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*_COLUMN_KEY, "given_column", "given")
        .agg(
            F.max_by("value", "rows").alias("value"),
            F.sum("rows").alias("records_checked"),
            (F.sum("rows") - F.max("rows")).alias("records_failed"),
        )
    )
    category_count = F.count("*").over(Window.partitionBy(*_COLUMN_KEY, "given_column"))
    same_mode_count = F.count("*").over(
        Window.partitionBy(*_COLUMN_KEY, "given_column", "value")
    )
    dependencies_df = modes_df.withColumn(
        "is_special", same_mode_count < category_count
    ).filter("is_special AND value IS NOT NULL")
    expectation = F.format_string(
        "is %s where %s is %s", "value", "given_column", "given"
    )
    return [_build_candidates(dependencies_df, "dependency", expectation)]
