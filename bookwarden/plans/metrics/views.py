"""Publish the metrics as catalog views so that all reporting tools share the same definitions."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bookwarden.operators.stacking import union_by_name, union_with_source
from bookwarden.plans.controls.validation import (
    VALIDATED_NAMESPACE,
    store_validated_book,
)
from bookwarden.plans.metrics.definitions import VIEWS
from bookwarden.session import run_concurrently
from bookwarden.sources.book import read_with_schema_check, table_path
from bookwarden.sources.dictionary import SCHEMAS
from bookwarden.sources.warehouse import Warehouse

RAW_NAMESPACE = "raw"
METRIC_VALUE_TYPE = DecimalType(30, 6)

_TABLES = sorted({table for view in VIEWS.values() for table in view.tables})
_GROUP_COLUMNS = ("group_1", "group_2")
METRIC_KEY = ("view_name", *_GROUP_COLUMNS, "measure")


def publish_views(
    warehouse: Warehouse, namespace: str = "dw", over: str | None = None
) -> dict[str, DataFrame]:
    """Create or replace the metric views in ``namespace`` and return them as DataFrames keyed by view name.

    The views query the book tables in ``over`` (default: ``namespace``). They are not materialised, so they always
    reflect the current table contents.
    """
    spark = warehouse.spark
    catalog = warehouse.catalog
    tables = {
        table: catalog.qualified(f"{over or namespace}.{table}") for table in _TABLES
    }
    catalog.define_views(
        {
            f"{namespace}.{view}": metric.query.format(**tables)
            for view, metric in VIEWS.items()
        }
    )
    return run_concurrently(
        spark, lambda view: spark.table(catalog.qualified(f"{namespace}.{view}")), VIEWS
    )


def figures(
    views: Mapping[str, DataFrame], value_col: str = "measure_value"
) -> DataFrame:
    """Unpivot and union the views into a long-format table with one row per view row and measure."""
    unpivoted = {}
    for view, df in views.items():
        groups = VIEWS[view].groups
        group_exprs = [
            f"STRING({group or 'NULL'}) AS {alias}"
            for alias, group in zip_longest(_GROUP_COLUMNS, groups)
        ]
        measure_exprs = [
            f"CAST({name} AS {METRIC_VALUE_TYPE.simpleString()})"
            for name in df.columns
            if name not in groups
        ]
        unpivoted[view] = df.selectExpr(*group_exprs, *measure_exprs).unpivot(
            _GROUP_COLUMNS, None, "measure", value_col
        )
    return union_with_source(unpivoted, "view_name")


def _build_parquet_query(table: str, path: str) -> str:
    return f"SELECT {', '.join(SCHEMAS[table].names)} FROM parquet.`{path.replace('`', '``')}`"


def metric_views_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the six metrics as ``dw.vw_*`` views without copying the source data, and return their values.

    If the source is the target warehouse, the views query its ``dw`` tables. Any other source is exposed through
    ``raw.<table>`` views, which list the files again on every query, and the ``dw`` tables are not modified.
    """
    warehouse = Warehouse(spark, target)
    paths = {table: table_path(spark, source, table) for table in _TABLES}
    if all([path] == warehouse.folders(f"dw.{table}") for table, path in paths.items()):
        for table in _TABLES:
            warehouse.register(f"dw.{table}")
        return figures(publish_views(warehouse))
    warehouse.catalog.define_views(
        {
            f"{RAW_NAMESPACE}.{table}": _build_parquet_query(table, paths[table])
            for table in paths
        }
    )
    return figures(publish_views(warehouse, over=RAW_NAMESPACE))


def validated_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the metrics over validated records and compare them with the raw values to show the impact of defects."""
    book = read_with_schema_check(spark, source)
    warehouse = Warehouse(spark, target)
    store_validated_book(book, warehouse)
    raw = figures(
        {view: metric.on(book) for view, metric in VIEWS.items()}, "raw_value"
    )
    validated = figures(
        publish_views(warehouse, VALIDATED_NAMESPACE), "validated_value"
    )
    return (
        union_by_name([raw, validated])
        .groupBy(*METRIC_KEY)
        .agg(
            F.max("raw_value").alias("raw_value"),
            F.max("validated_value").alias("validated_value"),
        )
        .withColumn(
            "value_change",
            (F.col("validated_value") - F.col("raw_value")).cast(METRIC_VALUE_TYPE),
        )
    )
