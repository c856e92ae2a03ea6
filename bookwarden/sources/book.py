"""Read the book and its feeds with their declared schemas.

A *source* is a directory that stores each table as ``<table>.parquet``, either a file or a directory of files. A
warehouse root is also a valid source and resolves to the current version of its ``dw`` tables. ``<root>/validated``
and ``<root>/released`` resolve to the current tables of the other two books that a warehouse may contain.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookwarden.session import run_concurrently
from bookwarden.sources.dictionary import BOOK_SCHEMAS, PRIOR_TABLES, SCHEMAS
from bookwarden.sources.files import Location
from bookwarden.sources.warehouse import Warehouse

Book = Mapping[str, DataFrame]


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different data type."""


def table_path(spark: SparkSession, source: str, table: str) -> str:
    """Resolve the path of a table within a source."""
    parquet_location = Location(spark, f"{source}/{table}.parquet")
    if parquet_location.exists():
        return parquet_location.absolute()
    root, _, namespace = Location(spark, source).absolute().rpartition("/")
    paths = Warehouse(spark, source).folders(f"dw.{table}") or Warehouse(
        spark, root
    ).folders(f"{namespace}.{table}")
    if not paths:
        raise FileNotFoundError(f"{source} holds no table {table}")
    return paths[-1]


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table with its declared schema and column order."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(spark, source, table))


def read_book(spark: SparkSession, source: str, *tables: str) -> dict[str, DataFrame]:
    """Read the given tables into a dict keyed by name. Defaults to the four book tables."""
    return {table: read_table(spark, source, table) for table in tables or BOOK_SCHEMAS}


def read_with_schema_check(
    spark: SparkSession, source: str, *tables: str
) -> dict[str, DataFrame]:
    """Like :func:`read_book`, but raise if a declared column is missing or has a different data type.

    Spark reads a missing column as all nulls, and nulls pass most rules, so jobs that validate records use this reader.
    """

    def find_mismatches(table: str) -> list[str]:
        try:
            actual = dict(
                spark.read.option("mergeSchema", "true")
                .parquet(table_path(spark, source, table))
                .dtypes
            )
        except AnalysisException as error:
            # Treat a directory with no data files yet as an empty table.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return []
            raise
        expected = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[table]
        }
        return [
            f"{table}.{name} is {actual.get(name, 'missing')}, declared as {data_type}"
            for name, data_type in expected.items()
            if actual.get(name) != data_type
        ]

    if mismatches := sum(
        run_concurrently(spark, find_mismatches, tables or BOOK_SCHEMAS).values(), []
    ):
        raise SchemaMismatch("; ".join(mismatches))
    return read_book(spark, source, *tables)


def read_prior(
    spark: SparkSession, source: str, prior: str | None = None
) -> dict[str, DataFrame]:
    """Read a previous load from the ``prior`` source, or by default from the ``<table>_prior`` tables in ``source``."""
    if prior:
        return read_with_schema_check(spark, prior)
    return dict(
        zip(
            PRIOR_TABLES,
            read_with_schema_check(spark, source, *PRIOR_TABLES.values()).values(),
        )
    )


def list_table_files(spark: SparkSession, source: str, *tables: str) -> DataFrame:
    """List each table file's ``file_path``, ``file_size`` and ``file_modification_time`` without reading its data."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load(
        [table_path(spark, source, table) for table in tables or BOOK_SCHEMAS]
    )
    return files_df.select(
        *[
            F.col(f"_metadata.file_{field}")
            for field in ("path", "size", "modification_time")
        ]
    )


def store_book(
    warehouse: Warehouse, book: Book, namespace: str = "dw", version: int | None = None
) -> Book:
    """Atomically replace the book's tables in a namespace and return the stored tables."""
    stored = warehouse.replace_all(
        {f"{namespace}.{table}": df for table, df in book.items()}, version
    )
    return dict(zip(book, stored.values()))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results that is embedded in the query plan and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
