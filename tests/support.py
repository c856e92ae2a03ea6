"""Test helpers for writing small source datasets and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from bookwarden.sources.dictionary import SCHEMAS
from bookwarden.sources.files import SUCCESS_MARKER, Location, ManagedFolder

Record = Mapping[str, object] | Sequence[object]

_PARSERS_BY_TYPE = {
    "date": date.fromisoformat,
    "timestamp": lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC),
    "decimal": Decimal,
}


def write_table(path: Path, table: str, records: Iterable[Record]) -> None:
    """Write one Parquet file. Dates, timestamps and decimals may be given as strings; omitted columns are null."""
    schema, parsed_records = SCHEMAS[table], []
    for record in records:
        values = dict(
            record if isinstance(record, Mapping) else zip(schema.names, record)
        )
        for name, value in values.items():
            if isinstance(value, str):
                values[name] = _PARSERS_BY_TYPE.get(
                    schema[name].dataType.typeName(), str
                )(value)
        parsed_records.append(values)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(parsed_records, to_arrow_schema(schema)), path)


def write_source(
    folder: Path, files_per_table: int = 1, **tables: Sequence[Record]
) -> str:
    """Write a source folder with the given rows. Omitted tables are written empty."""
    for table in SCHEMAS:
        for file_index in range(files_per_table):
            records = tables.get(table, [])[file_index::files_per_table]
            write_table(
                folder / f"{table}.parquet" / f"{file_index}.parquet", table, records
            )
    return str(folder)


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the number of occurrences of each row, keyed by row tuple."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


def to_sorted_lines(df: DataFrame) -> list[str]:
    """Return the rows as sorted, pipe-delimited strings, with nulls as empty fields."""
    return sorted(
        "|".join("" if value is None else str(value) for value in row)
        for row in to_multiset(df).elements()
    )


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def assert_matches_duckdb(df: DataFrame, source: str, sql: str) -> None:
    """Assert that ``df`` has exactly the columns, types and rows that DuckDB returns for ``sql``."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    actual = df.toArrow()
    expected = connect_duckdb(source).sql(sql).to_arrow_table()
    assert get_column_types(actual) == get_column_types(expected)
    assert to_multiset(actual) == to_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table: str, write: int = 1, finished: bool = False) -> Iterator[None]:
    """Fail the enclosed job at the given write of ``table``: mid-write, or just after it if ``finished`` is set."""
    original_write = DataFrameWriter.parquet
    original_move = ManagedFolder.hand_over
    write_counter = count(1)

    def fail_if_target_write(path: str) -> None:
        if f"/{table.replace('.', '/')}/" in path and next(write_counter) == write:
            if not finished:
                Path(path.removeprefix("file:"), SUCCESS_MARKER).unlink(missing_ok=True)
            raise SimulatedJobFailure(f"stopped at {table}")

    def patched_write(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        fail_if_target_write(path)

    def patched_move(staging: ManagedFolder, name: str, destination: Location) -> None:
        original_move(staging, name, destination)
        fail_if_target_write(destination.path)

    with patch.object(DataFrameWriter, "parquet", patched_write), patch.object(
        ManagedFolder, "hand_over", patched_move
    ):
        with pytest.raises(Exception, match=f"stopped at {table}"):
            yield


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans
