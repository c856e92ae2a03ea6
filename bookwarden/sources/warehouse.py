"""Versioned Parquet table storage.

Every write goes to a new subfolder and is visible only once Spark has marked it complete. An interrupted job therefore
leaves each table unchanged, a table can be rebuilt from its own data, and no stored file is ever overwritten::

    <root>/dw/policies/edition-000002-1/   full-refresh table: the highest edition (version) is current
    <root>/dq/history/part-000005-2/       append table: all parts are read, each from its latest complete attempt

The folders of a multi-table write end in a shared commit ID, and are visible only once ``<root>/_commits/<commit_id>``
exists. Their catalog entries are updated after the commit.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from bookwarden.session import run_concurrently
from bookwarden.sources.catalog import Catalog
from bookwarden.sources.files import SUCCESS_MARKER, Location, ManagedFolder
from bookwarden.sources.scratch import create_scratch_folder

_EDITION, _PART = "edition", "part"
_FOLDER_NAME_PATTERN = re.compile(rf"({_EDITION}|{_PART})-(\d+)-(\d+)(?:-(\w+))?")


@dataclass(frozen=True)
class StagedData:
    """Rows already written to warehouse staging, which can be promoted to a table without a rewrite."""

    rows: DataFrame
    folder: ManagedFolder
    name: str


TableContent = DataFrame | StagedData


def _is_version_folder(folder: str) -> bool:
    return folder.rsplit("/", 1)[1].startswith(_EDITION)


class Warehouse:
    """Manages tables named ``namespace.table`` under one root. Each table supports one writer at a time.

    Without a root, the warehouse is temporary and lives in scratch space until the application ends. ``prefix`` is
    prepended to its catalog namespaces and defaults to ``spark.bookwarden.catalogPrefix``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, prefix: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(
            spark,
            (
                create_scratch_folder(spark) if root is None else Location(spark, root)
            ).absolute(),
        )
        self.catalog = Catalog(spark, self.root.path, prefix, is_trial=root is None)
        self._schemas: dict[str, StructType] = {}
        self._complete: set[str] = set()

    def replace(
        self, name: str, df: DataFrame, edition: int | None = None
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored rows."""
        return self.replace_all({name: df}, edition)[name]

    def replace_all(
        self, tables: Mapping[str, TableContent], edition: int | None = None
    ) -> dict[str, DataFrame]:
        """Replace several tables concurrently. If any write is interrupted, all of them are left unchanged."""
        folders = self._write_all(tables, _EDITION, edition)
        for name, folder in folders.items():
            self.catalog.point_table(name, self._schemas[name], folder)
        return {name: self._read(name, [folder]) for name, folder in folders.items()}

    def append(self, name: str, df: DataFrame, part: int | None = None) -> DataFrame:
        """Append ``df`` to a table and return the stored rows. Rewriting a part replaces only that part."""
        return self.append_all({name: df}, part)[name]

    def append_all(
        self, tables: Mapping[str, TableContent], part: int | None
    ) -> dict[str, DataFrame]:
        """Append the same part number to several tables, with the same atomicity as :meth:`replace_all`."""
        folders = self._write_all(tables, _PART, part)
        for name in folders:
            committed = self._written(name)
            self.catalog.point_part(
                name,
                self._schemas[name],
                committed,
                max(committed) if part is None else part,
            )
        return {name: self._read(name, [folder]) for name, folder in folders.items()}

    def sift(
        self, df: DataFrame, is_rejected: Column
    ) -> tuple[TableContent, DataFrame]:
        """Split ``df`` in a single pass into valid rows, staged for storage, and rejected rows (expected to be few)."""
        staging = ManagedFolder(self.spark, f"{self.root.path}/_staging")
        df.withColumn("rejected", is_rejected).write.partitionBy("rejected").parquet(
            f"{staging.path}/rows"
        )
        valid_dir = "rows/rejected=false"
        rejected_dir = "rows/rejected=true"
        existing_dirs = [
            name for name in (valid_dir, rejected_dir) if (staging / name).exists()
        ]
        partitions = {
            name: self.spark.read.schema(df.schema).parquet((staging / name).path)
            for name in existing_dirs
        }
        valid_data = (
            StagedData(partitions[valid_dir], staging, valid_dir)
            if valid_dir in partitions
            else df.limit(0)
        )
        return valid_data, partitions.get(rejected_dir, df.limit(0))

    def read(self, name: str, *, first: int = 0, last: int | None = None) -> DataFrame:
        """Read a table, considering only the editions or parts numbered ``first`` to ``last`` inclusive."""
        folders = self.folders(name, first=first, last=last)
        if not folders:
            raise FileNotFoundError(f"{self.root.path} holds no complete table {name}")
        return self._read(name, folders)

    def folders(
        self, name: str, *, first: int = 0, last: int | None = None
    ) -> list[str]:
        """Return the folders that :meth:`read` would read."""
        committed = self._written(name)
        selected = [
            committed[number]
            for number in committed
            if number >= first and (last is None or number <= last)
        ]
        return (
            selected[-1:] if selected and _is_version_folder(selected[-1]) else selected
        )

    def numbers(self, name: str) -> list[int]:
        """Return the committed edition or part numbers in ascending order, or an empty list for a missing table."""
        return list(self._written(name))

    def next_number(self, name: str) -> int:
        return max(self.numbers(name), default=0) + 1

    def written_together(self, left_table: str, right_table: str) -> bool:
        """Return whether the latest writes of two tables belong to the same commit."""
        latest = [
            folder.rsplit("/", 1)[1]
            for name in (left_table, right_table)
            for folder in self.folders(name)[-1:]
        ]
        commit_ids = [_FOLDER_NAME_PATTERN.fullmatch(folder)[4] for folder in latest]
        return (
            len(commit_ids) == 2
            and commit_ids[0] is not None
            and commit_ids[0] == commit_ids[1]
        )

    def register(self, name: str) -> str:
        """Register a table written by an earlier application in the current catalog and return its qualified name."""
        committed = self._written(name)
        schema = self.read(name).schema
        if _is_version_folder(committed[max(committed)]):
            self.catalog.point_table(name, schema, committed[max(committed)])
        else:
            self.catalog.point_part(name, schema, committed, max(committed))
        return self.catalog.qualified(name)

    def superseded(self, name: str) -> list[str]:
        """Return the folders of old editions and abandoned attempts, for the owner's retention policy to expire."""
        table_dir = self._home(name)
        current_folders = set(self.folders(name))
        return [
            path
            for entry in table_dir.names()
            if (path := f"{table_dir.path}/{entry}") not in current_folders
        ]

    def _home(self, name: str) -> Location:
        return self.root / name.replace(".", "/")

    def _attempts(self, name: str) -> list[tuple[int, int, str, str | None]]:
        """List all write attempts, committed or not, as sorted (number, attempt, folder, commit ID) tuples."""
        table_dir = self._home(name)
        matches = filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, table_dir.names()))
        return sorted(
            (int(match[2]), int(match[3]), f"{table_dir.path}/{match[0]}", match[4])
            for match in matches
        )

    def _written(self, name: str) -> dict[int, str]:
        """Map each edition or part number to the folder of its latest committed attempt."""
        committed = {}
        for number, _, folder, commit_id in self._attempts(name):
            if folder in self._complete or self._is_complete(folder, commit_id):
                self._complete.add(folder)
                committed[number] = folder
        return committed

    def _is_complete(self, folder: str, commit_id: str | None) -> bool:
        return (
            self._commit(commit_id).exists()
            if commit_id
            else Location(self.spark, folder).is_complete()
        )

    def _commit(self, commit_id: str) -> Location:
        return self.root / f"_commits/{commit_id}"

    def _write_all(
        self, tables: Mapping[str, TableContent], kind: str, number: int | None
    ) -> dict[str, str]:
        if number is not None and number < 0:
            raise ValueError(f"{kind} numbers start at 0, got {number}")
        # Fail before any write if another warehouse owns one of the namespaces.
        for name in tables:
            self.catalog.qualified(name)
        commit_id = uuid.uuid4().hex[:16] if len(tables) > 1 else None
        folders = run_concurrently(
            self.spark,
            lambda name: self._write(name, tables[name], kind, number, commit_id),
            tables,
        )
        if commit_id:
            self._commit(commit_id).touch()
        self._complete.update(folders.values())
        return folders

    def _write(
        self,
        name: str,
        content: TableContent,
        kind: str,
        number: int | None,
        commit_id: str | None,
    ) -> str:
        number = self.next_number(name) if number is None else number
        attempt = 1 + max(
            (
                prior_attempt
                for n, prior_attempt, *_ in self._attempts(name)
                if n == number
            ),
            default=0,
        )
        folder = self._home(name) / (
            f"{kind}-{number:06d}-{attempt}" + (f"-{commit_id}" if commit_id else "")
        )
        if isinstance(content, StagedData):
            content.folder.hand_over(content.name, folder)
            (folder / SUCCESS_MARKER).touch()
        else:
            content.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(folder.path)
        self._schemas[name] = (
            content.rows if isinstance(content, StagedData) else content
        ).schema
        return folder.path

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if name not in self._schemas:
            self._schemas[name] = self.spark.read.parquet(folders[-1]).schema
        return self.spark.read.schema(self._schemas[name]).parquet(*folders)
