"""Idempotent batch upserts and incremental updates for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwarden.operators.joins import semi_join, anti_join, bloom_semi_join
from bookwarden.operators.survivors import get_latest_rows
from bookwarden.sources.catalog import PART_COLUMN
from bookwarden.sources.warehouse import Warehouse

_CHANGE_NO = "change_no"


class KeyedTable:
    """A large merge-on-read table where an upsert replaces all rows for its key without a full rewrite each time.

    Data is stored in ``<name>_base`` and ``<name>_changes``, and ``name`` is a view that merges the two. Every
    ``fold_every`` batches, the changes are compacted into a new base to bound the cost of reads.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, key: str, fold_every: int = 30
    ) -> None:
        self.warehouse = warehouse
        self._name = name
        self._base = f"{name}_base"
        self._changes = f"{name}_changes"
        self._key = key
        self._fold_every = fold_every
        self._viewed_base: int | None = None

    def open_with(self, initial_df: DataFrame) -> KeyedTable:
        """Initialise the table with ``initial_df`` as batch 0, unless it already exists."""
        if not self.warehouse.numbers(self._base):
            self.warehouse.replace(self._base, initial_df, edition=0)
        return self

    def last_number(self) -> int:
        return self.warehouse.next_number(self._changes) - 1

    def changes(self, first: int, last: int | None = None) -> DataFrame:
        """Return the latest change per key in batches ``first`` to ``last``."""
        changes_df = self.warehouse.read(self._changes, first=first, last=last)
        return get_latest_rows(changes_df, self._key, [_CHANGE_NO]).drop(_CHANGE_NO)

    def rows(self, last: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot as of batch ``last``, optionally filtered to ``keys``."""
        base_batch_id = self._folded(last)
        base_df = self.warehouse.read(self._base, last=base_batch_id)
        if not self.warehouse.folders(
            self._changes, first=base_batch_id + 1, last=last
        ):
            return (
                base_df if keys is None else bloom_semi_join(base_df, keys, self._key)
            )
        changes_df = self.changes(base_batch_id + 1, last)
        if keys is None:
            return anti_join(base_df, changes_df, self._key).unionByName(changes_df)
        changes_df = semi_join(changes_df, keys, self._key)
        unchanged_keys_df = (
            keys.select(self._key).distinct().join(changes_df, self._key, "left_anti")
        )
        return bloom_semi_join(base_df, unchanged_keys_df, self._key).unionByName(
            changes_df
        )

    def newer(
        self,
        incoming_df: DataFrame,
        order_by: Sequence[str],
        batch_id: int,
        recall: Sequence[str] = (),
    ) -> DataFrame:
        """Return each key's latest incoming row by ``order_by``, if newer than any row stored before ``batch_id``.

        The ``stored`` struct holds the ``recall`` columns of the row it would replace. Keys must not be null.
        """
        snapshot_df = self.rows(batch_id - 1, keys=incoming_df).select(
            self._key, *order_by, *recall
        )
        stored_df = snapshot_df.groupBy(self._key).agg(
            F.max(F.struct(*order_by, *recall)).alias("stored")
        )
        is_newer = F.struct(*order_by) > F.struct(
            *[f"stored.{name}" for name in order_by]
        )
        latest_df = get_latest_rows(incoming_df, self._key, order_by)
        return latest_df.join(stored_df, self._key, "left").filter(
            F.isnull("stored") | is_newer
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key. An uninitialised table starts empty."""
        self.open_with(changes_df.limit(0))
        columns = self.warehouse.read(self._base).columns
        self.warehouse.append(
            self._changes,
            changes_df.select(*columns, F.lit(batch_id).alias(_CHANGE_NO)),
            batch_id,
        )
        if batch_id - self._folded() >= self._fold_every:
            self.warehouse.replace(self._base, self.rows(), edition=batch_id)
        if self._viewed_base != self._folded():
            self._define_view(", ".join(columns))

    def _folded(self, last: int | None = None) -> int:
        """Return the ID of the last batch compacted into the base, as of batch ``last`` if given."""
        return max(
            batch_id
            for batch_id in self.warehouse.numbers(self._base)
            if last is None or batch_id <= last
        )

    def _define_view(self, columns: str) -> None:
        self._viewed_base = self._folded()
        base = self.warehouse.register(self._base)
        changes = self.warehouse.catalog.qualified(self._changes)
        query = f"""
            WITH recent AS (SELECT * FROM {changes} WHERE {PART_COLUMN} > {self._viewed_base}),
                 changed AS (SELECT MAX_BY(STRUCT({columns}), {_CHANGE_NO}) AS latest FROM recent GROUP BY {self._key})
            SELECT {columns} FROM {base} LEFT ANTI JOIN recent USING ({self._key})
            UNION ALL SELECT latest.* FROM changed
        """
        self.warehouse.catalog.define_view(self._name, query)


def insert_new_rows(
    warehouse: Warehouse, name: str, df: DataFrame, key: str
) -> DataFrame:
    """Insert the rows whose unique ``key`` is not yet in the table, and return the full table."""
    warehouse.append(
        name,
        anti_join(df, warehouse.read(name), key) if warehouse.numbers(name) else df,
    )
    return warehouse.read(name)


def update_running_totals(
    warehouse: Warehouse,
    name: str,
    increments_df: DataFrame,
    group_columns: Sequence[str],
    version: int,
) -> DataFrame:
    """Add the increments to the totals stored in ``name`` before ``version``. The caller writes the result as that version."""
    sum_aggs = [
        F.sum(column).cast(dtype).alias(column)
        for column, dtype in increments_df.dtypes
        if column not in group_columns
    ]
    if warehouse.folders(name, last=version - 1):
        increments_df = increments_df.unionByName(
            warehouse.read(name, last=version - 1).select(increments_df.columns)
        )
    return increments_df.groupBy(*group_columns).agg(*sum_aggs)
