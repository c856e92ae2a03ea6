"""Streaming sources that read files from a landing folder or incrementally replay a stored table."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.operators.skew import estimate_size_bytes, get_shuffle_partitions
from bookwarden.sources.book import read_with_schema_check, read_table, list_table_files
from bookwarden.sources.dictionary import SCHEMAS
from bookwarden.sources.files import Location
from bookwarden.sources.scratch import materialise
from bookwarden.sources.warehouse import Warehouse
from bookwarden.streaming.runner import StreamOptions

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES_KEY = "spark.bookwarden.maxBatchBytes"

_DEFAULT_MAX_BATCH_BYTES = 16 * 1024**3
# By default, Spark's file source ignores files more than a week older than the newest one (maxFileAge).
_UNLIMITED_FILE_AGE = "36500d"
_MIN_BYTES_PER_STATE_PARTITION = 1024**2
_MIN_BYTES_PER_FILE = 1024**2
_RANGE_COLUMN = "range_no"


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in a folder, oldest first, using the table's declared schema."""
    return _read_file_stream(spark, folder, table, maxFilesPerTrigger=files_per_batch)


def replay_table(
    warehouse: Warehouse, source: str, table: str, batches: int
) -> DataFrame:
    """Replay a stored table as a stream. Rows added since the last replay arrive in about ``batches`` micro-batches.

    More batches are used if one would otherwise exceed ``spark.bookwarden.maxBatchBytes``.
    """
    staging = _StagingArea(warehouse, table, batches)
    staging.take_in(source)
    delivery_names = [
        delivery.path.rsplit("/", 1)[1] for delivery in staging.deliveries()
    ]
    batch_bytes = staging.batch_bytes(
        estimate_size_bytes(staging.rows(staging.deliveries()[-1:]))
    )
    path_glob = f"{staging.home.path}/{{{','.join(delivery_names)}}}/rows/*.parquet"
    return _read_file_stream(
        warehouse.spark, path_glob, table, maxBytesPerTrigger=batch_bytes
    )


def replay_table_in_order(
    warehouse: Warehouse,
    source: str,
    table: str,
    batches: int,
    order_by: Sequence[str],
    job_name: str,
) -> Iterator[DataFrame]:
    """Like :func:`replay_table`, but yield one stream per consecutive ``order_by`` range the job has not processed.

    Run each stream to completion, using the same checkpoint, before requesting the next.
    """
    staging = _StagingArea(warehouse, table, batches, order_by)
    staging.take_in(source)
    for delivery in staging.deliveries():
        range_folders = [
            f"rows/{name}"
            for name in (delivery / "rows").names()
            if name.startswith(_RANGE_COLUMN)
        ]
        for range_index, folder in enumerate(range_folders or ["rows"]):
            processed_marker = delivery / f"worked-off/{job_name}-{range_index}"
            if not processed_marker.exists():
                yield _read_file_stream(
                    warehouse.spark, f"{delivery.path}/{folder}/*.parquet", table
                )
                processed_marker.touch()


def get_replay_options(spark: SparkSession, source: str, table: str) -> StreamOptions:
    """Return the options for replaying a table through a stateful job.

    Every state partition costs a commit per batch, so a small feed uses fewer partitions than the session default.
    """
    df = read_table(spark, source, table)
    num_partitions = 1 + math.ceil(
        estimate_size_bytes(df) / _MIN_BYTES_PER_STATE_PARTITION
    )
    return StreamOptions(
        state_partitions=min(num_partitions, get_shuffle_partitions(df))
    )


def _read_file_stream(
    spark: SparkSession, path: str, table: str, **rate_limits: int
) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **rate_limits)
        .parquet(path)
    )


class _StagingArea:
    """Stores the rows ingested from a source table as numbered, immutable deliveries.

    Each delivery contains its data in ``rows`` and, written last, a ``files`` manifest of the source at that time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        batches: int,
        order_by: Sequence[str] = (),
    ) -> None:
        self.home = warehouse.root / f"_inbox/{'-'.join([table, *order_by])}"
        self._spark = warehouse.spark
        self._table = table
        self._batches = batches
        self._order = order_by

    def deliveries(self) -> list[Location]:
        return [
            self.home / name
            for name in self.home.names()
            if (self.home / name / "files").is_complete()
        ]

    def rows(self, deliveries: Sequence[Location]) -> DataFrame:
        reader = self._spark.read.schema(SCHEMAS[self._table]).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*[f"{delivery.path}/rows" for delivery in deliveries])

    def batch_bytes(self, delivery_bytes: int) -> int:
        max_bytes = int(
            self._spark.conf.get(MAX_BATCH_BYTES_KEY, str(_DEFAULT_MAX_BATCH_BYTES))
        )
        return max(1, min(max_bytes, math.ceil(delivery_bytes / self._batches)))

    def take_in(self, source: str) -> None:
        """Stage the rows from new source files as a delivery.

        If a previously ingested file is missing or modified, the table is treated as replaced and only rows not
        already staged are ingested. Deletes are not propagated, because the stream is append-only.
        """
        files = materialise(list_table_files(self._spark, source, self._table))
        source_df = read_with_schema_check(self._spark, source, self._table)[
            self._table
        ]
        prior_deliveries = self.deliveries()
        known_files = (
            self._spark.read.parquet(f"{prior_deliveries[-1].path}/files")
            if prior_deliveries
            else files.limit(0)
        )
        is_replaced = (
            bool(prior_deliveries) and not known_files.exceptAll(files).isEmpty()
        )
        new_files = (
            files
            if is_replaced
            else files.join(known_files, files.columns, "left_anti")
        )
        size_bytes, min_mtime = new_files.agg(
            F.sum("file_size"), F.min(F.unix_micros("file_modification_time"))
        ).first()
        if prior_deliveries and size_bytes is None:
            return
        # Filter on modification time so that Spark skips most previously ingested files.
        recent_df = source_df.filter(
            F.col("_metadata.file_modification_time")
            >= F.timestamp_micros(F.lit(min_mtime or 0))
        )
        new_df = (
            recent_df.select("*", "_metadata.file_path")
            .join(new_files, "file_path", "left_semi")
            .select(source_df.columns)
        )
        if is_replaced:
            new_df = materialise(new_df.exceptAll(self.rows(prior_deliveries)))
            size_bytes = estimate_size_bytes(new_df)
        delivery = self.home / f"delivery-{len(self.home.names()) + 1:06d}"
        self._write(new_df, size_bytes or 0, f"{delivery.path}/rows")
        files.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{delivery.path}/files")

    def _write(self, df: DataFrame, size_bytes: int, folder: str) -> None:
        """Write files sized so that every batch has at least one, and a large batch has one per core."""
        batch_bytes = self.batch_bytes(size_bytes)
        row_count = df.count()
        files_per_batch = max(
            1,
            min(
                self._spark.sparkContext.defaultParallelism,
                batch_bytes // _MIN_BYTES_PER_FILE,
            ),
        )
        num_files = (
            max(self._batches, math.ceil(size_bytes / batch_bytes)) * files_per_batch
        )
        if self._order and row_count:
            range_number = F.format_string(
                "%09d", F.floor(F.spark_partition_id() / files_per_batch)
            )
            partitioned_df = df.repartitionByRange(num_files, *self._order).withColumn(
                _RANGE_COLUMN, range_number
            )
            partitioned_df.write.partitionBy(_RANGE_COLUMN).parquet(folder)
        else:
            df.write.option(
                "maxRecordsPerFile", math.ceil(row_count / num_files)
            ).parquet(folder)
