"""Write micro-batches to warehouse tables with exactly-once semantics.

Spark's checkpoint determines which rows belong to a batch, and every table write is keyed by the batch number. Retries
are therefore idempotent: a rerun batch replaces its own output and sees only the batches before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwarden.operators.skew import SLICE_COLUMN
from bookwarden.session import overridden
from bookwarden.sources.scratch import materialise, scratch_scope
from bookwarden.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

# Keep unbounded state on disk rather than on the executor heap. Session settings override these defaults.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An empty batch would only advance the watermark, which the next non-empty batch does anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state settings for a streaming query.

    By default, the query processes all available data and stops. Set ``every`` to a trigger interval (such as
    ``"1 minute"``) to keep it running. ``state_partitions`` is fixed for the lifetime of the checkpoint and defaults
    to the session's shuffle partitions.
    """

    every: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, no matter how often or how late a record is redelivered.

    Streaming deduplication shuffles all rows with the same key to one task. Rows are therefore first deduplicated per
    input partition, so that a hot key from a producer stuck in a loop can't stall the job. The state for that step
    expires a day after a batch is processed. Its watermark uses processing time, so no record is dropped as late.
    """
    salt_cols = {
        SLICE_COLUMN: F.spark_partition_id(),
        "_processed_at": F.current_timestamp(),
    }
    salted_df = (
        stream_df.withColumns(salt_cols)
        .withWatermark("_processed_at", "1 day")
        .dropDuplicates([*key_cols, *salt_cols])
    )
    return salted_df.drop(*salt_cols).dropDuplicates(key_cols)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: BatchHandler,
    options: StreamOptions = AVAILABLE_NOW,
    stateless: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and 1-based batch number.

    Unless the stream is ``stateless``, each batch is materialised first, so that state is updated only once even if
    the handler runs multiple actions on it.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                batch_df if stateless else materialise(batch_df, warehouse.spark),
                batch_id + 1,
            )

    spark = stream_df.sparkSession
    settings = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    if options.state_partitions and not stateless:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=options.every)
        if options.every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so a temporary override is enough.
    with overridden(spark, settings):
        return writer.option(
            "checkpointLocation", f"{warehouse.root.path}/_checkpoints/{job_name}"
        ).start()
