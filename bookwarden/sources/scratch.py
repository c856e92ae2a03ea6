"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bookwarden.session import is_single_machine
from bookwarden.sources.files import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a new one, which lasts until the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(ManagedFolder(spark, f"file:{tempfile.gettempdir()}").path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a directory under the scratch root. It is deleted when the application or :func:`scratch_scope` exits."""
    folder = ManagedFolder(spark, get_scratch_root(spark))
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so they don't accumulate in a long-running stream."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialise(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, which truncates its lineage and gives Spark its actual size.

    ``spark`` is the session used to read the result, and defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark).path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
