"""Helpers to read the corpus, materialise intermediate tables and filter out rows with minimal shuffling."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwarden.operators.joins import lookup_join
from bookwarden.session import overridden
from bookwarden.sources.scratch import materialise

_KEYS_PER_WORD = 2
_MOST_BITMAP_WORDS = 2**22
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared directory, clean up its shuffle files and read it back."""
    with overridden(df.sparkSession, _LOW_DISK_CONF):
        return materialise(df)


def exclude_keys(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``excluded_df``, a materialised table of distinct keys.

    A bitmap of the excluded keys' hashes (at most 32 MB) lets most rows through without a shuffle. Only possible
    matches go through the anti join, so a saturated bitmap is slower but never changes the result.
    """
    num_words = min(excluded_df.count() // _KEYS_PER_WORD + 1, _MOST_BITMAP_WORDS)
    slot = F.pmod(F.xxhash64(key), 64 * num_words)
    slots_by_word = excluded_df.select(slot.alias("slot")).groupBy(
        F.expr("slot DIV 64 AS word")
    )
    nonzero_words = slots_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(num_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def is_bit_set(slots: pa.Array) -> pa.Array:
        word, bit = np.divmod(slots.to_numpy(), 64)
        return pa.array(broadcast_bitmap.value[word] >> bit & 1 == 1)

    false_positives_df = lookup_join(
        df.filter(is_bit_set(slot)), excluded_df, key, "left_anti", keys_from=df
    )
    return df.filter(~is_bit_set(slot)).unionByName(false_positives_df)


def assign_fold(key: str, num_folds: int) -> Column:
    """Assign each ID a deterministic fold: the CRC-32 of the ID as a string, modulo ``num_folds``."""
    return F.crc32(F.col(key).cast("string")) % num_folds


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))
