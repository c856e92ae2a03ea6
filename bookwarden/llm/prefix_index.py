"""Candidate generation from an inverted index of set prefixes, with length and positional filtering.

Two sets that meet the threshold share a shingle among the first few of each, its *prefix*. A shingle's posting list is
grouped into blocks of equal set size, each sorted by the shingle's position in the set. A probe scans only blocks of
compatible sizes, and stops at the first position in a block that leaves too few shingles for the required overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwarden.llm.arrays import (
    distinct,
    concat_ranges,
    run_start_mask,
    split_by_weight,
)
from bookwarden.llm.tables import stored
from bookwarden.operators.joins import lookup_join
from bookwarden.operators.skew import get_shuffle_partitions

_ENTRIES_PER_BUCKET = 200_000
_PROBE_BATCH_SIZE = 1_000_000


def candidate_families(
    sets: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return distinct ``(left, right)`` family pairs, with ``left < right``, whose sets might meet the threshold.

    ``sets`` has ``family``, ``size``, ``prefix`` and ``prefix_start``, the position of the prefix's first entry. A
    family is indexed once per shingle and size, at its earliest position. Posting lists longer than ``tile_size`` are
    split into parts, and each pair of parts is compared independently.
    """
    postings = stored(
        sets.select(
            "family",
            "size",
            "prefix_start",
            F.posexplode("prefix").alias("step", "shingle"),
        )
        .groupBy("shingle", "family", "size")
        .agg(F.min(F.col("prefix_start") + F.col("step")).alias("position"))
    )
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), (F.min("family") < F.max("family")).alias("mixed")
    )
    list_stats = stored(
        list_stats.filter("mixed").select(
            "shingle", "n", F.ceil(F.col("n") / tile_size).alias("parts")
        )
    )
    num_tiled_rows = list_stats.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0
    num_buckets = max(
        math.ceil(num_tiled_rows / _ENTRIES_PER_BUCKET),
        4 * get_shuffle_partitions(sets),
    )
    part = F.pmod(F.xxhash64("family", "size"), "parts")
    other_part = F.col("other_part")
    tile_id = F.xxhash64(
        "shingle", F.least(part, other_part), F.greatest(part, other_part)
    )
    tiled_postings = (
        lookup_join(postings, list_stats, "shingle", "inner")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            tile_id.alias("list"),
            F.pmod(tile_id, num_buckets).alias("bucket"),
            "size",
            "position",
            "family",
        )
    )

    def probe_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _probe(pa.Table.from_batches(batches), threshold)

    return (
        tiled_postings.groupBy("bucket")
        .applyInArrow(probe_lists, "left long, right long")
        .distinct()
    )


def _probe(postings: pa.Table, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs by probing each entry's posting list for sets of equal or smaller size."""
    postings = postings.sort_by(
        [(name, "ascending") for name in ("list", "size", "position")]
    )
    size = postings["size"].to_numpy()
    position = postings["position"].to_numpy()
    families, family_idx = np.unique(postings["family"].to_numpy(), return_inverse=True)
    list_idx = np.cumsum(run_start_mask(postings["list"].to_numpy())) - 1
    is_block_start = run_start_mask(list_idx, size)
    block_starts = np.flatnonzero(is_block_start)
    block_keys = ((list_idx << 32) + size)[block_starts]
    posting_keys = ((np.cumsum(is_block_start) - 1) << 32) + position
    numer, denom = threshold.as_integer_ratio()
    # Sets of sizes x and y need an overlap of (x + y) * numer / (numer + denom).
    min_size = -(-size * numer // denom)
    max_size = np.minimum(size, (size - position) * (numer + denom) // numer - size)
    first_block = np.searchsorted(block_keys, (list_idx << 32) + min_size)
    num_blocks = np.maximum(
        np.searchsorted(block_keys, (list_idx << 32) + max_size, "right") - first_block,
        0,
    )
    for batch in split_by_weight(np.bincount(list_idx)[list_idx], _PROBE_BATCH_SIZE):
        probe = np.repeat(np.arange(batch.start, batch.stop), num_blocks[batch])
        block = concat_ranges(first_block[batch], num_blocks[batch])
        candidate_size = size[block_starts[block]]
        max_position = candidate_size + -(size[probe] + candidate_size) * numer // (
            numer + denom
        )
        num_hits = (
            np.searchsorted(posting_keys, (block << 32) + max_position, "right")
            - block_starts[block]
        )
        left = family_idx[np.repeat(probe, num_hits)]
        right = family_idx[concat_ranges(block_starts[block], num_hits)]
        pairs = distinct(
            ((np.minimum(left, right) << 32) + np.maximum(left, right))[left != right]
        )
        yield pa.record_batch(
            {"left": families[pairs >> 32], "right": families[pairs & 0xFFFFFFFF]}
        )
