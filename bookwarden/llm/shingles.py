"""Convert texts to sets of word shingles, keeping only the shingles shared with another text.

Shingles are identified by a 64-bit hash and sets by a 128-bit digest. A shingle unique to one text can't be in any
intersection, so only the number of such shingles per set is needed. Most sets have too many to meet the similarity
threshold and are pruned here.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.llm.arrays import (
    distinct,
    list_sums,
    lengths_to_offsets,
    run_start_mask,
    splitmix64_hash,
)
from bookwarden.llm.batches import (
    Words,
    chunk_texts,
    to_list_array,
    apply_text_udf,
    records,
    flatten_lists,
    sanitize_text,
    hash_words,
)
from bookwarden.operators.skew import get_shuffle_partitions

_BLOCK_BYTES = 8_000_000
_CANDIDATE_SCHEMA = pa.schema(
    {
        "set_key": pa.binary(),
        "size": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "anchor_at": pa.int32(),
    }
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes. Shorter texts get one, or none if no words."""
    sets = []
    for chunk in chunk_texts(texts):
        tokenized = Words.of_texts(pc.ascii_lower(chunk))
        word_hashes = hash_words(tokenized.vocabulary)[tokenized.ids]
        shingles = _hash_shingles(word_hashes, width)
        for start, stop in pairwise(tokenized.offsets.tolist()):
            if stop - start >= width:
                sets.append(distinct(shingles[start : stop - width + 1]))
            else:
                sets.append(
                    _hash_shingles(word_hashes[start:stop], max(stop - start, 1))
                )
    return sets


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingles = word_hashes[: max(len(word_hashes) - width + 1, 0)]
    for offset in range(1, width):
        shingles = (
            splitmix64_hash(shingles) + word_hashes[offset : offset + len(shingles)]
        )
    return shingles


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def set_identity(text: str, width: int) -> Column:
    """Return a struct column with the ``set_key`` and ``size`` of each text's shingle set."""

    def fingerprint_sets(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return records(
            set_key=pa.array(map(_set_key, sets), pa.binary()),
            size=pa.array(map(len, sets), pa.int64()),
        )

    return apply_text_udf(fingerprint_sets, "set_key binary, size long", text)


def contenders(
    docs: DataFrame, text: str, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return the sets that share enough shingles with the corpus to meet the threshold, one row per distinct text.

    ``shared`` lists those shingles by ascending frequency, using the same global order for all sets. ``anchor_at`` is
    the index in ``shared`` of the first shingle more than half as frequent as the last one in the set's prefix.

    Distinct texts are hash-partitioned into blocks. Each block sends one count per shingle to that shingle's bucket and
    receives the totals above one. This limits skew: even the most frequent shingle adds at most one entry per block.
    """
    num_blocks = max(math.ceil(text_bytes / _BLOCK_BYTES), get_shuffle_partitions(docs))

    def count_block(block: pa.Table) -> pa.Table:
        return _block_counts(block, width, num_blocks)

    def reduce_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _block_candidates(block, totals, width, num_blocks, threshold)

    texts = (
        docs.select(sanitize_text(text).alias("text"))
        .mapInArrow(_deduplicate_batches, "text string")
        .withColumn("block", F.pmod(F.xxhash64("text"), num_blocks))
        .repartition("block")
        .distinct()
    )
    counts = texts.groupBy("block").applyInArrow(
        count_block, "bucket long, block long, slots array<int>, n array<int>"
    )
    totals = counts.groupBy("bucket").applyInArrow(
        _bucket_totals, "block long, slots array<long>, n array<long>"
    )
    cogrouped = texts.groupBy("block").cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        reduce_block, "set_key binary, size long, shared array<long>, anchor_at int"
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"text": pc.unique(batch["text"])})


def _counter_slots(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each shingle to a counter slot: its bucket plus 32 hash bits. Collisions only overestimate frequencies."""
    return (
        (((shingles >> 32) * np.uint64(num_buckets) >> 32) << 32)
        | (shingles & 0xFFFFFFFF)
    ).view(np.int64)


def _block_counts(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    slots = np.sort(
        _counter_slots(
            np.concatenate(shingle_sets(block["text"].combine_chunks(), width)),
            num_buckets,
        )
    )
    run_starts = np.flatnonzero(run_start_mask(slots))
    counts = np.diff(run_starts, append=len(slots))
    slots = slots[run_starts]
    offsets = np.append(np.flatnonzero(run_start_mask(slots >> 32)), len(slots))
    return pa.table(
        {
            "bucket": slots[offsets[:-1]] >> 32,
            "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
            "slots": to_list_array(slots.astype(np.int32), offsets),
            "n": to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _bucket_totals(bucket: pa.Table) -> pa.Table:
    (slots, lengths), counts = (
        flatten_lists(bucket["slots"]),
        flatten_lists(bucket["n"])[0],
    )
    order = np.sort((slots.astype(np.int64) << 32) | np.arange(len(slots))) & 0xFFFFFFFF
    run_offsets = np.append(np.flatnonzero(run_start_mask(slots[order])), len(slots))
    totals = np.empty(len(slots), np.int64)
    totals[order] = np.repeat(
        list_sums(counts[order], run_offsets), np.diff(run_offsets)
    )
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)]
    full_slots = slots[is_shared].view(np.uint32) | np.int64(
        bucket["bucket"][0].as_py() << 32
    )
    columns = [
        bucket["block"],
        to_list_array(full_slots, offsets),
        to_list_array(totals[is_shared], offsets),
    ]
    return pa.table(columns, ["block", "slots", "n"]).filter(np.diff(offsets) > 0)


def _block_candidates(
    block: pa.Table, totals: pa.Table, width: int, num_buckets: int, threshold: Fraction
) -> pa.Table:
    if not len(totals):
        return _CANDIDATE_SCHEMA.empty_table()
    shared_slots = flatten_lists(totals["slots"])[0]
    counts = flatten_lists(totals["n"])[0]
    order = np.argsort(shared_slots)
    shared_slots = shared_slots[order]
    counts = counts[order]
    rows = []
    for shingles in shingle_sets(block["text"].combine_chunks(), width):
        slots = _counter_slots(shingles, num_buckets)
        indices = np.minimum(
            np.searchsorted(shared_slots, slots), len(shared_slots) - 1
        )
        is_shared = shared_slots[indices] == slots
        prefix_len = (
            np.count_nonzero(is_shared) - math.ceil(threshold * len(shingles)) + 1
        )
        if len(shingles) and prefix_len > 0:
            frequency = counts[indices[is_shared]]
            freq_order = np.argsort(frequency, kind="stable")
            anchor_idx = np.searchsorted(
                frequency[freq_order],
                frequency[freq_order[prefix_len - 1]] / 2,
                "right",
            )
            values = (
                _set_key(shingles),
                len(shingles),
                shingles[is_shared][freq_order].view(np.int64),
                anchor_idx,
            )
            rows.append(dict(zip(_CANDIDATE_SCHEMA.names, values)))
    return pa.Table.from_pylist(rows, _CANDIDATE_SCHEMA)
