"""Compute pairwise set overlaps from the overlap of two pivots.

As a binary vector, a set is its pivot plus a delta, which is +1 for an added shingle and -1 for a removed one. The
overlap of two sets is then the sum of dot products ``pivot @ pivot + delta @ pivot + pivot @ delta + delta @ delta``,
so the cost per pair scales with the size of the deltas rather than the size of the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bookwarden.llm.arrays import distinct
from bookwarden.llm.batches import flatten_lists

_SHINGLE_BATCH_SIZE = 2_000


def tile_links(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``set_key``, a ``partner`` and the number of ``links`` for each linked set in each tile.

    A tile holds a pivot and an array of sets for each join side. Sets connected within a tile get the same partner.
    """

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_pivot, left, right_pivot, right in zip(*batch.columns):
                yield _compute_links(
                    _JoinSide(left_pivot.values, left.values),
                    _JoinSide(right_pivot.values, right.values),
                    threshold,
                )

    return tiles.mapInArrow(verify_tiles, "set_key binary, partner binary, links long")


class _JoinSide:
    """Sets that share a pivot, with their deltas stored as ``(set index, shingle, sign)`` entries."""

    def __init__(self, pivot: pa.Array, sets: pa.StructArray) -> None:
        self.pivot = pivot.to_numpy()
        self.keys = sets.field("set_key")
        self.sizes = sets.field("size").to_numpy()
        self.copies = sets.field("copies").to_numpy()
        (removed, n_removed), (added, n_added) = flatten_lists(
            sets.field("lost")
        ), flatten_lists(sets.field("gained"))
        self.owners = np.repeat(
            np.tile(np.arange(len(sets)), 2), np.concatenate([n_removed, n_added])
        )
        self.shingles = np.concatenate([removed, added])
        self.signs = np.repeat([-1, 1], [len(removed), len(added)])

    def against(self, other_pivot: np.ndarray) -> np.ndarray:
        """Return each set's overlap with ``other_pivot`` minus the overlap of the two pivots."""
        deltas = self.signs * np.isin(self.shingles, other_pivot)
        return np.bincount(self.owners, deltas, len(self.sizes)).astype(np.int64)

    def differences(self, shingles: np.ndarray) -> np.ndarray:
        """Return the delta matrix for ``shingles`` (which must be sorted ascending), with one row per set."""
        column = np.minimum(np.searchsorted(shingles, self.shingles), len(shingles) - 1)
        is_match = shingles[column] == self.shingles
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        matrix[self.owners[is_match], column[is_match]] = self.signs[is_match]
        return matrix


def _compute_links(
    left: _JoinSide, right: _JoinSide, threshold: Fraction
) -> pa.RecordBatch:
    pivot_overlap = len(np.intersect1d(left.pivot, right.pivot, assume_unique=True))
    overlap = (
        pivot_overlap + left.against(right.pivot)[:, None] + right.against(left.pivot)
    )
    common_shingles = np.intersect1d(
        distinct(left.shingles), distinct(right.shingles), assume_unique=True
    )
    for start in range(0, len(common_shingles), _SHINGLE_BATCH_SIZE):
        shingle_batch = common_shingles[start : start + _SHINGLE_BATCH_SIZE]
        overlap += (
            left.differences(shingle_batch) @ right.differences(shingle_batch).T
        ).astype(np.int64)
    adjacency = (
        overlap * threshold.denominator
        >= (left.sizes[:, None] + right.sizes - overlap) * threshold.numerator
    )

    keys = pa.concat_arrays([left.keys, right.keys])
    key_ids = np.split(keys.dictionary_encode().indices.to_numpy(), [len(left.keys)])
    is_self_pair = key_ids[0][:, None] == key_ids[1]
    adjacency &= ~is_self_pair
    # A slice joined with itself yields each link twice, so count only one side.
    link_counts = np.concatenate(
        [adjacency @ right.copies, left.copies @ adjacency * (not is_self_pair.any())]
    )
    partners = keys.take(_label_components(adjacency | is_self_pair))
    return pa.record_batch(
        {"set_key": keys, "partner": partners, "links": link_counts}
    ).filter(link_counts > 0)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label the rows, then the columns, of a bipartite adjacency matrix with their component's minimum row index."""
    row_labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        column_labels = np.where(
            adjacency, row_labels[:, None], len(row_labels) - 1
        ).min(axis=0)
        new_labels = np.minimum(
            row_labels,
            np.where(adjacency, column_labels, len(row_labels) - 1).min(axis=1),
        )
        if np.array_equal(new_labels, row_labels):
            return np.concatenate([row_labels, column_labels])
        row_labels = new_labels[new_labels]
