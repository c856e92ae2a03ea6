"""Detect benchmark contamination by approximate string matching with a q-gram filter (Rasmussen et al., 2006).

By the q-gram lemma, if a window of ``w`` characters matches with at most ``k`` edits, the window and its match share at
least ``w + 1 - q(k + 1)`` q-grams, all on ``k + 1`` adjacent diagonals (document position minus item position). Shared
q-grams are counted in overlapping diagonal bands, windows that reach this threshold in a band become candidates, and
candidates are verified by banded alignment. The filter has no false negatives. The benchmark is indexed in blocks of
bounded size, and the corpus is scanned once per block without a shuffle. Items too short to allow edits are matched
exactly using a trie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.llm.arrays import (
    distinct,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_by_weight,
)
from bookwarden.llm.batches import (
    all_characters,
    code_points,
    to_list_array,
    apply_text_udf,
    broadcast_factory,
    records,
    to_string_list,
    sanitize_text,
)
from bookwarden.llm.tables import stored

_SPACE, _GAP = ord(" "), 0
_SYMBOL_BITS = 21
_STRETCH = 250_000
_HITS_AT_ONCE = 500_000
_WINDOW_BATCH_SIZE = 50_000
_ROW_BATCH_SIZE = 12


@dataclass(frozen=True)
class EditBudget:
    """Leak thresholds: ``window`` characters of an item must match with at most ``error_rate`` edits per character.

    Items shorter than the window must match in full. Items with fewer than ``shortest`` characters must match exactly
    and on word boundaries, since fuzzy matching would give false positives. The number of edits is capped so that at
    least one q-gram of length ``q`` remains intact.
    """

    window: int = 64
    error_rate: float = 0.08
    q: int = 8
    shortest: int = 24

    def __post_init__(self) -> None:
        if (
            not 0 < self.q <= self.shortest <= self.window < 2**14
            or self.error_rate < 0
        ):
            raise ValueError(
                "Need 0 < q <= shortest <= window < 16384 and an error rate that isn't negative."
            )

    def edits(self, length: np.ndarray) -> np.ndarray:
        return np.clip(
            (length * self.error_rate + 1e-9).astype(np.int64),
            0,
            np.maximum(length // self.q - 1, 0),
        )


DEFAULT_BUDGET = EditBudget()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = DEFAULT_BUDGET,
    block_chars: int = 2_000_000,
    text: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column: a sorted array with one ``(item_id, start, end, edits)`` per matched benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Before matching, texts are lowercased and each run of
    non-alphanumeric characters is collapsed to one space. ``start`` and ``end`` are the code point offsets of one
    matching window, accurate to within the edit budget. Null and empty texts on either side never match. Benchmark
    items are deduplicated. All document rows are preserved, including duplicates, and an existing ``leaks`` column is
    overwritten.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    total_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    num_blocks = max(1, math.ceil(total_chars / block_chars))
    if num_blocks > 1:
        items = stored(items)
    for block in range(num_blocks):
        leaks = _find_block_leaks(
            items.filter(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block),
            budget,
            text,
        )
        if block:
            # Materialize each pass so that a worker does not hold every block's index in memory at once.
            docs = stored(docs)
            leaks = F.concat("leaks", leaks)
        docs = docs.withColumn("leaks", F.sort_array(leaks))
    return docs


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = DEFAULT_BUDGET,
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving the input columns."""
    wrapped_df = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        find_leaks(wrapped_df, benchmark, budget)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _find_block_leaks(items: DataFrame, budget: EditBudget, text: str) -> Column:
    get_index = broadcast_factory(
        items.sparkSession, _QGramIndex, items.toArrow(), asdict(budget)
    )

    def search_batch(texts: pa.Array) -> pa.Array:
        return get_index().search(texts)

    id_type = items.schema["item_id"].dataType.simpleString()
    return apply_text_udf(
        search_batch,
        f"array<struct<item_id: {id_type}, start: long, end: long, edits: long>>",
        text,
    )


class _Trie:
    """Trie of short items. Each level stores its sorted edges (one per node) and the items that end at each node."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        items: np.ndarray,
    ) -> None:
        self.levels = []
        nodes = np.zeros(len(items), np.int64)
        for depth in range(lengths[items].max(initial=0)):
            edges, nodes = np.unique(
                (nodes << _SYMBOL_BITS) | symbols[starts[items] + depth],
                return_inverse=True,
            )
            is_end = lengths[items] == depth + 1
            counts = np.bincount(nodes[is_end], minlength=len(edges))
            self.levels.append(
                (
                    edges,
                    lengths_to_offsets(counts),
                    counts,
                    items[is_end][np.argsort(nodes[is_end])],
                )
            )
            items, nodes = items[~is_end], nodes[~is_end]

    def search(
        self, symbols: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield stacked (document, item, end, edits) arrays for the first match of each item in each document.

        The traversal is vectorized over all word start positions.
        """
        if not self.levels:
            return
        is_alnum = symbols > _SPACE
        positions = np.flatnonzero(is_alnum & run_start_mask(is_alnum))
        nodes = np.zeros(len(positions), np.int64)
        for edges, item_offsets, counts, items in self.levels:
            edge_keys = (nodes << _SYMBOL_BITS) | symbols[positions]
            nodes = np.searchsorted(edges, edge_keys)
            has_edge = edges.take(nodes, mode="clip") == edge_keys
            positions = positions[has_edge] + 1
            nodes = nodes[has_edge]
            is_match = (counts[nodes] > 0) & ~is_alnum[positions]
            end, node = positions[is_match], nodes[is_match]
            doc = np.searchsorted(doc_offsets, end - 1, "right") - 1
            first_idx = np.unique(doc * len(edges) + node, return_index=True)[1]
            match_idx = np.repeat(first_idx, counts[node[first_idx]])
            item = items[
                concat_ranges(item_offsets[node[first_idx]], counts[node[first_idx]])
            ]
            yield np.stack([doc[match_idx], item, end[match_idx], np.zeros_like(item)])


class _QGramIndex:
    """Inverted q-gram index over one block of benchmark items, which are concatenated in ``symbols``."""

    def __init__(self, items: pa.Table, budget_params: dict[str, float]) -> None:
        budget = EditBudget(**budget_params)
        characters = all_characters()
        self.q = budget.q
        self.ids = items["item_id"].combine_chunks()
        self.most_edits = int(budget.edits(np.int64(budget.window)))
        self.bin_bits = self.most_edits.bit_length()
        self.reach = budget.window + self.most_edits
        self.folding = np.where(
            np.strings.isalnum(characters),
            characters.view(np.uint32),
            np.uint32(_SPACE),
        )

        symbols, source_pos, source_offsets = self._normalise(
            items["text"].combine_chunks()
        )
        item_at = np.searchsorted(source_offsets, source_pos, "right") - 1
        alnum_pos = np.flatnonzero(symbols > _SPACE)
        indices = np.arange(len(self.ids))
        low = np.searchsorted(item_at[alnum_pos], indices)
        high = np.searchsorted(item_at[alnum_pos], indices, "right")
        alnum_pos = np.append(alnum_pos, 0)
        self.symbols = symbols
        self.starts = alnum_pos[low]
        self.lengths = np.where(high > low, alnum_pos[high - 1] + 1 - self.starts, 0)
        self.windows = np.minimum(self.lengths, budget.window)
        self.edits = budget.edits(self.windows)
        self.needed = self.windows + 1 - self.q * (self.edits + 1)

        exact_items = np.flatnonzero(
            (self.lengths > 0) & (self.lengths < budget.shortest)
        )
        self.short_items = _Trie(symbols, self.starts, self.lengths, exact_items)
        fuzzy_items = np.flatnonzero(self.lengths >= budget.shortest)
        self.least_needed = int(self.needed[fuzzy_items].min(initial=budget.window))
        qgram_pos = concat_ranges(
            self.starts[fuzzy_items], self.lengths[fuzzy_items] - self.q + 1
        )
        self.slot_bits = min((16 * len(qgram_pos) + 1).bit_length(), 24)
        slots = hash_ngrams(symbols, self.q, self.slot_bits)[qgram_pos]
        self.slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(
            np.int32
        )
        self.slot_starts = np.cumsum(self.slot_sizes, dtype=np.int32) - self.slot_sizes
        self.is_used = self.slot_sizes > 0
        self.places = qgram_pos[np.argsort(slots)]
        self.owners = item_at[self.places]
        # Each hit is bit-packed into one integer: item index, diagonal bin and position in ``symbols``.
        self.place_bits = len(symbols).bit_length()
        self.item_shift = (
            self.place_bits + (len(symbols) + 2 * _STRETCH).bit_length() - self.bin_bits
        )

    def _normalise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated symbol stream, the source position of each symbol and the source offset of each text.

        Texts are separated by more gap symbols than the maximum number of edits, so a match cannot span two texts.
        """
        gap = self.most_edits + 1
        source_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + gap)
        symbols = self.folding[
            code_points((" " * gap).join([*to_string_list(pc.utf8_lower(texts)), ""]))
        ]
        symbols[source_offsets[1:, None] - 1 - np.arange(gap)] = _GAP
        is_space = symbols == _SPACE
        source_pos = np.flatnonzero(~is_space | run_start_mask(is_space))
        return symbols[source_pos], source_pos, source_offsets

    def search(self, texts: pa.Array) -> pa.Array:
        symbols, source_pos, source_offsets = self._normalise(texts)
        doc_offsets = np.searchsorted(source_pos, source_offsets)
        matches = [
            np.zeros((4, 0), np.int64),
            *self.short_items.search(symbols, doc_offsets),
        ]
        for chunk_start, hits in self._hits(symbols):
            for item, pos, diagonal, hit_counts, midpoint in self._retained_windows(
                hits
            ):
                doc = np.searchsorted(doc_offsets, chunk_start + midpoint, "right") - 1
                matches += self._verify(
                    symbols,
                    doc_offsets,
                    doc,
                    item,
                    pos,
                    chunk_start + diagonal,
                    hit_counts,
                )
        doc, item, end, edits = np.concatenate(matches, axis=1)
        order = np.lexsort((end, edits, item, doc))
        best_idx = order[run_start_mask(doc[order], item[order])]
        doc = doc[best_idx]
        item = item[best_idx]
        end = end[best_idx]
        first = np.maximum(end - self.windows[item], doc_offsets[doc])
        last = np.minimum(end, doc_offsets[doc + 1] - self.most_edits - 1) - 1
        leaks = records(
            item_id=self.ids.take(item),
            start=source_pos[first] - source_offsets[doc],
            end=source_pos[last] + 1 - source_offsets[doc],
            edits=edits[best_idx],
        )
        return to_list_array(leaks, np.searchsorted(doc, np.arange(len(texts) + 1)))

    def _hits(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Scan the stream in overlapping chunks and yield batches of (chunk start, sorted q-gram hits)."""
        for chunk_start in range(0, len(symbols), _STRETCH):
            slots = hash_ngrams(
                symbols[chunk_start : chunk_start + _STRETCH + self.reach],
                self.q,
                self.slot_bits,
            )
            hit_pos = np.flatnonzero(self.is_used[slots])
            sizes = self.slot_sizes[slots[hit_pos]]
            starts = self.slot_starts[slots[hit_pos]]
            for batch in split_by_weight(sizes, _HITS_AT_ONCE):
                span = slice(batch.start, batch.stop + self.reach)
                postings = concat_ranges(starts[span], sizes[span])
                pos = self.places[postings]
                bins = (
                    np.repeat(hit_pos[span] + len(self.symbols), sizes[span]) - pos
                ) >> self.bin_bits
                yield chunk_start, np.sort(
                    (self.owners[postings] << self.item_shift)
                    | (bins << self.place_bits)
                    | pos
                )

    def _retained_windows(self, hits: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the candidate windows that meet the q-gram lemma threshold within one band (two adjacent bins).

        Each batch holds the item, window position, lowest diagonal of the band, hit count and midpoint in the chunk.
        """
        bins = hits >> self.place_bits
        stride = 1 << self.place_bits
        start_bins = bins[: max(len(bins) - self.least_needed + 1, 0)]
        bands = (
            distinct(start_bins[bins[self.least_needed - 1 :] - start_bins <= 1])
            << self.place_bits
        )
        items = bands >> self.item_shift
        num_windows = self.lengths[items] - self.windows[items] + 1
        for batch in split_by_weight(num_windows, _WINDOW_BATCH_SIZE):
            band = np.repeat(bands[batch], num_windows[batch])
            item = np.repeat(items[batch], num_windows[batch])
            pos = concat_ranges(self.starts[items[batch]], num_windows[batch])
            low, high = band + pos, band + pos + self.windows[item] - self.q + 1
            hit_counts = sum(
                hits.searchsorted(high + step) - hits.searchsorted(low + step)
                for step in (0, stride)
            )
            if (is_candidate := hit_counts >= self.needed[item]).any():
                item, pos = item[is_candidate], pos[is_candidate]
                lowest_bin = (
                    band[is_candidate] - (item << self.item_shift)
                ) >> self.place_bits
                diagonal = (lowest_bin << self.bin_bits) - len(self.symbols)
                yield item, pos, diagonal, hit_counts[
                    is_candidate
                ], diagonal + pos + self.windows[item] // 2

    def _verify(
        self,
        symbols: np.ndarray,
        doc_offsets: np.ndarray,
        doc: np.ndarray,
        item: np.ndarray,
        pos: np.ndarray,
        diagonal: np.ndarray,
        shared: np.ndarray,
    ) -> list[np.ndarray]:
        """Verify candidate windows and return the matches as stacked (document, item, end, edits) arrays.

        For each (document, item) pair, the window with the most shared q-grams is aligned first, which usually allows
        the others to be skipped.
        """

        def verify_candidates(indices: np.ndarray) -> np.ndarray:
            end, edits = self._align(
                symbols, item[indices], pos[indices], diagonal[indices]
            )
            match_doc = (
                np.searchsorted(
                    doc_offsets, end - self.windows[item[indices]] // 2 - 1, "right"
                )
                - 1
            )
            return np.stack([match_doc, item[indices], end, edits])[
                :, edits <= self.edits[item[indices]]
            ]

        pair_key = doc * len(self.ids) + item
        order = np.lexsort((pos, -shared, pair_key))
        is_best = run_start_mask(pair_key[order])
        matches = verify_candidates(order[is_best])
        rest = order[~is_best]
        # A band near a document boundary may also match in the adjacent document, so always align those windows.
        start = diagonal[rest] + pos[rest]
        bounds = [start - self.most_edits, start + self.reach + (2 << self.bin_bits)]
        within_doc = np.equal(*np.searchsorted(doc_offsets, bounds, "right"))
        return [
            matches,
            verify_candidates(
                rest[
                    ~(
                        within_doc
                        & np.isin(
                            pair_key[rest], matches[0] * len(self.ids) + matches[1]
                        )
                    )
                ]
            ),
        ]

    def _align(
        self,
        symbols: np.ndarray,
        item: np.ndarray,
        pos: np.ndarray,
        diagonal: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position in the stream and the edit distance of each window's best banded alignment.

        The dynamic programming tables are filled row by row, vectorized over all windows. Windows that exceed their
        edit budget are pruned early.
        """
        band_offsets = np.arange((2 << self.bin_bits) + 2 * self.most_edits)[:, None]
        band_start = pos + diagonal - self.most_edits
        window_sizes = self.windows[item]
        end = band_start + window_sizes
        edits = np.full(len(item), self.most_edits + 1)
        active = np.arange(len(item))
        costs = np.zeros((len(band_offsets), len(item)), np.int16)
        row_bounds = distinct(
            np.concatenate(
                [
                    np.arange(0, window_sizes.max(initial=0), _ROW_BATCH_SIZE),
                    window_sizes,
                ]
            )
        )
        for start, stop in pairwise(row_bounds):
            stream_pos = (
                band_start[active] + np.arange(start, stop + len(band_offsets))[:, None]
            )
            region = symbols.take(stream_pos, mode="clip") * (stream_pos >= 0)
            for row in range(start, stop):
                next_costs = costs + (
                    region[row - start :][: len(band_offsets)]
                    != self.symbols[pos[active] + row]
                )
                np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
                for bit in range(self.bin_bits):
                    np.minimum(
                        next_costs[2**bit :],
                        next_costs[: -(2**bit)] + 2**bit,
                        out=next_costs[2**bit :],
                    )
                costs = next_costs
            within_budget = costs.min(axis=0) <= self.edits[item[active]]
            is_done = window_sizes[active] == stop
            end[active[is_done]] += costs[:, is_done].argmin(axis=0)
            edits[active[is_done]] = costs[:, is_done].min(axis=0)
            active = active[within_budget & ~is_done]
            costs = costs.compress(within_budget & ~is_done, axis=1)
        return end, edits
