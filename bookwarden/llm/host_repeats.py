"""Count the support of long substrings: the number of distinct pages on a host that contain each one.

Hosts too large for one task are split into shards, each with its own suffix array, and counted in two passes. In the
first pass, each shard emits the amount by which a substring's local support exceeds half of the relative support
threshold. The omitted counts sum to at most half of the host's threshold, so the emitted counts of every true repeat
reach the other half and make it a candidate. In the second pass, all shards count the candidates exactly. At a 1%
threshold, the number of candidates is bounded by the token count of 200 average pages, regardless of host size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from bookwarden.llm.arrays import (
    distinct,
    list_sums,
    lengths_to_offsets,
    splitmix64_hash,
)
from bookwarden.llm.batches import Words, to_string_list, flatten_lists, hash_words
from bookwarden.llm.html_blocks import Block, deserialize_blocks
from bookwarden.llm.suffix_arrays import (
    covering_support,
    window_fits_stream,
    repeat_support,
    starting_support,
)

SHARD_KEY = ("host", "shard")

_HOST_COLUMNS = ("host", "shards", "pages")
_COUNTS_SCHEMA = "host string, shards long, pages long, substring long, support long"
_SHARDS_PER_SENDER = 1_000
_EPSILON = 1e-6


@dataclass(frozen=True)
class RepeatConfig:
    """Thresholds for detecting repeated text within a host.

    A repeat is at least ``length`` tokens long, and a block is covered when repeats span at least a ``coverage``
    fraction of its words. Text is *repeated* if it appears on at least three pages (two on a two-page host) and on at
    least ``repeated_share`` of all pages. It is *template* text if it appears on at least five pages and on at least
    ``template_share`` of all pages.
    """

    length: int = 8
    coverage: float = 0.8
    repeated_share: float = 0.01
    template_share: float = 0.8

    def least_pages(self, pages: int) -> tuple[float, float]:
        return max(2, min(3, pages), self.repeated_share * pages), max(
            5, self.template_share * pages
        )


class TokenStream:
    """The concatenated tokens of a list of pages.

    Each block's words are prefixed with a markup token. Short blocks are padded with copies of that token so that they
    reach the minimum repeat length.
    """

    def __init__(self, pages: list[list[Block]], repeats: RepeatConfig) -> None:
        blocks = [block for page in pages for block in page]
        words = Words.of_texts(pa.array([block.text for block in blocks], pa.string()))
        word_counts = np.diff(words.offsets)
        pad_counts = np.maximum(repeats.length - word_counts, 1)
        self._kinds, kind_ids = np.unique(
            np.array([block.kind for block in blocks], np.uint64), return_inverse=True
        )
        markup_tokens = np.repeat(len(words.vocabulary) + kind_ids, pad_counts)
        self._tokens = np.insert(
            words.ids, np.repeat(words.offsets[:-1], pad_counts), markup_tokens
        )
        self._offsets = lengths_to_offsets(word_counts + pad_counts)[
            lengths_to_offsets([len(page) for page in pages])
        ]
        self._words = words
        self._repeats = repeats
        self.pages = len(pages)

    def spreads(self) -> np.ndarray:
        """Classify each block as unique (0), repeated (1) or template (2), treating these pages as the whole host."""
        return self._spreads(
            repeat_support(self._tokens, self._offsets, self._repeats.length),
            self.pages,
        )

    def spreads_in(self, host_row: pa.Table) -> np.ndarray:
        """Classify a shard's blocks using its row from :func:`count_repeats`. A host without repeats has no row."""
        start_support = np.zeros(len(self._tokens), np.int64)
        if len(host_row):
            (substrings, _), (supports, _) = flatten_lists(
                host_row["substrings"]
            ), flatten_lists(host_row["supports"])
            hashes = self._hashes()
            indices = np.minimum(
                np.searchsorted(substrings, hashes), len(substrings) - 1
            )
            is_match = (substrings[indices] == hashes) & window_fits_stream(
                self._offsets, self._repeats.length
            )
            start_support[is_match] = supports[indices[is_match]]
        return self._spreads(
            covering_support(start_support, self._repeats.length),
            _get_page_count(host_row),
        )

    def substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the substring starting at each token position and its support within these pages."""
        return self._hashes(), starting_support(
            self._tokens, self._offsets, self._repeats.length
        )

    def _hashes(self) -> np.ndarray:
        symbols = np.concatenate(
            [hash_words(self._words.vocabulary), splitmix64_hash(self._kinds + 1)]
        )[self._tokens]
        hashes = symbols.copy()
        for step in range(1, self._repeats.length):
            hashes[:-step] = splitmix64_hash(hashes[:-step]) + symbols[step:]
        return hashes.view(np.int64)

    def _spreads(self, support: np.ndarray, pages: int) -> np.ndarray:
        word_support = support[self._tokens < len(self._words.vocabulary)]
        offsets = self._words.offsets
        covered = [
            list_sums(word_support >= min_support, offsets)
            for min_support in self._repeats.least_pages(pages)
        ]
        return (np.array(covered) >= self._repeats.coverage * np.diff(offsets)).sum(
            axis=0
        )


def count_repeats(shards: GroupedData, repeats: RepeatConfig) -> DataFrame:
    """Return one row per shard with its host's distinct ``pages`` count, sorted ``substrings`` and their ``supports``.

    ``shards`` has ``host``, ``shard``, ``shards`` and serialized ``blocks`` columns and is grouped by the first two.
    Every substring repeated on the host is listed as a 64-bit hash. All passes reuse the same shuffle of the pages.
    """
    min_share = min(repeats.repeated_share, repeats.template_share)

    def get_distinct_digests(shard: pa.Table) -> pa.Table:
        return _build_shard_table(
            shard,
            [*SHARD_KEY, "shards"],
            digest=distinct(_hash_pages(to_string_list(shard["blocks"]))),
        )

    def count_excess_support(shard: pa.Table, metadata: pa.Table) -> pa.Table:
        stream = _tokenize_owned_pages(shard, metadata, repeats)
        hashes, supports = stream.substrings()
        return _build_counts_table(
            shard, metadata, hashes, supports - int(min_share * stream.pages / 2)
        )

    def count_exact_support(shard: pa.Table, metadata: pa.Table) -> pa.Table:
        hashes, supports = _tokenize_owned_pages(shard, metadata, repeats).substrings()
        return _build_counts_table(
            shard,
            metadata,
            hashes,
            supports * np.isin(hashes, flatten_lists(metadata["substrings"])[0]),
        )

    # Deduplicate pages across shards by assigning each one to the lowest-numbered shard that contains it.
    owners_df = shards.applyInArrow(
        get_distinct_digests, "host string, shard long, shards long, digest long"
    )
    owners_df = owners_df.groupBy("host", "shards", "digest").agg(
        F.min("shard").alias("shard")
    )

    def sum_support(
        count_fn: Callable[[pa.Table, pa.Table], pa.Table], hosts_df: DataFrame
    ) -> DataFrame:
        metadata_df = owners_df.unionByName(
            _replicate_to_shards(hosts_df), allowMissingColumns=True
        )
        counts_df = shards.cogroup(metadata_df.groupBy(*SHARD_KEY)).applyInArrow(
            count_fn, _COUNTS_SCHEMA
        )
        return counts_df.groupBy(*_HOST_COLUMNS, "substring").agg(
            F.sum("support").alias("support")
        )

    excess_df = sum_support(
        count_excess_support,
        owners_df.groupBy("host", "shards").agg(F.count("shard").alias("pages")),
    )
    min_excess = (
        F.greatest(F.lit(2), min_share * F.col("pages"))
        - min_share * F.col("pages") / 2
        - _EPSILON
    )
    candidates = excess_df.filter(F.col("support") >= min_excess).groupBy(
        *_HOST_COLUMNS
    )
    exact_df = sum_support(
        count_exact_support,
        candidates.agg(F.collect_list("substring").alias("substrings")),
    )
    hosts_df = exact_df.groupBy(*_HOST_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("substring", "support"))).alias("found")
    )
    return _replicate_to_shards(
        hosts_df.selectExpr(
            *_HOST_COLUMNS, "found.substring AS substrings", "found.support AS supports"
        )
    )


def _replicate_to_shards(hosts_df: DataFrame) -> DataFrame:
    """Replicate each host's row to all of its shards, exploding in two stages so that no task writes every copy."""
    last_shard = F.col("shards") - 1
    ranges_df = hosts_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_shard, F.lit(_SHARDS_PER_SENDER)))
    )
    shard_ids = F.sequence(
        "first", F.least(F.col("first") + _SHARDS_PER_SENDER - 1, last_shard)
    )
    return (
        ranges_df.repartition("host", "first")
        .withColumn("shard", F.explode(shard_ids))
        .drop("first")
    )


def _hash_pages(pages: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, pages), np.uint64, len(pages)
    ).view(np.int64)


def _tokenize_owned_pages(
    shard: pa.Table, metadata: pa.Table, repeats: RepeatConfig
) -> TokenStream:
    pages = to_string_list(shard["blocks"])
    by_digest = dict(zip(_hash_pages(pages).tolist(), pages))
    return TokenStream(
        [
            deserialize_blocks(by_digest[d])
            for d in metadata["digest"].drop_null().to_pylist()
        ],
        repeats,
    )


def _get_page_count(metadata: pa.Table) -> int:
    return max(metadata["pages"].drop_null().to_pylist(), default=0)


def _build_counts_table(
    shard: pa.Table, metadata: pa.Table, hashes: np.ndarray, supports: np.ndarray
) -> pa.Table:
    """Build a table with one row per distinct substring that has positive support."""
    substrings, first_idx = np.unique(hashes[supports > 0], return_index=True)
    pages = np.full(len(first_idx), _get_page_count(metadata))
    supports = supports[supports > 0][first_idx].astype(np.int64)
    return _build_shard_table(
        shard, ["host", "shards"], pages=pages, substring=substrings, support=supports
    )


def _build_shard_table(
    shard: pa.Table, constant_cols: list[str], **columns: np.ndarray
) -> pa.Table:
    """Build a table from ``columns`` plus ``constant_cols``, whose values are constant within the shard."""
    first_row = np.zeros(len(next(iter(columns.values()))), np.int64)
    return pa.table(
        {name: shard[name].take(first_row) for name in constant_cols} | columns
    )
