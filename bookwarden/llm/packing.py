"""Training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document is cut into pieces of the full sequence length and then along the binary digits of what remains. Each
piece is a sequence of its own, so none crosses documents, and sequences of one length form a bucket from which
batches are drawn without any padding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookwarden.llm.arrays import list_sums, lengths_to_offsets, run_start_mask
from bookwarden.llm.batches import (
    CHUNK_BYTES,
    WordCache,
    Words,
    chunk_texts,
    broadcast_factory,
    to_string_list,
    flatten_lists,
    sanitize_text,
)
from bookwarden.llm.tables import stored
from bookwarden.operators.skew import get_shuffle_partitions

_PIECE_SCHEMA = (
    "start long, length long, token_ids binary, doc_tokens long, block long, rank long"
)
_MAX_BLOCK_BITS = 17


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per sequence: ``key``, ``start``, ``length``, ``token_ids``, ``doc_tokens`` and ``sequence_id``.

    A document is its token ids followed by ``end_id``, so a null or empty text gives one sequence of length 1.
    ``token_ids`` holds little-endian unsigned 32-bit integers. ``sequence_id`` counts from 0 through the buckets, the
    longest first, and within a bucket through the documents in an order shuffled by ``seed``. It doesn't depend on how
    the input is partitioned. Each row is packed, also if it is repeated or its key is null; other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, got {max_length}")
    encoder = broadcast_factory(
        docs.sparkSession,
        _Encoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id,
    )
    block_bits = min((16 * get_shuffle_partitions(docs)).bit_length(), _MAX_BLOCK_BITS)
    shuffled = (
        docs.select(F.col(key).alias("key"), sanitize_text(text).alias("text"))
        .withColumn("turn", F.xxhash64(F.lit(seed), "key", "text"))
        .withColumn("block", F.shiftright("turn", 64 - block_bits))
        .repartition("block")
        .sortWithinPartitions("turn", "key", "text")
    )

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_and_rank_pieces(batches, encoder().encode, max_length)

    pieces = stored(
        shuffled.mapInArrow(
            decompose,
            f"key {docs.schema[key].dataType.simpleString()}, {_PIECE_SCHEMA}",
        )
    )
    # There is at most one row per length and block, whatever the size of the corpus.
    numbered = pieces.join(
        F.broadcast(_compute_id_offsets(pieces)), ["length", "block"]
    )
    sequence_id = (F.col("first_id") + F.col("rank")).alias("sequence_id")
    return numbered.select(
        F.col("key").alias(key),
        "start",
        "length",
        "token_ids",
        "doc_tokens",
        sequence_id,
    )


def _compute_id_offsets(pieces: DataFrame) -> DataFrame:
    so_far = Window.orderBy(F.desc("length"), "block")
    counts = pieces.groupBy("length", "block").count()
    return counts.select(
        "length",
        "block",
        (F.sum("count").over(so_far) - F.col("count")).alias("first_id"),
    )


def _split_and_rank_pieces(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    """Cut up one partition's documents, and number the pieces of each block and length in the order they come."""
    counted: dict[tuple[int, int], int] = {}
    for batch in batches:
        first_row = 0
        for texts in chunk_texts(batch["text"], 2 * CHUNK_BYTES):
            ids, totals = encode(texts)
            owners, lengths = _binary_lengths(totals, max_length)
            offsets = lengths_to_offsets(lengths)
            blocks = batch["block"].to_numpy()[first_row + owners]
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids.astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(first_row + owners),
                    "start": offsets[:-1] - lengths_to_offsets(totals)[owners],
                    "length": lengths,
                    "token_ids": pa.Array.from_buffers(
                        pa.binary(), len(lengths), buffers
                    ),
                    "doc_tokens": totals[owners],
                    "block": blocks,
                    "rank": _next_ranks(blocks, lengths, counted),
                }
            )
            first_row += len(texts)


def _binary_lengths(
    totals: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its document and its length; a document's pieces come longest first."""
    sizes = max_length >> np.arange(max_length.bit_length())
    pieces = totals[:, None] // sizes
    pieces[:, 1:] &= 1
    return np.repeat(np.arange(len(totals)), pieces.sum(axis=1)), np.repeat(
        np.tile(sizes, len(totals)), pieces.ravel()
    )


def _next_ranks(
    blocks: np.ndarray, lengths: np.ndarray, counted: dict[tuple[int, int], int]
) -> np.ndarray:
    order = np.lexsort((lengths, blocks))
    ranks = np.empty(len(blocks), np.int64)
    for group in np.split(
        order, np.flatnonzero(run_start_mask(blocks[order], lengths[order]))[1:]
    ):
        bucket = (blocks[group[0]], lengths[group[0]])
        ranks[group] = counted.get(bucket, 0) + np.arange(len(group))
        counted[bucket] = ranks[group[-1]] + 1
    return ranks


class _Encoder:
    """Encodes whole texts. A tokenizer that drops white space is asked only once for each different word."""

    def __init__(self, definition: str, end_id: int) -> None:
        # A task has one core; the library would otherwise start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's  42,\tor\n\n(so)\x0b\x0c\r\nthey say. "
        by_word = (
            self._ids([probe]).flatten().equals(self._ids(probe.split()).flatten())
        )
        plain = ["a", "the", "qzxjkv", "tokenisations"]
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        is_bare = self._ids(plain).to_pylist() == self._merged(plain)
        self._skips_preparation = is_bare and not any(
            token.isalpha() for token in added
        )
        self._word_ids = WordCache(self._ids_of_words) if by_word else None

    def _ids(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _merged(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        return [[token.id for token in tokenize(word)] for word in words]

    def _ids_of_words(self, words: list[str]) -> pa.Array:
        """Normalising and splitting cost more than merging, and leave a word of only the letters a-z as it is."""
        is_plain = [
            self._skips_preparation
            and word.isascii()
            and word.isalpha()
            and word.islower()
            for word in words
        ]
        prepared = self._ids(
            [word for word, plain in zip(words, is_plain) if not plain]
        )
        merged = pa.array(self._merged(list(compress(words, is_plain))), prepared.type)
        return pa.concat_arrays([prepared, merged]).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and how many each text has."""
        if self._word_ids is None:
            ids, counts = flatten_lists(
                pa.concat_arrays(
                    [
                        self._ids(to_string_list(part))
                        for part in chunk_texts(texts, 200_000)
                    ]
                )
            )
        else:
            words = Words.of_texts(texts)
            ids, per_word = flatten_lists(
                self._word_ids(words.vocabulary).take(words.ids)
            )
            counts = list_sums(per_word, words.offsets)
        return (
            np.insert(ids, np.cumsum(counts), self._end_id),
            counts.astype(np.int64) + 1,
        )
