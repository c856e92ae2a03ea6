"""Train word vectors with random indexing (Kanerva et al., 2000) and pool them into document embeddings.

Every word has a fixed, sparse, random *index vector*. Its *word vector* is the sum of the index vectors of its left
and right neighbours over the whole corpus, L2-normalised. Words are case-sensitive runs of alphanumeric characters or
runs of other non-whitespace characters. They are hashed into a fixed number of buckets to bound the model size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwarden.llm.arrays import (
    distinct,
    lengths_to_offsets,
    run_start_mask,
    splitmix64_hash,
)
from bookwarden.llm.batches import (
    all_characters,
    chunk_texts,
    code_points,
    to_string_list,
    sanitize_text,
)

NUM_POOLS = 3

_NONZEROS = 2
_WORD_BATCH_SIZE = 50_000


class WordHasher:
    """Splits texts into words and hashes each word into one of ``2 ** hash_bits`` buckets."""

    def __init__(self, hash_bits: int) -> None:
        characters = all_characters()
        self._bits = hash_bits
        self._kinds = (~np.strings.isspace(characters)).astype(
            np.uint8
        ) + np.strings.isalnum(characters)
        self._noise = (
            splitmix64_hash(np.arange(len(characters), dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all words' bucket indices, and each text's offset into that array."""
        codes = code_points(" ".join([*to_string_list(texts), ""]))
        char_classes = self._kinds[codes]
        char_hashes = self._noise[codes]
        starts = np.flatnonzero(run_start_mask(char_classes))
        # A word's hash is the sum of the hashes of its first character and its character bigrams.
        bigram_hashes = char_hashes * (np.roll(char_hashes, 1) >> 3)
        bigram_hashes[starts] = char_hashes[starts]
        is_word = char_classes[starts] > 0
        word_hashes = np.add.reduceat(bigram_hashes, starts, dtype=np.uint32)[is_word]
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        return (word_hashes >> (32 - self._bits)).astype(np.intp), np.searchsorted(
            starts[is_word], text_offsets
        )


def learn_word_vectors(
    docs_df: DataFrame,
    hash_bits: int = 16,
    dimensions: int = 32,
    seed: int = 0,
    text: str = "text",
) -> np.ndarray:
    """Train a matrix of ``2 ** hash_bits`` word vectors on all texts, pre-aggregating within each partition."""
    dim_cols = [f"d{i}" for i in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(hash_bits)
        rng = np.random.default_rng(seed)
        shape = (2, _NONZEROS, 1 << hash_bits)
        positions = rng.integers(dimensions, size=shape, dtype=np.int16)
        signs = rng.choice([-1, 1], shape)
        sums = np.zeros((1 << hash_bits, dimensions), np.int64)
        for texts in (
            chunk for batch in batches for chunk in chunk_texts(batch.column(0))
        ):
            word_ids, offsets = hasher(texts)
            left_indices = np.delete(np.arange(len(word_ids)), offsets[offsets > 0] - 1)
            left = word_ids[left_indices]
            right = word_ids[left_indices + 1]
            for side, (word, neighbour) in enumerate([(left, right), (right, left)]):
                for position, sign in zip(positions[side], signs[side]):
                    np.add.at(
                        sums.ravel(),
                        word * dimensions + position[neighbour],
                        sign[neighbour],
                    )
        nonzero_ids = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"word": nonzero_ids} | dict(zip(dim_cols, sums[nonzero_ids].T))
        )

    partial_sums_df = docs_df.select(sanitize_text(text)).mapInArrow(
        sum_contexts, ", ".join(f"{n} long" for n in ["word", *dim_cols])
    )
    totals = (
        partial_sums_df.groupBy("word")
        .agg(*[F.sum(name).cast("float").alias(name) for name in dim_cols])
        .toArrow()
    )
    vectors = np.zeros((1 << hash_bits, dimensions), np.float32)
    vectors[totals["word"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


class Pooler:
    """Embeds a text as three concatenated mean-pooled vectors. A text with no words maps to all zeros.

    The mean of the word vectors captures content. The mean of their squares counts only each word's first occurrence,
    so it decreases with repetition. The mean element-wise product of adjacent vectors captures local word order.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._hasher = WordHasher(len(vectors).bit_length() - 1)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        word_ids, offsets = self._hasher(texts)
        embeddings = np.zeros(
            (len(texts), NUM_POOLS, self._vectors.shape[1]), np.float32
        )
        for pools, (start, stop) in zip(embeddings, pairwise(offsets.tolist())):
            unique_vectors = self._vectors.take(distinct(word_ids[start:stop]), axis=0)
            pools[1] = np.einsum("wd,wd->d", unique_vectors, unique_vectors)
            for batch_start in range(start, stop, _WORD_BATCH_SIZE):
                batch = self._vectors.take(
                    word_ids[
                        batch_start : min(batch_start + _WORD_BATCH_SIZE + 1, stop)
                    ],
                    axis=0,
                )
                pools[0] += np.einsum("wd->d", batch[:_WORD_BATCH_SIZE])
                pools[2] += np.einsum("wd,wd->d", batch[1:], batch[:-1])
            pools /= max(stop - start, 1)
        return embeddings.reshape(len(texts), NUM_POOLS * self._vectors.shape[1])
