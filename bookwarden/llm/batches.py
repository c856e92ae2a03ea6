"""Handing texts to numpy inside tasks. A task's memory follows the chunk size or its longest text, nothing else."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bookwarden.llm.arrays import lengths_to_offsets, split_by_weight

CHUNK_BYTES = 2_000_000


def sanitize_text(name: str) -> Column:
    """A text column as the operators read it: null is empty, and bytes that aren't UTF-8 become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def chunk_texts(texts: pa.Array, size: int = CHUNK_BYTES) -> list[pa.Array]:
    """Whole texts in stretches of about ``size`` bytes."""
    return [
        texts[slab]
        for slab in split_by_weight(pc.binary_length(texts).to_numpy() + 1, size)
    ]


def apply_text_udf(
    work: Callable[[pa.Array], pa.Array],
    returns: str,
    text: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """The column of type ``returns`` that ``work`` computes from chunks of the column ``text``."""

    def over_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([work(chunk) for chunk in chunk_texts(texts, size)])

    over_batch.__name__ = work.__name__
    return F.arrow_udf(over_batch, returns)(sanitize_text(text))


def records(**fields: np.ndarray | pa.Array | Sequence) -> pa.StructArray:
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as all their values and the length of each."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def to_string_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_string_list(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )


def broadcast_factory[Tool](
    spark: SparkSession, build: Callable[..., Tool], *ingredients: object
) -> Callable[[], Tool]:
    """Broadcast plain data of bounded size. The returned function builds a tool from it once per Python worker."""
    shared = spark.sparkContext.broadcast({"ingredients": ingredients})

    def tool() -> Tool:
        state = shared.value
        if "tool" not in state:
            state["tool"] = build(*state["ingredients"])
        return state["tool"]

    return tool


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Every Unicode character at the index of its code point, from which ``np.strings`` makes lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@dataclass(frozen=True)
class Words:
    """The words of some texts: text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``, which index ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Words:
        encoded = pc.list_flatten(lists).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Words:
        """The runs of anything but ASCII white space."""
        words = cls.of_lists(pc.ascii_split_whitespace(texts))
        is_word = words.ids != words.vocabulary.index("").as_py()
        return cls(
            words.vocabulary,
            words.ids[is_word],
            lengths_to_offsets(is_word)[words.offsets],
        )


class WordCache:
    """Remembers what a costly function gave for the first ``capacity`` words met, which include the common ones."""

    _LONGEST_KEPT_BYTES = 32

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 1_500_000
    ) -> None:
        self._compute, self._capacity = compute, capacity
        # The empty word is there from the start, so that every search finds something to compare with.
        self._words = pa.array([""])
        self._values = compute([""])
        self._sorted_hashes = hash_words(self._words)
        self._places = np.zeros(1, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """The function's value for each of some distinct words."""
        hashes = hash_words(words)
        order = np.argsort(hashes)
        words = words.take(order).cast(pa.string())
        hashes = hashes[order]
        slots = np.searchsorted(self._sorted_hashes, hashes)
        places = self._places.take(slots, mode="clip")
        is_known = pc.equal(self._words.take(places), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(~is_known)
        new_values = pa.concat_arrays(
            [
                self._compute(to_string_list(chunk))
                for chunk in chunk_texts(new_words, 100_000)
            ]
        )
        values = pa.concat_arrays([self._values.take(places[is_known]), new_values])
        short = np.flatnonzero(
            pc.binary_length(new_words).to_numpy() <= self._LONGEST_KEPT_BYTES
        )
        if len(kept := short[: self._capacity + 1 - len(self._words)]):
            new_slots = slots[~is_known][kept]
            new_places = len(self._words) + np.arange(len(kept))
            self._sorted_hashes = np.insert(
                self._sorted_hashes, new_slots, hashes[~is_known][kept]
            )
            self._places = np.insert(self._places, new_slots, new_places)
            self._words = pa.concat_arrays([self._words, new_words.take(kept)])
            self._values = pa.concat_arrays([self._values, new_values.take(kept)])
        return values.take(
            np.argsort(np.concatenate([order[is_known], order[~is_known]]))
        )
