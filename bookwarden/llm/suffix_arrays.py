"""Find substrings shared by multiple token sequences, using a suffix array over their concatenation."""

from __future__ import annotations

import numpy as np

from bookwarden.llm.arrays import run_start_mask


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffixes sorted by their first ``depth`` tokens, then position, and a mask of where that prefix changes.

    Uses prefix doubling (Manber and Myers, 1993). Every longer repeat is a chain of repeats of ``depth`` tokens,
    so sorting on a longer prefix would not cover any more tokens.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
        prefix_length += step
    sorted_keys = np.sort((ranks << 32) | np.arange(len(ranks)))
    return sorted_keys & 0xFFFFFFFF, run_start_mask(sorted_keys >> 32)


def window_fits_stream(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions whose window of ``length`` tokens stays within one sequence."""
    return np.arange(offsets[-1]) + length <= np.repeat(offsets[1:], np.diff(offsets))


def starting_support(
    tokens: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """For each position, count the sequences that contain the ``length``-token substring starting there.

    The count is 0 if the substring would run past the end of its sequence. Sequence ``i`` is
    ``tokens[offsets[i]:offsets[i + 1]]``. Each gets a unique end sentinel so that no repeat spans two sequences.
    """
    sequence_ids = np.arange(len(offsets) - 1)
    concatenated = np.insert(
        tokens, offsets[1:], tokens.max(initial=0) + 1 + sequence_ids
    )
    suffixes, is_interval_start = suffix_array(concatenated, length)
    suffix_sequence_ids = np.repeat(sequence_ids, np.diff(offsets) + 1)[suffixes]
    interval_ids = np.cumsum(is_interval_start) - 1
    support = np.empty(len(concatenated), np.int32)
    support[suffixes] = np.bincount(
        interval_ids[is_interval_start | run_start_mask(suffix_sequence_ids)]
    )[interval_ids]
    return np.delete(support, offsets[1:] + sequence_ids) * window_fits_stream(
        offsets, length
    )


def covering_support(start_support: np.ndarray, length: int) -> np.ndarray:
    """For each token, return the maximum support of the ``length``-token substrings covering it (at least 1)."""
    max_support = np.maximum(start_support, 1)
    for shift in range(1, length):
        np.maximum(max_support[shift:], start_support[:-shift], out=max_support[shift:])
    return max_support


def repeat_support(tokens: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """For each token, return the maximum number of sequences sharing a ``length``-token substring that covers it.

    The result is always at least 1.
    """
    return covering_support(starting_support(tokens, offsets, length), length)
