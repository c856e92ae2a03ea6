"""Deterministic random draws based on a row's key, independent of row order and partitioning.

``rand(seed)`` changes with partitioning and task retries. A hash of the seed, a per-draw salt and the row's key is
stable under both, and draws with different salts are independent of each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookwarden.functions.conditions import first_matching_label

_FRACTION_BITS = 52


class RandomDraws:
    """Deterministic random column generator for rows identified by ``key_columns``."""

    def __init__(self, seed: int, *key_columns: Column | str) -> None:
        self._seed = seed
        self._identity = key_columns

    @classmethod
    def of_whole_row(cls, seed: int, columns: Sequence[str]) -> RandomDraws:
        """Create a generator for rows without a reliable key. The hash skips nulls, so null flags are hashed too."""
        return cls(seed, *columns, *[F.isnull(column) for column in columns])

    def ticket(self, salt: str) -> Column:
        """Return a 64-bit hash of the seed, salt and row key."""
        return F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._identity)

    def fraction(self, salt: str) -> Column:
        """Draw a uniform value strictly between 0 and 1."""
        return (
            F.shiftrightunsigned(self.ticket(salt), 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Draw an integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.ticket(salt), F.lit(high - low + 1)) + low

    def day(self, salt: str, start: date, end: date) -> Column:
        """Draw a date between ``start`` and ``end``, inclusive."""
        return F.date_add(
            F.lit(start), self.integer(salt, 0, (end - start).days).cast("int")
        )

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Draw one of ``values`` with uniform probability."""
        return F.element_at(
            F.lit(list(values)), self.integer(salt, 1, len(values)).cast("int")
        )

    def weighted(self, salt: str, weights: Mapping[str, float]) -> Column:
        """Draw a key from ``weights`` with probability proportional to its weight."""
        sample = self.fraction(salt) * sum(weights.values())
        *upper_bounds, (last_value, _) = zip(weights, accumulate(weights.values()))
        return first_matching_label(
            {value: sample < bound for value, bound in upper_bounds},
            otherwise=last_value,
        )
