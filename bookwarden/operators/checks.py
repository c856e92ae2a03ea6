"""Check types for data quality rules, and factory functions for the common checks.

A check defines the condition under which a row *fails*. A condition that evaluates to null counts as a pass, so each
factory documents how it handles nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = Decimal | int | None


@dataclass(frozen=True)
class ValueCheck:
    """A row-level check. ``fails`` receives the value of ``column`` and may also reference the row's other columns."""

    column: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class ParentCheck:
    """A check against the row's parent: the first row in sort order with the same ``key`` in the ``parent`` table.

    ``fails`` receives a struct of the parent's ``columns``, or null if the row has no parent. ``reads`` lists the
    child columns that the check uses; when it is set, rows with equal values in them are evaluated as one group.
    """

    parent: str
    key: str
    columns: tuple[str, ...]
    fails: Callable[[Column], Column]
    reads: tuple[str, ...] | None = None


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness check. Exactly one row per key passes, the first in sort order. Null keys are treated as equal."""

    key: tuple[str, ...]


Check = ValueCheck | ParentCheck | UniqueCheck


def filled(column: str) -> ValueCheck:
    """Check that the value is not null. Empty strings pass."""
    return ValueCheck(column, F.isnull)


def positive(column: str) -> ValueCheck:
    """Check that the value is greater than zero. Nulls fail."""
    return ValueCheck(column, lambda value: value.isNull() | (value <= 0))


def not_after(column: str, today: date | Column) -> ValueCheck:
    """Check that the date is not after ``today``. Nulls pass."""
    return ValueCheck(column, lambda value: value > F.lit(today))


def calendar_age(birth_date: Column | str, today: date | Column) -> Column:
    """Return the age reached in the calendar year of ``today``, ignoring month and day."""
    return F.year(F.lit(today)) - F.year(birth_date)


def age_between(
    column: str, min_age: int, max_age: int, today: date | Column
) -> ValueCheck:
    """Check that the date of birth gives a calendar age from ``min_age`` to ``max_age`` inclusive. Nulls fail."""
    return ValueCheck(
        column,
        lambda dob: dob.isNull() | ~calendar_age(dob, today).between(min_age, max_age),
    )


def listed(column: str, values: Iterable[str | None]) -> ValueCheck:
    """Check that the value is one of ``values``. Nulls pass, and None entries in ``values`` are ignored."""
    allowed = [value for value in values if value is not None]
    return ValueCheck(column, lambda value: value.isNotNull() & ~value.isin(allowed))


def in_range(column: str, lower: Bound, upper: Bound) -> ValueCheck:
    """Check that the value is within the inclusive bounds, where None means unbounded. Nulls pass."""
    return ValueCheck(column, lambda value: _outside(value, lower, upper))


def length_in_range(column: str, lower: Bound, upper: Bound) -> ValueCheck:
    """Check that the character count is within the inclusive bounds, where None means unbounded. Nulls pass."""
    return ValueCheck(column, lambda text: _outside(F.length(text), lower, upper))


def unique(*key_cols: str) -> UniqueCheck:
    """Check that rows are unique on the combination of ``key_cols``."""
    return UniqueCheck(key_cols)


def refers_to(parent_table: str, key: str) -> ParentCheck:
    """Check that the foreign key exists in the parent table. Nulls fail."""
    return ParentCheck(parent_table, key, (), F.isnull, reads=())


def on_parent(check: ValueCheck, parent_table: str, key: str) -> ParentCheck:
    """Fail a row when its parent fails ``check``. Rows without a parent pass."""
    return ParentCheck(
        parent_table,
        key,
        (check.column,),
        lambda parent: parent.isNotNull() & check.fails(parent[check.column]),
    )


def _outside(value: Column, lower: Bound, upper: Bound) -> Column:
    return (value < F.lit(lower)) | (value > F.lit(upper))
