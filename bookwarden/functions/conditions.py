"""Combine multiple conditions into one boolean or label column. Null conditions are treated as false."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null, so its negation selects all other rows."""
    return F.coalesce(reduce(operator.or_, conditions, F.lit(False)), F.lit(False))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, in order, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    candidates = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*candidates, F.lit(otherwise).cast("string"))
