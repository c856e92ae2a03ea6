"""Exact decimal arithmetic for amounts and rates.

The quotient helpers take SQL snippets, so that the published views and the DataFrame jobs share one formula.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(14, 2)
WIDE_MONEY = DecimalType(15, 2)
TOTAL = DecimalType(24, 2)
RATE = DecimalType(5, 2)
RATIO = DecimalType(18, 2)


def quotient_sql(
    numerator: str, denominator: str, result_type: DecimalType, times: int = 1
) -> str:
    """Build SQL for ``times * numerator / denominator``, rounded half away from zero; null if the denominator is 0.

    Decimal division already rounds, so casting its result would round twice. Integer division instead truncates
    one digit past the target scale, leaving the cast as the only rounding step.
    """
    digits = result_type.scale + 1
    truncated_sql = f"CAST({numerator} AS DECIMAL(26,2)) * {times * 10**digits} DIV NULLIF({denominator}, 0)"
    return f"CAST(({truncated_sql}) * {Decimal(1).scaleb(-digits):f} AS {result_type.simpleString()})"


def percent_sql(
    numerator: str, denominator: str, result_type: DecimalType = RATE
) -> str:
    """Build SQL for ``numerator`` as a percentage of ``denominator``."""
    return quotient_sql(numerator, denominator, result_type, times=100)


def quotient(
    numerator: str, denominator: str, result_type: DecimalType, times: int = 1
) -> Column:
    """Return :func:`quotient_sql` as a column expression."""
    return F.expr(quotient_sql(numerator, denominator, result_type, times))


def percent(
    numerator: str, denominator: str, result_type: DecimalType = RATE
) -> Column:
    """Return :func:`percent_sql` as a column expression."""
    return F.expr(percent_sql(numerator, denominator, result_type))


def coalesce_amount(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return coalesce_amount(F.sum(amount))
