"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day``, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, truncated to an integer."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_SECOND)
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str | date) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    day = F.lit(day) if isinstance(day, date) else day
    return (F.year(day) - EPOCH.year) * 12 + F.month(day) - 1


def month_index_to_date(index: Column | str) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return F.add_months(F.lit(EPOCH), index)


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-mm-dd, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
