"""Default time source for jobs run without a date: the current UTC time, unless the clock is frozen."""

from __future__ import annotations

from datetime import UTC, date, datetime

_pinned: datetime | None = None


def freeze_time(timestamp: datetime | None) -> None:
    """Freeze the clock at ``timestamp`` for all jobs in this process, to rerun a past day. Pass None to unfreeze."""
    global _pinned
    _pinned = timestamp


def now() -> datetime:
    return (_pinned or datetime.now(UTC)).astimezone(UTC)


def today() -> date:
    return now().date()
