"""Patterns for standard PII formats: email and IPv4 addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

# Sorted (start, end) ranges covering whole lines of a text. None means the entire text.
LineRanges = Sequence[tuple[int, int]] | None

_DIGITS = re.compile(r"[0-9]+")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def is_card_number(digits: str) -> bool:
    """Return whether the string has 12 to 19 digits and passes the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_ip_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


class _PiiPattern:
    """A regex that starts with a run of ``leading_chars``, and a validator that its matches must pass."""

    def __init__(
        self,
        required_char: str,
        leading_chars: str,
        pattern: str,
        validator: Callable[[str], bool],
    ) -> None:
        self.needs, self.passes = required_char, validator
        self._here = re.compile(pattern)
        self._later = re.compile(
            f"(?<!{leading_chars}){pattern}" if leading_chars else pattern
        )

    def matches(self, text: str, pos: int, end: int) -> Iterator[re.Match]:
        """Yield leftmost non-overlapping matches. Trying only the start of each run avoids O(n^2) time on long runs."""
        while match := self._here.match(text, pos, end) or self._later.search(
            text, pos, end
        ):
            yield match
            pos = match.end()


_PII_PATTERNS = {
    "email": _PiiPattern(
        "@",
        "[A-Za-z0-9._%+-]",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": _PiiPattern(
        ".", "[0-9]", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": _PiiPattern(
        "",
        "",
        r"[0-9](?:[ -]?[0-9])++",
        lambda text: is_card_number(extract_digits(text)),
    ),
    "phone": _PiiPattern(
        "+",
        "",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

STANDARD_KINDS = tuple(_PII_PATTERNS)


def find_standard_spans(text: str, lines: LineRanges = None) -> list[Span]:
    """Return validated matches, ordered by start and then by kind. Spans of different kinds may overlap."""
    spans = [
        Span(kind, *match.span())
        for kind, pattern in _PII_PATTERNS.items()
        for line in lines or [(0, len(text))]
        if text.find(pattern.needs, *line) >= 0
        for match in pattern.matches(text, *line)
        if pattern.passes(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
