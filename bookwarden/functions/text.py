"""Text helpers. Accents and whitespace other than the ASCII space are not normalized."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_text(text: Column | str) -> Column:
    """Normalize text for comparison by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(F.trim(text))
