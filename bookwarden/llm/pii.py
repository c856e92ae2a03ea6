"""Detect and redact PII with strict regex patterns and a semi-Markov conditional random field (CRF).

The patterns match standard formats, and their spans are always kept. The model adds what they can't express: loosely
formatted addresses and numbers, credentials, names and more. Its candidates are segments of up to seven tokens that
contain a *cue* (a digit, an at sign, a long unbroken token or a keyword, even inside an identifier) or closely follow
a keyword. Each segment is scored as a whole, using features such as its shape, checksums and context.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bookwarden.llm.arrays import lengths_to_offsets
from bookwarden.llm.batches import apply_text_udf, broadcast_factory
from bookwarden.llm.pii_examples import iban_remainder, generate_synthetic_examples
from bookwarden.llm.pii_patterns import (
    LineRanges,
    Span,
    extract_digits,
    is_card_number,
    find_standard_spans,
)
from bookwarden.llm.segment_crf import Candidate, SegmentCrf, fit_segment_crf

MAX_ENTITY_TOKENS = 7

# Token roles, based on a token's position relative to the cues.
_FAR, _NEAR, _AFTER_CUE, _IS_CUE = range(4)

_MAX_CUE_DISTANCE = 3
# Number of tokens on each side of a cue that its candidates and their context can cover.
_CONTEXT_TOKENS = MAX_ENTITY_TOKENS + _MAX_CUE_DISTANCE
_CONTEXT_WORDS_PATTERN = re.compile(rf"(\S++)(?:\s++\S++){{0,{_CONTEXT_TOKENS}}}")
_CREDENTIAL_PATTERN = re.compile(
    r"((?i:password|passwd|secret|token|api[_-]?key))(?:\b|[A-Z0-9_])", re.ASCII
)
_CUE_WORD_PATTERN = re.compile(
    rf"\b(?:Mrs?|Ms|Dr|Prof|name is|(?i:dot))\b|[\[(]at[\])]|{_CREDENTIAL_PATTERN.pattern}",
    re.ASCII,
)
_CUE_SYMBOL_PATTERN = re.compile(r"[0-9@]+|[A-Za-z][A-Za-z_+/-]{15,}")
_CUE_PATTERN = f"{_CUE_WORD_PATTERN.pattern}|{_CUE_SYMBOL_PATTERN.pattern}"
_TOKEN_PATTERN = re.compile(
    r"""[^\W\d]{3,}(?=:)|[\[(]\w+[\])](?!\S)|[\w+](?:[^\s=,;"'<>]*\w)?|\S"""
)
# The first-character lookahead avoids trying every alternative at most positions.
_EMAIL_SEPARATOR_PATTERN = re.compile(
    r"(?i)(?=[\[(a@d.])(?:[\[(]at[\])]|\bat\b|@|\bdot\b|\.(?=[a-z]{2,3}$))"
)
_IBAN_PATTERN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_standard": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PiiModel:
    """A trained PII model. CRF label ``n`` maps to ``kinds[n - 1]``."""

    kinds: list[str]
    crf: SegmentCrf


def fit_pii_model(examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiModel:
    """Train a model on a bounded list of texts and their ground-truth spans."""
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    sequences = []
    for text, spans in examples:
        label_by_span = {
            (span.start, span.end): kinds.index(span.kind) + 1 for span in spans
        }
        for passage in _iter_passages(text, []):
            candidates = [
                (*segment, tuple(map(sys.intern, features)))
                for *segment, features in passage.candidates()
            ]
            labels = [
                label_by_span.get(passage.extent(start, stop), 0)
                for start, stop, _ in candidates
            ]
            sequences.append((candidates, labels))
    return PiiModel(kinds, fit_segment_crf(sequences, len(kinds) + 1))


@cache
def default_pii_model() -> PiiModel:
    return fit_pii_model(generate_synthetic_examples())


def find_pii(
    docs: DataFrame, model: PiiModel | None = None, text: str = "text"
) -> DataFrame:
    """Add a ``pii`` array of ``(kind, start, end, is_standard)`` spans, with code point offsets, sorted by start.

    ``is_standard`` marks strict pattern matches; model spans overlap neither those nor each other. Null or empty text
    has no spans. All rows are preserved, including duplicates, and an existing ``pii`` column is replaced.
    """
    return docs.withColumn(
        "pii",
        F.coalesce(
            _apply_to_texts_with_cues(all_spans, _SPANS_TYPE, docs, model, text),
            F.array(),
        ),
    )


def redact_pii(
    docs: DataFrame, model: PiiModel | None = None, text: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first placeholder.

    All rows and columns are preserved, and null text stays null.
    """
    return docs.withColumn(
        text,
        F.coalesce(
            _apply_to_texts_with_cues(_redact, pa.string(), docs, model, text), text
        ),
    )


def _apply_to_texts_with_cues(
    func: Callable[[str, PiiModel, LineRanges], object],
    return_type: pa.DataType,
    docs: DataFrame,
    model: PiiModel | None,
    text: str,
) -> Column:
    """Apply ``func`` to each text that contains a cue. Return null for the rest, which can't contain a span."""
    model = model or default_pii_model()
    kinds, get_crf = model.kinds, broadcast_factory(
        docs.sparkSession, SegmentCrf, *vars(model.crf).values()
    )

    def apply_pii_model(texts: pa.Array) -> pa.Array:
        local_model = PiiModel(kinds, get_crf())
        texts_with_lines = zip(texts, _find_cue_lines(texts))
        results = [
            func(value.as_py(), local_model, lines) if lines else None
            for value, lines in texts_with_lines
        ]
        return pa.array(results, return_type)

    return apply_text_udf(
        apply_pii_model, from_arrow_type(return_type).simpleString(), text
    )


def _find_cue_lines(texts: pa.Array) -> list[LineRanges]:
    """Return each text's ranges of consecutive lines with cues. Cues and standard formats never cross a line break."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    hits = np.flatnonzero(pc.match_substring_regex(lines, _CUE_PATTERN))
    offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    text_starts = offsets[lines_by_text.offsets.to_numpy()[text_indices[hits]]]
    ranges_by_text = [[] for _ in range(len(texts))]
    for text_idx, start, end in zip(
        text_indices[hits],
        offsets[hits] - text_starts,
        offsets[hits + 1] - text_starts - 1,
    ):
        if (ranges := ranges_by_text[text_idx]) and ranges[-1][1] + 1 == start:
            start, _ = ranges.pop()
        ranges.append((int(start), int(end)))
    return ranges_by_text


def all_spans(
    text: str, model: PiiModel, lines: LineRanges = None
) -> list[tuple[str, int, int, bool]]:
    """Return one text's spans in the :func:`find_pii` format. If given, ``lines`` must cover all of its cues."""
    standard_spans = find_standard_spans(text, lines)
    spans = [(*span, True) for span in standard_spans]
    for passage in _iter_passages(text, standard_spans, lines):
        for start, stop, label in model.crf.decode(
            len(passage.tokens), passage.candidates()
        ):
            spans.append((model.kinds[label - 1], *passage.extent(start, stop), False))
    return sorted(spans, key=lambda span: span[1])


def _redact(text: str, model: PiiModel, lines: LineRanges) -> str:
    """Redact all spans, then rescan for standard formats, since removing a span can expose an adjacent match."""
    spans = all_spans(text, model, lines)
    while spans:
        parts, cursor = [], 0
        for kind, start, end, *_ in spans:
            if start >= cursor:
                parts += [
                    text[cursor:start],
                    f"[{kind.removeprefix('loose_').upper()}]",
                ]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        spans = find_standard_spans(text)
    return text


def _iter_passages(
    text: str, excluded_spans: Sequence[Span], lines: LineRanges = None
) -> Iterator[_Passage]:
    """Yield runs of tokens near a cue, split at ``excluded_spans``. All other tokens are implicitly *outside*."""
    is_excluded = bytearray(len(text))
    for _, start, end in excluded_spans:
        is_excluded[start:end] = b"\1" * (end - start)
    cues = sorted(
        (cue.start(), pattern is _CUE_WORD_PATTERN)
        for line in lines or [(0, len(text))]
        for pattern in (_CUE_WORD_PATTERN, _CUE_SYMBOL_PATTERN)
        for cue in pattern.finditer(text, *line)
        if not is_excluded[cue.start()]
    )
    for start, end, window_cues in _iter_context_windows(text, cues):
        tokens = [token.span() for token in _TOKEN_PATTERN.finditer(text, start, end)]
        roles = _roles(tokens, window_cues)
        is_eligible = [
            role != _FAR and is_excluded.find(1, *token) < 0
            for role, token in zip(roles, tokens)
        ]
        for is_passage, indices in groupby(range(len(tokens)), is_eligible.__getitem__):
            if is_passage:
                yield _Passage(text, tokens, roles, list(indices))


def _iter_context_windows(
    text: str, cues: list[tuple[int, bool]]
) -> Iterator[tuple[int, int, list[tuple[int, bool]]]]:
    """Yield ``(start, end, cues)`` for each window of text to tokenize. ``cues`` must be sorted by position.

    Tokens never contain whitespace, so a window split at whitespace produces the same tokens as it does in the full
    text, and at least one per word.
    """
    start, end, word_end, window_cues = 0, 0, 0, []
    for position, is_keyword in cues:
        preceding = text[end:position].rsplit(maxsplit=_CONTEXT_TOKENS)
        if len(preceding) > _CONTEXT_TOKENS:
            if window_cues:
                yield start, end, window_cues
            start, window_cues = end + len(preceding[0]), []
        # Look ahead only once per word to avoid O(n^2) time on a long word with many cues.
        if position >= word_end:
            lookahead = _CONTEXT_WORDS_PATTERN.match(text, position)
            word_end, end = lookahead.end(1), lookahead.end()
        window_cues.append((position, is_keyword))
    if window_cues:
        yield start, end, window_cues


def _roles(tokens: list[tuple[int, int]], cues: list[tuple[int, bool]]) -> list[int]:
    """Return each token's role relative to the cues, which are given as ``(position, is_keyword)`` pairs."""
    roles = [_FAR] * len(tokens)
    for position, is_keyword in cues:
        cue_idx = bisect_right(tokens, (position, sys.maxsize)) - 1
        last_start = cue_idx + _MAX_CUE_DISTANCE * is_keyword
        for i in range(
            max(cue_idx - MAX_ENTITY_TOKENS + 1, 0),
            min(last_start + MAX_ENTITY_TOKENS, len(tokens)),
        ):
            roles[i] = max(
                roles[i],
                (
                    _IS_CUE
                    if i == cue_idx
                    else _AFTER_CUE if cue_idx < i <= last_start else _NEAR
                ),
            )
    return roles


def _shape(text: str) -> str:
    """Return the word shape: map digits to 9, uppercase letters to A and other letters to a."""
    return "".join(
        [
            "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
            for c in text
        ]
    )


def _collapse_shape(shape: str) -> str:
    return "".join([symbol for symbol, _ in groupby(shape)])


def _normalize_word(word: str) -> str:
    """Lowercase the word, reducing an identifier such as ``DB_PASSWORD`` to its credential keyword."""
    credential = _CREDENTIAL_PATTERN.search(word)
    return (credential[1] if credential else word).lower()


class _Passage:
    """Consecutive tokens of a text, with three tokens of left context and one of right context.

    A token appears in up to 28 candidates, so the features they share are precomputed.
    """

    def __init__(
        self,
        text: str,
        tokens: list[tuple[int, int]],
        roles: list[int],
        indices: list[int],
    ) -> None:
        self.tokens = tokens[indices[0] : indices[-1] + 1]
        self._roles = roles[indices[0] : indices[-1] + 1]
        context_indices = range(indices[0] - 3, indices[-1] + 2)
        words = [
            text[slice(*tokens[i])] if 0 <= i < len(tokens) else ""
            for i in context_indices
        ]
        self._words = [word.lower() for word in words]
        self._outlines = [_collapse_shape(_shape(word)) for word in words]
        self._gists = [_normalize_word(word) for word in words]
        self._holds = [
            "" if word[0].isdigit() else f"holds {word}" for word in self._words[3:-1]
        ]
        self._origin = self.tokens[0][0]
        self._text = text[self._origin : self.tokens[-1][1]]
        self._shape = _shape(self._text)

    def extent(self, start: int, stop: int) -> tuple[int, int]:
        return self.tokens[start][0], self.tokens[stop - 1][1]

    def candidates(self) -> Iterator[Candidate]:
        """Yield candidates ordered by end position. None starts or ends with a standalone punctuation mark."""
        is_word = [len(word) > 1 or word.isalnum() for word in self._words[3:]]
        left_contexts = {}
        for stop in range(1, len(self.tokens) + 1):
            for start in range(max(stop - MAX_ENTITY_TOKENS, 0), stop):
                has_cue = (
                    self._roles[start] == _AFTER_CUE
                    or _IS_CUE in self._roles[start:stop]
                )
                if has_cue and is_word[start] and is_word[stop - 1]:
                    if start not in left_contexts:
                        left_contexts[start] = self._lead(start)
                    yield start, stop, self._features(
                        start, stop, *left_contexts[start]
                    )

    def _lead(self, start: int) -> tuple[str, bool]:
        """Return the word preceding a token and whether the token closely follows a cue keyword."""
        prev_word = next(
            (
                word
                for word in reversed(self._gists[start : start + 3])
                if len(word) > 1
            ),
            "",
        )
        return prev_word, self._roles[start] == _AFTER_CUE or bool(
            _CUE_WORD_PATTERN.search(prev_word)
        )

    def _features(
        self, start: int, stop: int, prev_word: str, follows_keyword: bool
    ) -> list[str]:
        begin = self.tokens[start][0] - self._origin
        end = self.tokens[stop - 1][1] - self._origin
        text = self._text[begin:end]
        shape = self._shape[begin:end]
        words = self._words[start + 3 : stop + 3]
        collapsed_shape = _collapse_shape(shape)
        compact = text.replace(" ", "")
        count_feature = f"tokens {len(words)}"
        symbols = "".join(sorted(set(collapsed_shape)))
        length_bucket = min(len(text) // 4, 12)
        digits = extract_digits(text) if "9" in symbols else ""
        is_card = "a" not in symbols.lower() and is_card_number(digits)
        separators = _EMAIL_SEPARATOR_PATTERN.findall(text.lower())
        separator_indices = (
            [i for i, word in enumerate(words) if word in separators]
            if separators
            else []
        )
        is_iban = (
            bool(digits and _IBAN_PATTERN.fullmatch(compact))
            and iban_remainder(compact) == 1
        )
        return [
            "span",
            f"shape {shape}",
            f"outline {collapsed_shape}",
            f"symbols {symbols}",
            f"symbols {symbols} size {length_bucket}",
            f"symbols {symbols} digits {len(digits)}",
            count_feature,
            f"size {length_bucket} announced {follows_keyword}",
            f"card {is_card} iban {is_iban}",
            f"marks {' '.join(separators)}",
            f"marks {len(separators)} {count_feature}",
            f"marks {len(separators)} at {separator_indices} of {len(words)}",
            f"begins {text[:4]} {count_feature}",
            f"first {self._outlines[start + 3]}",
            f"last {self._outlines[stop + 2]}",
            f"last word {words[-1]}",
            f"lead {prev_word}",
            f"lead {prev_word} {count_feature}",
            f"after {self._gists[start + 1]} {self._gists[start + 2]}",
            f"after {self._outlines[start + 2]}",
            f"before {self._outlines[stop + 3]}",
            *[f"has {symbol}" for symbol in symbols],
            *filter(None, self._holds[start : stop - 1]),
        ]
