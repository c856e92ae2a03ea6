"""Exact token counts for a SentencePiece BPE model, without encoding most of the text.

No vocabulary piece has a space after a non-space character, so no merge crosses the start of a run of spaces. A
text's token count is therefore the sum over its *pre-tokens*: a run of spaces plus the following word. Before the job
starts, each vocabulary string is encoded on its own. Those that encode to a single token count as one wherever they
occur; only the remaining pre-tokens are BPE-encoded, once per worker.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bookwarden.llm.arrays import list_sums
from bookwarden.llm.batches import (
    CHUNK_BYTES,
    WordCache,
    Words,
    apply_text_udf,
    broadcast_factory,
    sanitize_text,
)

# The character SentencePiece uses to represent a space within a piece.
_SPACE_MARKER = "▁"


def count_tokens(
    docs_df: DataFrame, model_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the encoded length of the full text without BOS and EOS tokens.

    Strings such as ``<s>`` are treated as plain text. Both counts are 0 for null or empty text. All rows are kept,
    including duplicates, and existing columns with these names are replaced. Only the driver reads ``model_file``.
    """
    model = Path(model_file).read_bytes()
    get_counter = broadcast_factory(
        docs_df.sparkSession, _TokenCounter, model, find_single_token_words(model)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return get_counter().count(texts)

    return docs_df.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text(text_col)).cast("long"),
            "n_tokens": apply_text_udf(
                count_batch_tokens, "long", text_col, 4 * CHUNK_BYTES
            ),
        }
    )


def find_single_token_words(model: bytes) -> list[str]:
    """Return the words verified to encode to a single token when preceded by a space.

    Raises ``ValueError`` if the model is incompatible with pre-tokenizing on spaces.
    """
    encoder = SentencePieceProcessor(model_proto=model)
    pieces = encoder.id_to_piece(list(range(encoder.vocab_size())))
    probe = " Ａ  ﬁ\té "
    if encoder.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER):
        raise ValueError(
            "The model must add a leading space and otherwise leave the text as it is."
        )
    if "<0x00>" not in pieces or any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    ):
        raise ValueError(
            "The model must fall back to bytes and have no piece that spans two words."
        )
    words = [piece[1:] for piece in pieces if piece.startswith(_SPACE_MARKER)]
    return [
        word
        for word, ids in zip(words, encoder.encode(words, num_threads=1))
        if len(ids) == 1 or not word
    ]


class _TokenCounter:
    def __init__(self, model: bytes, single_token_words: list[str]) -> None:
        self._encoder = SentencePieceProcessor(model_proto=model)
        self._whole_words = pa.array(single_token_words)
        self._merged = WordCache(self._merge)

    def _merge(self, words: list[str]) -> pa.Array:
        return pa.array(
            map(len, self._encoder.encode(words, num_threads=1)), pa.int32()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        words = Words.of_lists(_pre_tokenize(texts))
        token_counts = np.ones(len(words.vocabulary), np.int32)
        indices_to_encode = pc.indices_nonzero(
            pc.invert(pc.is_in(words.vocabulary, value_set=self._whole_words))
        )
        token_counts[indices_to_encode.to_numpy()] = self._merged(
            words.vocabulary.take(indices_to_encode)
        ).to_numpy()
        return pc.if_else(
            pc.equal(texts, ""), 0, list_sums(token_counts[words.ids], words.offsets)
        )


def _pre_tokenize(texts: pa.Array) -> pa.Array:
    """Split texts into pre-tokens, dropping the first space of each because the encoder adds it back."""
    spaced = pc.binary_replace_slice(
        pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
    )
    spaced = pc.replace_substring(
        pc.replace_substring(spaced, "  ", f" {_SPACE_MARKER}"),
        f"{_SPACE_MARKER} ",
        2 * _SPACE_MARKER,
    )
    return pc.split_pattern(pc.binary_replace_slice(spaced, 0, 1, ""), " ")
