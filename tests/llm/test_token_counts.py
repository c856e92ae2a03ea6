import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bookwarden.llm import jobs
from bookwarden.llm.batches import WordCache
from bookwarden.llm.tables import get_tokenizer_path
from bookwarden.llm.token_counts import count_tokens, find_single_token_words
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import to_multiset, to_sorted_lines, get_physical_plan


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path("piece_bpe_32k.model")


def get_reference_token_counts(model_path, texts):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in enumerate(texts)
    ]


def test_counts_match_sentencepiece_on_edge_case_and_random_texts(documents, model):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "the",
        "a",
        "ing",
        "é",
        "語",
        "7",
        "{",
        ");",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2_000)
    ]
    assert sorted(
        to_multiset(count_tokens(documents(texts), model).drop("text"))
    ) == get_reference_token_counts(model, texts)


def test_sample_counts_are_exact_and_require_no_shuffle(
    spark, sample_book, sample_texts, model
):
    counts_df = jobs.token_counts(spark, sample_book)
    assert sorted(to_multiset(counts_df)) == [
        (*row, row[2] > 4096) for row in get_reference_token_counts(model, sample_texts)
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_only_single_token_words_use_the_fast_path(model):
    single_token_words = set(find_single_token_words(Path(model).read_bytes()))
    assert {"the", "language"} <= single_token_words
    assert "thanedble" not in single_token_words


def test_full_cache_returns_correct_values_without_recomputing_cached_words():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = WordCache(compute_lengths, capacity=2)
    assert cache(pa.array(["a", "bb"])).to_pylist() == [1, 2]
    assert cache(pa.array(["a", "bb", "ccc"])).to_pylist() == [1, 2, 3]
    assert cache(pa.array(["ccc", "dddd", "bb"])).to_pylist() == [3, 4, 2]
    assert sorted(filter(None, computed_words)) == ["a", "bb", "ccc", "ccc", "dddd"]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(
    documents, model
):
    docs_df = documents(["the", "the", None], [1, 1, None]).withColumn(
        "n_tokens", F.lit("stale")
    )
    assert to_sorted_lines(
        count_tokens(docs_df, model).select("doc_id", "n_bytes", "n_tokens")
    ) == ["1|3|1", "1|3|1", "|0|0"]
    assert count_tokens(documents([]), model).isEmpty()
