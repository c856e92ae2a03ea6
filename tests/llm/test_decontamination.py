"""Tests for benchmark decontamination, using synthetic benchmark items and deliberately corrupted copies."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bookwarden.llm import decontamination, jobs
from bookwarden.llm.decontamination import EditBudget, drop_leaks, find_leaks
from bookwarden.sources.book import create_literal_df
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import to_sorted_lines, get_physical_plan

QUESTION = "Which of the seven rivers flows past the old mill before it reaches the northern sea?"


@pytest.fixture
def benchmark(spark):
    return lambda *items: create_literal_df(spark, items, "item_id long, text string")


def normalised(text):
    return re.sub(r"[\W_]+", " ", text.lower())


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def corrupt_text(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", "x", "xy", text[pos] + "x"]) + text[pos + 1 :]
        )
    return text


@pytest.mark.parametrize("block_chars", [10_000, 60])
def test_find_leaks_matches_brute_force(documents, benchmark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "_STRETCH", 97)
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    rng = random.Random(block_chars)
    budget = EditBudget(window=20, error_rate=0.15, q=4, shortest=10)

    def generate_text(length):
        return "".join(rng.choices("abcé", k=length))

    items = [generate_text(length) for length in (9, 10, 14, 20, 26, 30)]
    texts = [
        generate_text(rng.randrange(6))
        + corrupt_text(rng.choice(items), rng.randrange(7), rng)
        + generate_text(rng.randrange(6))
        for _ in range(250)
    ]
    expected = {(doc_id, 0) for doc_id, text in enumerate(texts) if text == items[0]}
    for item_id, item in list(enumerate(items))[1:]:
        window_size = min(len(item), 20)
        for doc_id, text in enumerate(texts):
            distance = min(
                min_substring_edit_distance(item[i : i + window_size], text)
                for i in range(len(item) - window_size + 1)
            )
            if distance <= int(0.15 * window_size):
                expected.add((doc_id, item_id))
    results = find_leaks(
        documents(texts), benchmark(*enumerate(items)), budget, block_chars
    ).collect()
    assert sorted(
        (row.doc_id, leak.item_id) for row in results for leak in row.leaks
    ) == sorted(expected)
    assert 60 < len(expected) < 200


@pytest.mark.parametrize("error_rate", [0, 0.08])
def test_short_items_require_exact_whole_word_match(documents, benchmark, error_rate):
    rng = random.Random(0)
    words = ["a", "ab", "B", "é", "mill", "mills", "42", "𝒳"]

    def generate_phrase(max_words):
        return rng.choice([" ", ", ", "\n"]).join(
            rng.choices(words, k=rng.randint(1, max_words))
        )

    items = [
        "The old mill",
        "Who built the old mills?",
        "?!",
        *(generate_phrase(3) for _ in range(40)),
    ]
    texts = [
        *items[:3],
        "who built the old",
        "mills",
        *(generate_phrase(12) for _ in range(150)),
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(map(normalised, texts))
        for item_id, item in enumerate(map(normalised, items))
        if item.strip() and f" {item.strip()} " in f" {text} "
    ]
    results = find_leaks(
        documents(texts),
        benchmark(*enumerate(items)),
        EditBudget(error_rate=error_rate),
    ).collect()
    assert (
        sorted((row.doc_id, leak.item_id) for row in results for leak in row.leaks)
        == expected
    )
    for row in results:
        for item_id, start, end, edits in row.leaks:
            assert (normalised(row.text[start:end]), edits) == (
                normalised(items[item_id]).strip(),
                0,
            )


def test_matching_ignores_case_whitespace_and_punctuation(documents, benchmark):
    reformatted = QUESTION.upper().replace(" ", " ,\n ")
    text = "😀 padding. " * 30_000 + reformatted + " The end."
    [leak] = find_leaks(documents([text]), benchmark((7, QUESTION))).first().leaks
    assert (leak.item_id, leak.edits) == (7, 0)
    assert len(normalised(text[leak.start : leak.end])) == 64
    assert normalised(text[leak.start : leak.end]) in normalised(QUESTION)


def test_matches_do_not_span_document_boundaries(documents, benchmark):
    docs = documents([QUESTION[:42], QUESTION[42:]]).orderBy("doc_id").coalesce(1)
    assert drop_leaks(docs, benchmark((1, QUESTION))).count() == 2


def test_flags_exactly_the_contaminated_sample_documents(
    spark, sample_book, sample_texts
):
    items = [
        normalised(item).strip()
        for item in pq.read_table(f"{sample_book}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    expected = {
        i
        for i, text in enumerate(map(normalised, sample_texts))
        if any(item in text for item in items)
    }
    result_df = jobs.benchmark_leaks(spark, sample_book)
    assert (
        {row.doc_id for row in result_df.collect() if row.contaminated}
        == expected
        != set()
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_documents_and_benchmark_items(documents, benchmark):
    items_df = benchmark(
        (1, QUESTION),
        (1, QUESTION),
        (None, QUESTION),
        (2, None),
        (3, ""),
        (4, "x"),
        (5, "a" * 300),
    )
    docs = documents(
        [*EDGE_CASE_TEXTS, QUESTION, QUESTION],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    docs = docs.withColumns({"leaks": F.lit("theirs"), "row": F.lit(0)})
    leaks_df = (
        find_leaks(docs, items_df)
        .filter("size(leaks) > 0")
        .selectExpr("doc_id", "string(leaks.item_id)")
    )
    expected_with_ids = [
        f"{EDGE_CASE_TEXTS.index('a' * 20_000)}|[5]",
        f"{EDGE_CASE_TEXTS.index('x')}|[4]",
    ]
    assert to_sorted_lines(leaks_df) == [*expected_with_ids, "|[null, 1]", "|[null, 1]"]
    assert to_sorted_lines(drop_leaks(docs, items_df).select("leaks", "row")) == [
        "theirs|0"
    ] * (len(EDGE_CASE_TEXTS) - 2)


def test_handles_empty_benchmark_or_corpus(documents, benchmark):
    assert drop_leaks(documents([QUESTION, None]), benchmark()).count() == 2
    assert find_leaks(documents([]), benchmark((1, QUESTION))).isEmpty()
