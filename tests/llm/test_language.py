import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookwarden.llm import jobs
from bookwarden.llm.language import (
    design_codewords,
    fit_language_model,
    identify_language,
)
from bookwarden.llm.tables import read
from bookwarden.sources.book import create_literal_df
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import to_multiset, to_sorted_lines

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abc", "dd": "def", "gg": "ghi", "jj": "jkl", "ru": "бвг"}


def generate_text(language, num_words, rng):
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (language, generate_text(language, 12, rng))
        for language in ALPHABETS
        for _ in range(20)
    ]
    edge_case_rows = [(None, "abc"), ("xx", None), ("yy", "123"), *[rows[0]] * 50]
    return fit_language_model(
        create_literal_df(spark, rows + edge_case_rows, "lang string, text string")
    )


def test_predicts_language_of_held_out_documents(spark, sample_book):
    predictions_df = jobs.languages(spark, sample_book).join(
        read(spark, sample_book, "documents"), "doc_id"
    )
    match_counts = to_multiset(
        predictions_df.filter("held_out").selectExpr("lang = lang_pred")
    )
    assert match_counts[(True,)] > 0.98 * match_counts.total() > 200


@pytest.mark.parametrize("languages", [2, 4, 7, 40])
def test_codewords_meet_minimum_hamming_distance(languages):
    codewords = design_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= 0.25 * codewords.shape[1]


def test_corrects_two_flipped_bits(documents, model):
    rng = random.Random(1)
    corrupted_model = replace(
        model, weights=model.weights * np.where(np.arange(15) < 2, -1, 1)
    )
    predictions_df = identify_language(
        documents([generate_text(language, 10, rng) for language in ALPHABETS]),
        corrupted_model,
    )
    assert (
        [row.lang_pred for row in predictions_df.orderBy("doc_id").collect()]
        == model.languages
        == list(ALPHABETS)
    )


def test_mixed_language_text_is_flagged_as_ambiguous(documents, model):
    rng = random.Random(2)
    texts = [
        generate_text("aa", 200, rng),
        f"{generate_text('aa', 200, rng)} {generate_text('ru', 200, rng)}",
    ]
    monolingual, mixed = (
        identify_language(documents(texts), model).orderBy("doc_id").collect()
    )
    assert (monolingual.ambiguous, mixed.ambiguous) == (False, True)
    assert {mixed.lang_pred, mixed.runner_up} == {"aa", "ru"}
    assert monolingual.score > mixed.score


def test_edge_case_texts_are_undetermined_iff_they_have_no_letters(documents, model):
    docs = documents(
        [*EDGE_CASE_TEXTS, "12 ² Ⅷ 😀", *EDGE_CASE_TEXTS], [None] * 31
    ).withColumn("score", F.lit("theirs"))
    predictions = identify_language(docs, model).collect()
    assert len(predictions) == 31
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            (row.lang_pred in ALPHABETS and 0 < row.score <= 1)
            if has_letter
            else row[2:] == (0, "und", None, True)
        )


def test_handles_single_language_and_empty_training_sets(spark, documents):
    def fit_and_predict(*rows):
        fitted_model = fit_language_model(
            create_literal_df(spark, rows, "lang string, text string")
        )
        assert identify_language(documents([]), fitted_model).isEmpty()
        return to_sorted_lines(
            identify_language(documents(["word"]), fitted_model).drop("doc_id", "text")
        )

    assert fit_and_predict(("aa", "abc")) == ["aa|1.0||False"]
    assert fit_and_predict() == ["und|0.0||True"]
