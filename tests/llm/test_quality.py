import numpy as np
import pytest
from pyspark.sql import functions as F

from bookwarden.llm import jobs
from bookwarden.llm.network import fit_temperature, fit_network, sigmoid
from bookwarden.llm.quality import fit_quality_model, filter_by_quality, score_quality
from bookwarden.llm.tables import assign_fold, read
from bookwarden.llm.word_vectors import learn_word_vectors
from bookwarden.sources.book import create_literal_df
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import to_multiset, to_sorted_lines


@pytest.fixture
def labels(spark):
    return lambda *rows: create_literal_df(spark, rows, "doc_id long, quality int")


def test_held_out_error_rate_is_low_for_both_classes(spark, large_sample_book):
    scored_df = jobs.quality_scores(spark, large_sample_book).join(
        read(spark, large_sample_book, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        scored_df.filter("held_out").select("quality", "predicted")
    )
    assert confusion_matrix[1, 0] < 0.01 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] < 0.08 * confusion_matrix[0, 0]


def test_training_is_independent_of_held_out_labels_and_partitioning(
    spark, sample_book
):
    docs_df = read(spark, sample_book, "documents")
    labels_df = read(spark, sample_book, "labels")
    flipped_quality = F.when(
        assign_fold("doc_id", 5) == 0, 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    baseline_model = jobs.train_quality_model(docs_df, labels_df)
    retrained_model = jobs.train_quality_model(
        docs_df.repartition(5), labels_df.withColumn("quality", flipped_quality)
    )
    assert np.array_equal(baseline_model.word_vectors, retrained_model.word_vectors)
    assert np.array_equal(
        baseline_model.network.hidden_weights, retrained_model.network.hidden_weights
    )


def test_words_with_the_same_context_get_the_same_vector(documents):
    vectors = learn_word_vectors(
        documents(["the cat sleeps", "the dog sleeps", "alone", None])
    )
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert (len(nonzero_vectors), len(np.unique(nonzero_vectors, axis=0))) == (4, 3)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2_000, 2))
    targets = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_network(features[:1_500], targets[:1_500])
    assert (
        np.mean((network.probabilities(features[1_500:]) > 0.5) == targets[1_500:])
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.06)


def test_handles_edge_case_texts_and_labels(documents, labels):
    docs_df = documents(
        [*EDGE_CASE_TEXTS, "x", "x"], [*range(len(EDGE_CASE_TEXTS)), 4, None]
    ).withColumn("score", F.lit("theirs"))
    model = fit_quality_model(
        docs_df,
        labels((4, 1), (4, 1), (5, 0), (5, 1), (6, 0), (7, None), (None, 1), (99, 0)),
    )
    scores = score_quality(docs_df, model).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2
    assert all(0 <= row.score <= 1 for row in scores)
    assert all(row.score == 0 for row in scores if not (row.text or "").strip())
    assert len({row.score for row in scores if row.text == "x"}) == 1
    assert to_sorted_lines(
        filter_by_quality(docs_df, model, 0.5).filter("text = 'x'")
    ) == ["4|x|theirs", "4|x|theirs", "|x|theirs"]


def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(documents, labels):
    docs_df = documents(["a b", "c d"])
    assert (
        to_sorted_lines(
            score_quality(
                docs_df, fit_quality_model(docs_df, labels((0, 1), (1, 1)))
            ).select("score")
        )
        == ["0.75"] * 2
    )
    untrained_model = fit_quality_model(documents([]), labels())
    assert (
        to_sorted_lines(score_quality(docs_df, untrained_model).select("score"))
        == ["0.5"] * 2
    )
    assert score_quality(documents([]), untrained_model).isEmpty()
