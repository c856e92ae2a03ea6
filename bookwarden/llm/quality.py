"""A quality classifier: random-indexing word vectors, pooled per document and fed to a calibrated two-layer network.

The word vectors are learned from all texts, without labels. The network is trained on a bounded sample of the labelled
documents. Scores depend only on the text, and the texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwarden.llm.batches import (
    to_list_array,
    apply_text_udf,
    broadcast_factory,
    flatten_lists,
)
from bookwarden.llm.network import Network, fit_network
from bookwarden.llm.word_vectors import NUM_POOLS, Pooler, learn_word_vectors


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a quality model from ``labels``, which assigns a ``label`` of 0 or 1 to a subset of the keys.

    The network trains on at most ``max_examples`` labelled documents, sampled by key hash. Null keys, null labels and
    labels with no matching document are ignored; duplicate labels count once, and conflicting labels are both kept.
    With no examples every score is 0.5, and with a single class it is that class's smoothed proportion.
    """
    vectors = learn_word_vectors(docs, seed=seed, text=text)
    get_pooler = broadcast_factory(docs.sparkSession, Pooler, vectors)

    def pool_vectors(texts: pa.Array) -> pa.Array:
        pooled = get_pooler()(texts)
        return to_list_array(
            pooled.ravel(), np.arange(len(pooled) + 1) * pooled.shape[1]
        )

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sort_keys = [F.xxhash64(F.lit(seed), "key"), "label"]
    sample = (
        valid_labels.join(texts, "key", "left_semi")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = texts.join(F.broadcast(sample), "key")
    examples = examples.select(
        "key",
        "label",
        apply_text_udf(pool_vectors, "array<float>", "text").alias("inputs"),
    )
    table = examples.orderBy(*sort_keys, "inputs").limit(max_examples).toArrow()
    inputs = flatten_lists(table["inputs"])[0].reshape(-1, NUM_POOLS * vectors.shape[1])
    return QualityModel(
        vectors, fit_network(inputs, table["label"].to_numpy(), seed=seed)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1 for the whole text.

    Null, empty or whitespace-only text scores 0. All rows are preserved, including duplicates, and an existing
    ``score`` column is replaced.
    """
    get_pooler = broadcast_factory(docs.sparkSession, Pooler, model.word_vectors)
    network = model.network

    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(get_pooler()(texts)).round(9))

    is_non_blank = F.col(text).rlike(r"(?U)\S")
    return docs.withColumn(
        "score",
        F.when(is_non_blank, apply_text_udf(predict_quality, "double", text)).otherwise(
            0.0
        ),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving the input columns."""
    wrapped = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        score_quality(wrapped, model)
        .filter(F.col("score") >= threshold)
        .select("row.*")
    )
