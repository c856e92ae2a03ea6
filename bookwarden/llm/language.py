"""Language identification using error-correcting output codes with loss-weighted decoding (Escalera et al., 2010).

Each language has a codeword. For each bit, a logistic classifier over hashed character n-grams separates the languages
coded 1 from those coded -1. The predicted language is the one whose codeword minimises the loss against the classifier
outputs, with each bit weighted by how reliably it is predicted for that language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwarden.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from bookwarden.llm.batches import (
    all_characters,
    code_points,
    to_list_array,
    apply_text_udf,
    broadcast_factory,
    records,
    to_string_list,
    flatten_lists,
)
from bookwarden.llm.network import fit_temperature, sigmoid

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3)
_FEATURE_BITS = 14
_TEXT_BATCH_SIZE = 64
_STEPS, _LEARNING_RATE = 600, 0.5
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, runner_up: string, ambiguous: boolean>"
)


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` and ``reliability`` have shape (languages, bits); ``weights`` has shape (features, bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    temperature: float = 1.0

    def losses(self, logits: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text's logits against each codeword."""
        positive_weights = self.reliability * (self.codewords > 0)
        return (
            np.logaddexp(0, -logits) @ positive_weights.T
            + np.logaddexp(0, logits) @ (self.reliability - positive_weights).T
        )


def design_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return an exhaustive code for up to seven languages, otherwise the best-separated of 200 random codes."""
    if n_languages <= 7:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(seed)
    shape = (n_languages, math.ceil(10 * math.log2(n_languages)))
    codes = (rng.choice([-1.0, 1.0], shape) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 6_000,
    seed: int = 0,
    language: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Train on a hash-based sample of at most ``max_examples`` full texts, balanced across languages.

    Rows with a null language or no letters are ignored, and duplicate texts count once. Increase ``max_examples`` if it
    leaves a language with fewer than about 100 texts.
    """
    labelled = docs.select(
        F.col(language).cast("string").alias("lang"), F.col(text).alias("text")
    ).dropna()
    class_sizes = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(max_examples + 1)
        .collect()
    )
    if len(class_sizes) > max_examples:
        raise ValueError(
            f"{max_examples} examples can't cover all the values of {language}."
        )
    get_featuriser = broadcast_factory(docs.sparkSession, _Featuriser)

    def extract_features(texts: pa.Array) -> pa.Array:
        indices, values, offsets = get_featuriser()(texts)
        return records(
            slots=to_list_array(indices.astype(np.int16), offsets),
            values=to_list_array(values, offsets),
        )

    # Estimate each text's rank within its language when ordered by hash.
    class_size = F.create_map(
        *[F.lit(value) for row in class_sizes for value in row]
    ).cast("map<string, long>")[F.col("lang")]
    rank = F.pmod(F.xxhash64(F.lit(seed), "text"), 2**53) / 2**53 * class_size
    sample = labelled.withColumn("rank", rank).filter(
        F.col("rank") <= max(max_examples / max(len(class_sizes), 1), 20)
    )
    features = apply_text_udf(
        extract_features, "slots array<short>, values array<float>", "text"
    )
    examples = (
        sample.withColumn("features", features)
        .select("rank", "lang", "features.*")
        .distinct()
    )
    table = examples.orderBy("rank", "lang").limit(max_examples).toArrow()
    return _fit(table.filter(pc.greater(pc.list_value_length(table["slots"]), 0)), seed)


def _fit(examples: pa.Table, seed: int) -> LanguageModel:
    """Train all bit classifiers jointly with AdaGrad on class-balanced mini-batches."""
    languages, labels, counts = np.unique(
        examples["lang"].to_numpy(), return_inverse=True, return_counts=True
    )
    codewords = design_codewords(len(languages), seed)
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    if len(languages) < 2:
        return LanguageModel(languages.tolist(), codewords, weights, codewords)
    (indices, lengths), values = (
        flatten_lists(examples["slots"]),
        flatten_lists(examples["values"])[0],
    )
    features = (indices, values, lengths_to_offsets(lengths))
    rng = np.random.default_rng(seed)
    squared_gradient_sum = np.full_like(weights, 1e-6)
    for batch in rng.choice(
        len(labels), (_STEPS, _TEXT_BATCH_SIZE), p=1 / counts[labels] / len(languages)
    ):
        inputs = _to_dense(*features, batch)
        gradient = (
            inputs.T
            @ (sigmoid(inputs @ weights) - (codewords[labels[batch]] > 0))
            / len(batch)
        )
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    logits = _compute_outputs(features, weights)
    n_correct = np.ones_like(codewords)
    np.add.at(n_correct, labels, logits * codewords[labels] > 0)
    model = LanguageModel(
        languages.tolist(),
        codewords,
        weights,
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )
    losses = model.losses(logits)
    margins = np.diff(np.sort(losses, axis=1)[:, :2])[:, 0]
    return LanguageModel(
        **vars(model)
        | {"temperature": fit_temperature(margins, losses.argmin(axis=1) == labels)}
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

    A prediction is ambiguous if the runner-up's weighted loss exceeds the lowest loss by less than ``min_margin``. Ties
    go to the language that sorts first. Null texts and texts with no letters are labelled ``und`` and ambiguous, with
    score 0, as are all texts if the model has no languages. All rows are preserved, and existing columns with these
    names are overwritten.
    """
    get_featuriser = broadcast_factory(docs.sparkSession, _Featuriser)
    get_model = broadcast_factory(
        docs.sparkSession, LanguageModel, *vars(model).values()
    )

    def predict_language(texts: pa.Array) -> pa.Array:
        return _decode(get_model(), get_featuriser()(texts), min_margin)

    fields = ["lang_pred", "score", "runner_up", "ambiguous"]
    predictions = docs.withColumn(
        "lang_pred", apply_text_udf(predict_language, _PREDICTION_SCHEMA, text)
    )
    return predictions.withColumns({name: F.col("lang_pred")[name] for name in fields})


def _decode(
    model: LanguageModel, features: tuple[np.ndarray, ...], min_margin: float
) -> pa.Array:
    # Pad with two very large sentinel losses in case the model has fewer than two languages.
    losses = np.pad(
        model.losses(_compute_outputs(features, model.weights)),
        [(0, 0), (0, 2)],
        constant_values=1e9,
    )
    languages = pa.array([*model.languages, None, None], pa.string())
    order = np.argsort(losses, axis=1, kind="stable")
    margins = np.take_along_axis(losses, order, axis=1) - losses.min(
        axis=1, keepdims=True
    )
    is_known = (np.diff(features[2]) > 0) & bool(model.languages)
    return records(
        lang_pred=pc.if_else(is_known, languages.take(order[:, 0]), UNDETERMINED),
        score=(is_known / np.exp(-margins / model.temperature).sum(axis=1)).round(6),
        runner_up=pc.if_else(is_known, languages.take(order[:, 1]), None),
        ambiguous=~is_known | (margins[:, 1] < min_margin),
    )


def _to_dense(
    indices: np.ndarray, values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    lengths = np.diff(offsets)[rows]
    entries = concat_ranges(offsets[rows], lengths)
    inputs = np.zeros((len(rows), 1 << _FEATURE_BITS), np.float32)
    inputs[np.repeat(np.arange(len(rows)), lengths), indices[entries]] = values[entries]
    return inputs


def _compute_outputs(
    features: tuple[np.ndarray, ...], weights: np.ndarray
) -> np.ndarray:
    indices, values, offsets = features
    logits = np.zeros((len(offsets) - 1, weights.shape[1]))
    for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
        logits[row] = values[start:stop] @ weights.take(indices[start:stop], axis=0)
    return logits


class _Featuriser:
    """Encodes texts as sparse unit vectors of square-root n-gram frequencies over letters and word boundaries."""

    def __init__(self) -> None:
        characters = all_characters()
        self._letters = characters.view(np.uint32) * np.strings.isalpha(characters)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return features in CSR format as ``(indices, values, offsets)``. A text with no letters has an empty row."""
        vectors = [self._vector(text) for text in to_string_list(pc.utf8_lower(texts))]
        indices, values = zip(self._vector(""), *vectors)
        return (
            np.concatenate(indices),
            np.concatenate(values),
            lengths_to_offsets([len(nonzero) for nonzero, _ in vectors]),
        )

    def _vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        symbols = self._letters[code_points(f" {text} ")]
        if not symbols.any():
            return np.zeros(0, np.uint32), np.zeros(0, np.float32)
        symbols = symbols[(symbols > 0) | run_start_mask(symbols)]
        ngrams = np.sort(
            np.concatenate(
                [hash_ngrams(symbols, n, _FEATURE_BITS) for n in _NGRAM_SIZES]
            )
        )
        run_starts = np.flatnonzero(run_start_mask(ngrams))
        return ngrams[run_starts], np.sqrt(
            np.diff(run_starts, append=len(ngrams)) / len(ngrams), dtype=np.float32
        )
