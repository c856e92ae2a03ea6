"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over sequences with given candidate segments.

A labelling splits a sequence into single tokens with label 0 (*outside*) and candidate segments with other labels.
Its score sums each segment's feature weights for its label and the transition weights between consecutive labels.
Dynamic programming over segments of bounded length selects all boundaries and labels jointly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np

from bookwarden.llm.arrays import lengths_to_offsets

# A segment's start token index, stop token index (exclusive) and feature names.
Candidate = tuple[int, int, Sequence[str]]
# A sequence's candidates and their ground-truth labels, with 0 for non-entities.
Example = tuple[Sequence[Candidate], Sequence[int]]

_LOG_ZERO = -1e9
_EPSILON = 1e-6
_SCORING_BATCH_SIZE = 256
_EPOCHS = 4
_BATCH = 32
_LEARNING_RATE = 0.4
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class SegmentCrf:
    """CRF parameters. ``rows`` maps each known feature to its row in ``weights``, which has one column per label."""

    rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def feature_rows(self, features: Sequence[str]) -> list[int]:
        return [row for row in map(self.rows.get, features) if row is not None]

    def contenders(self, candidates: Iterable[Candidate]) -> Iterator[Candidate]:
        """Yield the candidates that can appear in an optimal labelling.

        A candidate is pruned if labelling its tokens as outside scores higher regardless of its label and neighbours.
        """
        transitions = self.transitions
        max_transition_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[0]
        ).max(axis=1)
        for batch in batched(candidates, _SCORING_BATCH_SIZE):
            rows = [self.feature_rows(features) for *_, features in batch]
            prefix_sums = np.vstack(
                [
                    np.zeros(len(transitions)),
                    self.weights[np.fromiter(chain(*rows), int)],
                ]
            ).cumsum(axis=0)
            scores = np.diff(
                prefix_sums[lengths_to_offsets(list(map(len, rows)))], axis=0
            )
            upper_bounds = (scores + max_transition_gain)[:, 1:].max(
                axis=1, initial=_LOG_ZERO
            )
            for (start, stop, features), upper_bound in zip(batch, upper_bounds):
                if upper_bound + _EPSILON >= (stop - start - 1) * transitions[0, 0]:
                    yield start, stop, features

    def decode(
        self, length: int, candidates: Iterable[Candidate]
    ) -> list[tuple[int, int, int]]:
        """Return ``(start, stop, label)`` for each entity on the Viterbi path. Candidates must be sorted by stop."""
        num_labels = len(self.transitions)
        remaining = self.contenders(candidates)
        if not (candidate := next(remaining, None)):
            return []
        entry_scores = np.empty((length + 1, num_labels))
        backpointers, segment_starts = np.zeros((2, length + 1, num_labels), np.int32)
        entry_scores[0] = self.transitions[0]
        for stop in range(1, length + 1):
            best_scores = np.full(num_labels, _LOG_ZERO)
            while candidate and candidate[1] == stop:
                scores = entry_scores[candidate[0]] + self.weights[
                    self.feature_rows(candidate[2])
                ].sum(axis=0)
                segment_starts[stop, scores > best_scores] = candidate[0]
                best_scores = np.maximum(best_scores, scores)
                candidate = next(remaining, None)
            best_scores[0], segment_starts[stop, 0] = (
                entry_scores[stop - 1, 0],
                stop - 1,
            )
            path_scores = best_scores[:, None] + self.transitions
            entry_scores[stop], backpointers[stop] = path_scores.max(
                axis=0
            ), path_scores.argmax(axis=0)
        entities, stop, label = [], length, 0
        while stop:
            label = int(backpointers[stop, label])
            start = int(segment_starts[stop, label])
            if label:
                entities.append((start, stop, label))
            stop = start
        return entities[::-1]


def fit_segment_crf(examples: Sequence[Example], num_labels: int) -> SegmentCrf:
    """Fit the CRF by maximum likelihood with AdaGrad, dropping features that occur in only one example."""
    feature_counts = Counter(
        name
        for candidates, _ in examples
        for name in set().union(*(names for *_, names in candidates))
    )
    rows = {
        name: row
        for row, name in enumerate(
            sorted(name for name, count in feature_counts.items() if count > 1)
        )
    }
    model = SegmentCrf(
        rows, np.zeros((len(rows), num_labels)), np.zeros((num_labels, num_labels))
    )
    non_empty = [example for example in examples if example[0]]
    batches = [
        _Batch(model, non_empty[start : start + _BATCH])
        for start in range(0, len(non_empty), _BATCH)
    ]
    parameters = [
        (values, np.full_like(values, 0.1))
        for values in (model.weights, model.transitions)
    ]
    for batch in batches * _EPOCHS:
        for (values, squared_grad_sum), gradient in zip(
            parameters, batch.gradients(model)
        ):
            gradient += _WEIGHT_DECAY * values
            squared_grad_sum += gradient**2
            values -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    shift = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - shift, -50)).sum(axis=axis)
    ) + shift.squeeze(axis)


def _log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    shift = log_values.max(axis=1, keepdims=True)
    return np.log(np.exp(log_values - shift) @ matrix) + shift


class _Batch:
    """A mini-batch of examples as arrays, padded to the same length with outside tokens."""

    def __init__(self, model: SegmentCrf, examples: Sequence[Example]) -> None:
        self.size = len(examples)
        self.length = 1 + max(
            stop for candidates, _ in examples for _, stop, _ in candidates
        )
        self.true_moves = np.zeros_like(model.transitions)
        segments, features = [], []
        for example_idx, (candidates, labels) in enumerate(examples):
            for (start, stop, names), label in zip(candidates, labels):
                features += [(len(segments), row) for row in model.feature_rows(names)]
                segments.append((example_idx, start, stop, label))
            entity_by_start = {
                start: (stop, label)
                for (start, stop, _), label in zip(candidates, labels)
                if label
            }
            pos, prev_label = 0, 0
            while pos < self.length:
                pos, label = entity_by_start.get(pos, (pos + 1, 0))
                self.true_moves[prev_label, label] += 1
                prev_label = label
        self.example, self.start, self.stop, self.label = np.array(segments).T
        self.owners, self.rows = np.array(features, int).reshape(-1, 2).T

    def gradients(self, model: SegmentCrf) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed feature and transition counts, using the forward-backward algorithm."""
        num_labels = len(model.transitions)
        max_width = (self.stop - self.start).max()
        segment_scores = np.zeros((len(self.start), num_labels))
        np.add.at(segment_scores, self.owners, model.weights[self.rows])
        segment_scores[:, 0] = _LOG_ZERO
        scores = np.full((self.length, max_width, self.size, num_labels), _LOG_ZERO)
        scores[self.start, self.stop - self.start - 1, self.example] = segment_scores
        scores[:, 0, :, 0] = 0
        exp_transitions = np.exp(model.transitions)

        # Forward (alpha) and backward (beta) log scores for a segment that ends or starts at each position.
        alpha_end, alpha_start, beta_end, beta_start = np.full(
            (4, self.length + max_width, self.size, num_labels), _LOG_ZERO
        )
        alpha_end[0, :, 0] = beta_end[self.length, :, 0] = 0
        for pos in range(self.length):
            alpha_start[pos] = _log_matmul(alpha_end[pos], exp_transitions)
            lookback = np.arange(min(max_width, pos + 1))
            alpha_end[pos + 1] = _logsumexp(
                alpha_start[pos - lookback] + scores[pos - lookback, lookback], 0
            )
        for pos in reversed(range(self.length)):
            beta_start[pos] = _logsumexp(
                scores[pos] + beta_end[pos + 1 : pos + 1 + max_width], 0
            )
            beta_end[pos] = _log_matmul(beta_start[pos], exp_transitions.T)
        log_z = alpha_end[self.length, :, 0]

        marginal_scores = (
            alpha_start[self.start, self.example]
            + segment_scores
            + beta_end[self.stop, self.example]
        )
        errors = np.exp(marginal_scores - log_z[self.example, None])
        errors[np.arange(len(errors)), self.label] -= self.label > 0
        weight_grad = np.zeros_like(model.weights)
        np.add.at(weight_grad, self.rows, errors[self.owners])
        shift = alpha_end[: self.length].max(axis=2, keepdims=True)
        sources = np.exp(alpha_end[: self.length] - shift)
        targets = np.exp(beta_start[: self.length] + shift - log_z[:, None])
        return (
            weight_grad,
            exp_transitions
            * (sources.reshape(-1, num_labels).T @ targets.reshape(-1, num_labels))
            - self.true_moves,
        )
