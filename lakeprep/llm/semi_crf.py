"""A semi-Markov conditional random field (semi-CRF) for segment-level sequence labelling.

A segmentation's score is the sum of each entity's feature weights for its label, plus a transition
weight per pair of adjacent labels. Label 0 marks one token outside any entity and has no features.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakeprep.llm.fitting import minimize

OUTSIDE_LABEL = 0


@dataclass(frozen=True)
class SemiCrf:
    """Model parameters: a feature-by-entity-label weight matrix and a label transition matrix."""

    feature_rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self, candidates: Iterable[Iterable[tuple[int, Sequence[str]]]]
    ) -> list[tuple[int, int, int]]:
        """Return ``(start, end, label)`` for each entity in the highest-scoring segmentation.

        For each token, ``candidates`` lists the ``(start, features)`` of every candidate entity
        ending at that token. Viterbi decoding selects boundaries and labels jointly.
        """
        prefix_scores = [self.transitions[OUTSIDE_LABEL]]
        backpointers = []
        for t, token_candidates in enumerate(candidates):
            best_scores = np.full(len(self.transitions), -np.inf)
            best_scores[OUTSIDE_LABEL], starts = prefix_scores[t][
                OUTSIDE_LABEL
            ], np.full(len(best_scores), t)
            for start, features in token_candidates:
                rows = [
                    row
                    for row in map(self.feature_rows.get, features)
                    if row is not None
                ]
                scores = prefix_scores[start][1:] + self.weights[rows].sum(axis=0)
                starts[1:][scores > best_scores[1:]] = start
                best_scores[1:] = np.maximum(best_scores[1:], scores)
            next_scores = best_scores[:, None] + self.transitions
            prefix_scores.append(next_scores.max(axis=0))
            backpointers.append((next_scores.argmax(axis=0), starts))
        entities = []
        end = len(backpointers)
        label = OUTSIDE_LABEL
        while end:
            prev_labels, starts = backpointers[end - 1]
            label = int(prev_labels[label])
            if label != OUTSIDE_LABEL:
                entities.append((int(starts[label]), end, label))
            end = int(starts[label])
        return entities[::-1]


def fit_semi_crf(
    segments: pa.Table, n_labels: int, l2: float = 0.3, steps: int = 40
) -> SemiCrf:
    """Fit a semi-CRF on short sequences by maximizing the conditional likelihood.

    ``segments`` has one row per candidate entity: ``example``, ``start``, ``length``, ``features``
    and the gold ``label``, which is 0 for a negative candidate.
    """
    if not len(segments):
        return SemiCrf({}, np.zeros((0, n_labels - 1)), np.zeros((n_labels, n_labels)))
    example_ids = np.unique(segments["example"].to_numpy(), return_inverse=True)[1]
    starts, lengths, labels = (
        segments[name].to_numpy() for name in ("start", "length", "label")
    )
    feature_lists = segments["features"].combine_chunks()
    features, segment_ids = (
        feature_lists.flatten().dictionary_encode(),
        feature_lists.value_parent_indices(),
    )
    feature_names = features.dictionary.to_pylist()
    feature_ids = features.indices.to_numpy()
    segment_ids, n_weights = segment_ids.to_numpy(), len(feature_names) * (n_labels - 1)
    # Pad all examples to the same length, with at least one trailing outside token each.
    shape = (
        (starts + lengths).max() + 1,
        lengths.max(),
        example_ids.max() + 1,
        n_labels,
    )
    entity_index = (starts, lengths - 1, example_ids, slice(1, None))

    def compute_expectations(
        factors: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray]:
        potentials = np.zeros(shape)
        potentials[:, 0, :, OUTSIDE_LABEL], potentials[entity_index] = 1, factors
        log_partition, marginals, transition_counts = forward_backward(
            potentials, transitions
        )
        feature_counts = [
            np.bincount(feature_ids, probs[segment_ids])
            for probs in marginals[entity_index].T
        ]
        return log_partition, np.concatenate(
            [*feature_counts, transition_counts.ravel()]
        )

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, transitions = np.split(parameters, [n_weights])
        return weights.reshape(n_labels - 1, -1), transitions.reshape(
            n_labels, n_labels
        )

    # Very large factors on the gold entities make the expected counts match the observed counts.
    gold_factors = 1e12 * (labels[:, None] == np.arange(1, n_labels))
    observed = compute_expectations(gold_factors, np.ones((n_labels, n_labels)))[
        1
    ].round()

    def compute_loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(parameters)
        scores = [
            np.bincount(segment_ids, label_weights[feature_ids], len(labels))
            for label_weights in weights
        ]
        log_partition, expected = compute_expectations(
            np.exp(scores).T, np.exp(transitions)
        )
        return log_partition - (observed * parameters).sum(), expected - observed

    weights, transitions = unpack(
        minimize(compute_loss_and_grad, np.full(len(observed), l2), steps)
    )
    return SemiCrf(
        {name: row for row, name in enumerate(feature_names)},
        weights.T.copy(),
        transitions,
    )


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on short sequences, in linear rather than log space.

    ``potentials`` is indexed by ``[start, length - 1, example, label]``. Returns the log partition
    function, the segment marginals and the expected transition counts.
    """
    n_tokens, max_length, *state_shape = potentials.shape
    alpha, beta = np.zeros((2, n_tokens + max_length + 1, *state_shape))
    alpha[0, :, OUTSIDE_LABEL] = 1
    for t in range(n_tokens):
        alpha[t + 1 : t + 1 + max_length] += (alpha[t] @ transitions) * potentials[t]
    normalizer = alpha[n_tokens].sum(axis=1, keepdims=True)
    beta[n_tokens] = 1 / normalizer
    marginals = np.empty_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for t in reversed(range(n_tokens)):
        suffix_scores = potentials[t] * beta[t + 1 : t + 1 + max_length]
        marginals[t] = (alpha[t] @ transitions) * suffix_scores
        suffix_totals = suffix_scores.sum(axis=0)
        beta[t] = suffix_totals @ transitions.T
        transition_counts += alpha[t].T @ suffix_totals * transitions
    return np.log(normalizer).sum(), marginals, transition_counts
