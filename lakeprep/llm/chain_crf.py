"""A linear-chain conditional random field (CRF) for binary word tagging.

A label sequence's score is the sum of the feature weights of its positive words, plus a coupling
weight for each adjacent positive pair. With two labels, this can represent any transition matrix.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

from lakeprep.llm.batches import EncodedWords
from lakeprep.llm.fitting import minimize

PREFIX_LENGTHS = range(3, 9)

_TERM_PATTERN = re.compile(r"[^\W_]+")
_BIAS_FEATURE = ""
_MAX_LOG_ODDS = 30.0
_MAX_COUPLING = 8.0


@dataclass(frozen=True)
class ChainCrf:
    """Word feature weights and the transition weight for two consecutive positive labels."""

    weights: dict[str, float]
    coupling: float

    def word_score(self, word: str) -> float:
        """Return the log odds that a word is positive, given that its neighbours are negative."""
        return sum(filter(None, map(self.weights.get, extract_word_features(word))))


def extract_word_features(word: str) -> list[str]:
    """Return a word's features: the bias, its lowercased alphanumeric terms and their prefixes."""
    features = [_BIAS_FEATURE]
    for term in _TERM_PATTERN.findall(word.lower()):
        features += [term, *(term[:n] + "-" for n in PREFIX_LENGTHS if n <= len(term))]
    return features


def fit_chain_crf(
    words: EncodedWords, labels: np.ndarray, l2: float = 0.05, steps: int = 60
) -> ChainCrf:
    """Fit a CRF by maximizing the conditional likelihood of labelled sequences.

    Features that occur only once are dropped, so the bias learns to score unseen words from rare ones.
    """
    features = [extract_word_features(word) for word in words.spellings()]
    feature_counts = Counter()
    for word_features, n in zip(
        features, np.bincount(words.codes, minlength=len(features)), strict=True
    ):
        feature_counts.update(dict.fromkeys(word_features, n))
    index = {
        name: i for i, name in enumerate(f for f, n in feature_counts.items() if n > 1)
    }
    pairs = [
        (i, index[f])
        for i, word_features in enumerate(features)
        for f in word_features
        if f in index
    ]
    word_ids, feature_ids = np.array(pairs, np.int64).reshape(-1, 2).T
    observed_pairs = (
        labels & np.roll(labels, 1) & _has_predecessor(words.bounds)
    ).sum()

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(word_ids, weights[feature_ids], len(features))[words.codes]
        scores, coupling = _clip_potentials(scores, weights[-1])
        marginals, expected_pairs, log_partition = forward_backward(
            scores, words.bounds, coupling
        )
        residuals = np.bincount(words.codes, marginals - labels, len(features))
        gradient = np.bincount(feature_ids, residuals[word_ids], len(index))
        neg_log_likelihood = (
            log_partition - scores[labels].sum() - coupling * observed_pairs
        )
        return neg_log_likelihood, np.append(gradient, expected_pairs - observed_pairs)

    *weights, coupling = minimize(loss, np.full(len(index) + 1, l2), steps).tolist()
    return ChainCrf(
        {_BIAS_FEATURE: -_MAX_LOG_ODDS} | dict(zip(index, weights, strict=True)),
        coupling,
    )


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, coupling: float
) -> tuple[np.ndarray, float, float]:
    """Run forward-backward inference over concatenated sequences.

    Returns each word's marginal probability of being positive, the expected number of adjacent
    positive pairs, and the log partition function.
    """
    scores, coupling = _clip_potentials(scores, coupling)
    same_sequence = _has_predecessor(offsets)[1:]
    odds = np.exp(scores)
    transitions = np.where(same_sequence, np.exp(coupling), 1.0)
    forward = odds * _compute_messages(odds, transitions)
    backward = _compute_messages(odds[::-1].copy(), transitions[::-1].copy())[::-1]
    posterior_odds = forward * backward
    marginals = posterior_odds / (1 + posterior_odds)
    cond_odds = forward[:-1] * transitions * same_sequence
    return (
        marginals,
        (marginals[1:] * cond_odds / (1 + cond_odds)).sum(),
        np.log1p(forward).sum(),
    )


def _clip_potentials(scores: np.ndarray, coupling: float) -> tuple[np.ndarray, float]:
    coupling = min(max(coupling, -_MAX_COUPLING), _MAX_COUPLING)
    return scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS), coupling


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words that have a preceding word in the same sequence."""
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask[:-1]


def _compute_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the forward messages: the factor by which all preceding words scale each word's odds.

    The forward recursion is vectorized over all positions and repeated downstream of any message
    that changed. Influence decays geometrically, so a few iterations converge for any text length.
    """
    messages = np.ones(len(odds))
    messages[1:] = (1 + transitions * odds[:-1]) / (1 + odds[:-1])
    senders = np.flatnonzero(np.abs(messages[:-1] - 1) * odds[:-1] > 1e-12)
    while len(senders):
        belief = odds[senders] * messages[senders]
        new_messages = (1 + transitions[senders] * belief) / (1 + belief)
        receivers = senders + 1
        changed = np.abs(new_messages - messages[receivers]) > 1e-12 * new_messages
        messages[receivers] = new_messages
        senders = receivers[changed & (receivers < len(transitions))]
    return messages
