"""A skip-chain conditional random field: labels of tokens, where neighbours and look-alikes influence each other.

Tokens of a text form a chain, and tokens that repeat or resemble an earlier one are linked to it
however far apart they stand.  Weights are fitted by pseudo-likelihood, which takes the labels around
a token as given.  Labels are found by loopy message passing over all links at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SWEEPS = 60
DAMPING = 0.3
TOLERANCE = 1e-4


@dataclass
class Tokens:
    """Tokens of many texts: up to ``features.shape[1]`` feature numbers each (-1 for none), and their links.

    ``chain`` and ``alike`` are arrays of pairs of tokens, the earlier one first.
    """

    features: np.ndarray
    chain: np.ndarray
    alike: np.ndarray


def _log_normalised(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(-1, keepdims=True))


@dataclass(frozen=True)
class SkipChainModel:
    """Weights of features per label, of label pairs along the chain, and of agreement between look-alikes."""

    weights: np.ndarray
    follows: np.ndarray
    agrees: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Score of each label from a token's own features."""
        padded = np.vstack([self.weights, np.zeros(self.weights.shape[1])])  # feature -1 adds nothing
        return padded[features].sum(1)

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Probability of each label for each token, by loopy message passing.

        Every sweep renews all messages at once from those of the sweep before; it ends when no
        message changes any more.  Without loops the result is exact.
        """
        labels = self.weights.shape[1]
        evidence = self.evidence(tokens.features)
        ends = np.concatenate([tokens.chain, tokens.alike, tokens.chain[:, ::-1], tokens.alike[:, ::-1]]).astype(np.int64)
        if not len(ends):
            return np.exp(_log_normalised(evidence))
        sender, receiver = ends[:, 0], ends[:, 1]
        half = len(ends) // 2
        opposite = np.concatenate([np.arange(half, 2 * half), np.arange(half)])
        agreement = self.agrees * np.eye(labels)
        kinds = np.repeat([0, 1, 2, 1], [len(tokens.chain), len(tokens.alike)] * 2)
        weight = np.stack([self.follows, agreement, self.follows.T])[kinds]
        by_receiver = np.argsort(receiver, kind="stable")
        receivers, first = np.unique(receiver[by_receiver], return_index=True)
        messages = np.zeros((len(ends), labels))
        for sweep in range(SWEEPS):
            belief = evidence.copy()
            belief[receivers] += np.add.reduceat(messages[by_receiver], first)
            known = belief[sender] - messages[opposite]
            raw = known[:, :, None] + weight
            top = raw.max(1, keepdims=True)
            new = _log_normalised((top + np.log(np.exp(raw - top).sum(1, keepdims=True)))[:, 0])
            change = np.abs(new - messages).max()
            messages = DAMPING * messages + (1 - DAMPING) * new if sweep else new
            if change < TOLERANCE:
                break
        belief = evidence.copy()
        belief[receivers] += np.add.reduceat(messages[by_receiver], first)
        return np.exp(_log_normalised(belief))


def _summed(places: np.ndarray, errors: np.ndarray, size: int) -> np.ndarray:
    """Errors added up by place; those without a place (-1) come last."""
    places = np.where(places < 0, size, places).ravel()
    return np.stack([np.bincount(places, column, size + 1) for column in errors.T], 1)


def fit_skip_chain(features: np.ndarray, label: np.ndarray, before: np.ndarray, after: np.ndarray, twin: np.ndarray,
                   n_features: int, n_labels: int, steps: int = 300, ridge: float = 1e-3) -> SkipChainModel:
    """Fit by pseudo-likelihood on tokens with known labels.

    ``before``, ``after`` and ``twin`` are the labels of the neighbours and of a look-alike, or -1.
    """
    rows = np.arange(len(label))
    target = np.zeros((len(label), n_labels))
    target[rows, label] = 1
    weights, follows, agrees = np.zeros((n_features + 1, n_labels)), np.zeros((n_labels + 1, n_labels + 1)), 0.0
    sums = [np.zeros_like(weights), np.zeros_like(follows), 0.0]
    has_twin = twin >= 0
    for _ in range(steps):
        weights[-1] = 0
        scores = weights[features].sum(1) + follows[before][:, :n_labels] + follows.T[after][:, :n_labels]
        scores[rows[has_twin], twin[has_twin]] += agrees
        error = target - np.exp(_log_normalised(scores))
        slope = _summed(features, np.repeat(error, features.shape[1], 0), n_features)
        pairs = np.zeros_like(follows)
        pairs[:n_labels, :n_labels] = _summed(before, error, n_labels)[:-1] + _summed(after, error, n_labels)[:-1].T
        slopes = [slope / len(label) - ridge * weights, pairs / len(label) - ridge * follows,
                  float(error[rows[has_twin], twin[has_twin]].sum()) / len(label) - ridge * agrees]
        # steps are scaled by the size of earlier slopes, so that rare features learn as fast as common ones
        sums = [total + step * step for total, step in zip(sums, slopes, strict=True)]
        weights, follows, agrees = (value + 0.5 * step / np.sqrt(total + 1e-8) for value, step, total
                                    in zip((weights, follows, agrees), slopes, sums, strict=True))
    return SkipChainModel(weights[:-1], follows[:-1, :-1], max(0.0, float(agrees)))
