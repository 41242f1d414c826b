"""Train a PII classifier from labeler votes, without ground-truth labels.

Candidates with the same feature vector (PII type, votes and extra features) are interchangeable
for training. Spark therefore counts candidates per distinct vector, and fitting uses only those
counts. The number of distinct vectors is bounded by the feature set, regardless of corpus size.

The label model assumes that labelers make independent errors, each with its own accuracy (Ratner
et al., "Data programming", 2016). Expectation-maximisation estimates the accuracies, which give
each vector a probability of being PII. A logistic regression is fitted to these soft labels. It
also uses the PII type and extra features, so it can score candidates whose votes are tied or on
which every labeler abstains.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, lit, zip_with

# Each labeler has a prior of 16 correct votes out of 20. Accuracy is clipped to stay above chance.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.55, 0.99)

_L2_PENALTY = 0.01
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


class SpanModel(NamedTuple):
    """Estimated labeler accuracies and the feature weights of the final classifier."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate is PII, given its feature array."""
        terms = zip_with(features, lit(list(self.weights.values())), lambda x, w: x * w)
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def fit(
    candidates: DataFrame, labelers: list[str], extra_features: list[str]
) -> SpanModel:
    """Fit on the ``features`` column: the votes of ``labelers``, followed by ``extra_features``."""
    rows = sorted(candidates.groupBy("features").count().collect())
    features = np.reshape(
        [vector for vector, _ in rows], (-1, len(labelers) + len(extra_features))
    )
    votes = features[:, : len(labelers)]
    counts = np.array([count for _, count in rows]) * votes.any(axis=1)

    accuracies = estimate_labeler_accuracies(votes, counts)
    weights = fit_logistic(features, _soft_labels(votes, accuracies), counts)
    return SpanModel(
        dict(zip(labelers, accuracies.tolist())),
        dict(zip(labelers + extra_features, weights.tolist())),
    )


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote rows and their counts."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        pii_probs = _soft_labels(votes, accuracies)
        correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        estimate = (correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(estimate, *_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression to soft targets, using bounded Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = (counts * (predicted - targets)) @ features + _L2_PENALTY * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
