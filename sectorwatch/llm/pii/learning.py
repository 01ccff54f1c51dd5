"""Weakly supervised training of a PII span classifier, with no labelled spans required.

Spark counts each combination of labeling function votes and span features (``traits``) across the
corpus. A detector has at most 3^5 * 2^5 combinations regardless of corpus size, and their counts are
sufficient statistics for training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, concat, exp, inline, lit, zip_with

from sectorwatch.functions.constants import constant_array
from sectorwatch.llm.expressions import null_to_empty
from sectorwatch.llm.pii.detectors import (
    DETECTORS,
    LABELING_FUNCTIONS,
    SPAN_FEATURES,
    Detector,
    candidates,
)

# Priors for labeling function accuracy and the positive rate, and their strength as a pseudo-count.
PRIOR_RELIABILITY = 0.85
PRIOR_SHARE = 0.3
PRIOR_STRENGTH = 20.0
# Labeling functions are assumed to be better than chance but never perfect.
RELIABILITY_RANGE = (0.55, 0.99)
# Sample weight of a training example with one vote masked.
MASKED_VOTE_WEIGHT = 0.1
MAX_STEPS, TOLERANCE = 2000, 1e-8


@dataclass(frozen=True)
class SpanClassifier:
    """Per-detector labeling function ``reliabilities`` and logistic regression ``weights``.

    The weights are ordered as votes, span features, then bias.
    """

    detectors: tuple[Detector, ...]
    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        inputs = concat(candidate["votes"], candidate["traits"], array(lit(1)))
        weights = constant_array(self.weights, "array<double>")[candidate["detector"]]
        terms = zip_with(inputs, weights, lambda value, weight: value * weight)
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def fit_span_classifier(
    docs: DataFrame, detectors: tuple[Detector, ...] = DETECTORS
) -> SpanClassifier:
    """Fit a classifier on the candidate spans in ``text``, falling back to the priors if there are none."""
    candidates_df = docs.select(inline(candidates(null_to_empty("text"), detectors)))
    count_rows = sorted(
        candidates_df.groupBy("detector", "votes", "traits").count().collect()
    )
    reliabilities, weights = [], []
    for detector_index in range(len(detectors)):
        detector_rows = [row for row in count_rows if row.detector == detector_index]
        votes = np.array([row.votes for row in detector_rows], float).reshape(
            -1, len(LABELING_FUNCTIONS)
        )
        features = np.array([row.traits for row in detector_rows], float).reshape(
            -1, len(SPAN_FEATURES)
        )
        counts = np.array([row["count"] for row in detector_rows], float)
        reliabilities.append(estimate_reliabilities(votes, counts))
        weights.append(
            _fit_logistic_regression(votes, features, counts, reliabilities[-1])
        )
    return SpanClassifier(detectors, np.array(reliabilities), np.array(weights))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy, excluding abstentions, by expectation-maximisation.

    ``counts`` holds the frequency of each row of ``votes``. Errors are assumed to be independent. A
    single vote carries no information about accuracy, so only candidates with at least two votes are used.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    positive_rate = PRIOR_SHARE
    for _ in range(MAX_STEPS):
        posterior = _sigmoid(_logit(positive_rate) + votes @ _logit(reliability))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + PRIOR_STRENGTH * PRIOR_RELIABILITY) / (
            counts @ np.abs(votes) + PRIOR_STRENGTH
        )
        positive_rate = (counts @ posterior + PRIOR_STRENGTH * PRIOR_SHARE) / (
            counts.sum() + PRIOR_STRENGTH
        )
        reliability, prev_reliability = (
            np.clip(estimate, *RELIABILITY_RANGE),
            reliability,
        )
        if np.abs(reliability - prev_reliability).max() < TOLERANCE:
            break
    return reliability


def _fit_logistic_regression(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to the weighted vote's soft labels, regularised towards the vote's weights.

    Each example is augmented with copies that mask one vote at a time. The span features thus learn to
    compensate for an abstaining labeling function, so the classifier generalises beyond the weighted vote.
    """
    prior_weights = np.r_[
        _logit(reliability), np.zeros(len(SPAN_FEATURES)), _logit(PRIOR_SHARE)
    ]
    unmasked_inputs = np.c_[votes, features, np.ones(len(votes))]
    vote_masks = 1 - np.eye(len(LABELING_FUNCTIONS), len(prior_weights))
    inputs = np.vstack(
        [unmasked_inputs, *(unmasked_inputs * mask for mask in vote_masks)]
    )
    labels = np.tile(
        _sigmoid(unmasked_inputs @ prior_weights), len(LABELING_FUNCTIONS) + 1
    )
    sample_weights = np.concatenate(
        [counts, *(MASKED_VOTE_WEIGHT * counts * np.abs(votes.T))]
    )

    # The curvature of the logistic loss is at most 1/4, so steps of this size never overshoot.
    step_size = np.linalg.inv(
        (inputs.T * sample_weights) @ inputs / 4 + np.eye(len(prior_weights))
    )
    weights = prior_weights
    for _ in range(MAX_STEPS):
        step = step_size @ (
            inputs.T @ (sample_weights * (labels - _sigmoid(inputs @ weights)))
            + prior_weights
            - weights
        )
        weights = weights + step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
