"""The two calibrated classifiers used in co-training, and the pseudo-label statistics they exchange."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from basketloom.llm.optimizers import fit_logistic
from basketloom.llm.quality_features import (
    NUM_FEATURES,
    NUM_SHAPE_FEATURES,
    WORD_BUCKETS,
)

METADATA_BUCKETS = 1 << 18
NUM_WEIGHTS = NUM_FEATURES + 1
NUM_FOLDS = 5
# Ridge penalties for the shape features, the hashed words and the intercept.
PENALTIES = np.repeat([0.02, 0.5, 0.01], [NUM_SHAPE_FEATURES, WORD_BUCKETS, 1])
# Smoothing pseudo-count for each metadata value, distributed according to the class prior.
PRIOR_DOCUMENTS = 2.0


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out logits and return the slope and intercept.

    A view that is no better than chance gets a slope of 0, so its logits do not affect the score.
    """
    num_positive = labels.sum()
    targets = np.where(
        labels > 0,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    slope, intercept = fit_logistic(inputs, targets, np.diag([0.1, 0.001]), np.zeros(2))
    if slope <= 0 or num_positive in (0, len(labels)):
        return 0.0, float(np.log((num_positive + 1) / (len(labels) - num_positive + 1)))
    return float(slope), float(intercept)


class PseudoLabelStats:
    """Sufficient statistics of pseudo-labelled documents, stored in one fixed-size vector that can be summed."""

    SIZE = 2 + NUM_WEIGHTS + NUM_WEIGHTS**2 + 2 * METADATA_BUCKETS

    def __init__(self, sums: np.ndarray | None = None):
        self.sums = np.zeros(self.SIZE) if sums is None else sums
        self.labels_given, self.pull, quadratic_term, counts = np.split(
            self.sums, np.cumsum([2, NUM_WEIGHTS, NUM_WEIGHTS**2])
        )
        self.curvature = quadratic_term.reshape(NUM_WEIGHTS, NUM_WEIGHTS)
        self.counts = counts.reshape(2, METADATA_BUCKETS)

    def teach_metadata_view(
        self, metadata_keys: np.ndarray, labels: np.ndarray
    ) -> None:
        """Accumulate per-class counts of the metadata values."""
        self.labels_given[0] += len(labels)
        np.add.at(self.counts, (labels.astype(int)[:, None], metadata_keys), 1)

    def teach_text_view(
        self, view: TextView, features: np.ndarray, labels: np.ndarray
    ) -> None:
        """Accumulate a quadratic upper bound on the log loss that is tight at ``view`` (Jaakkola and Jordan 2000)."""
        self.labels_given[1] += len(labels)
        inputs = _with_intercept(features)
        abs_logits = np.maximum(np.abs(inputs @ view.weights), 1e-6)
        scaled_inputs = (
            inputs * np.sqrt(np.tanh(abs_logits / 2) / (2 * abs_logits))[:, None]
        )
        self.curvature += scaled_inputs.T @ scaled_inputs
        self.pull += inputs.T @ (labels - 0.5)


@dataclass(frozen=True)
class TextView:
    """Logistic regression on text features."""

    weights: np.ndarray
    slope: float
    intercept: float

    @staticmethod
    def fit(
        features: np.ndarray,
        labels: np.ndarray,
        pseudo_stats: PseudoLabelStats | None = None,
        pseudo_label_weight: float = 0,
    ) -> TextView:
        """Fit on all labels and calibrate on cross-validated logits.

        Each pseudo-label is weighted by ``pseudo_label_weight``. Their total weight is capped at
        ``pseudo_label_weight * len(labels)``, because the metadata view is only confident about whole
        groups of pages.
        """
        pseudo_stats = pseudo_stats or PseudoLabelStats()
        pseudo_label_weight *= min(
            1, len(labels) / max(1, pseudo_stats.labels_given[1])
        )
        quadratic_term = (
            np.diag(PENALTIES) + pseudo_label_weight * pseudo_stats.curvature
        )
        linear_term = pseudo_label_weight * pseudo_stats.pull
        inputs = _with_intercept(features)
        held_out_logits = np.zeros(len(labels))
        weights = fit_logistic(inputs, labels, quadratic_term, linear_term)
        for fold in range(NUM_FOLDS):
            held_out = np.arange(len(labels)) % NUM_FOLDS == fold
            held_out_logits[held_out] = inputs[held_out] @ fit_logistic(
                inputs[~held_out],
                labels[~held_out],
                quadratic_term,
                linear_term,
                weights,
            )
        return TextView(weights, *calibrate(held_out_logits, labels))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of good quality."""
        return self.slope * (_with_intercept(features) @ self.weights) + self.intercept


@dataclass(frozen=True)
class MetadataView:
    """Naive Bayes on hashed metadata values."""

    weights: np.ndarray
    slope: float
    intercept: float

    @staticmethod
    def fit(
        metadata_keys: np.ndarray,
        labels: np.ndarray,
        pseudo_stats: PseudoLabelStats | None = None,
        pseudo_label_weight: float = 0,
    ) -> MetadataView:
        """Fit on the counts of true labels and weighted pseudo-labels, and calibrate on leave-one-out logits."""
        labelled_stats = PseudoLabelStats()
        labelled_stats.teach_metadata_view(metadata_keys, labels)
        negatives, positives = (
            labelled_stats.counts
            + pseudo_label_weight * (pseudo_stats or labelled_stats).counts
        )
        positive_rate = (positives.sum() + 1) / (positives.sum() + negatives.sum() + 2)

        def log_likelihood_ratio(
            negative_count: np.ndarray, positive_count: np.ndarray
        ) -> np.ndarray:
            scaled_positive = positive_count / positive_rate
            scaled_negative = negative_count / (1 - positive_rate)
            return np.log(
                (scaled_positive + PRIOR_DOCUMENTS)
                / (scaled_negative + PRIOR_DOCUMENTS)
            )

        held_out_logits = log_likelihood_ratio(
            negatives[metadata_keys] - (1 - labels)[:, None],
            positives[metadata_keys] - labels[:, None],
        ).sum(axis=1)
        return MetadataView(
            log_likelihood_ratio(negatives, positives).astype(np.float32),
            *calibrate(held_out_logits, labels),
        )

    def log_odds(self, metadata_keys: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of good quality."""
        return (
            self.slope * self.weights[metadata_keys].sum(axis=1, dtype=float)
            + self.intercept
        )


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
