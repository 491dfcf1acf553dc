"""Cumulative-link (proportional odds) ordinal regression for toxicity grading."""

from dataclasses import dataclass

import numpy as np

STEPS = 400
LEARNING_RATE = 0.5
# L1 and L2 regularization strengths for the weights, relative to the total log-likelihood.
L1_PENALTY = 0.005
L2_PENALTY = 0.00005


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix of shape (`height`, `width`) in coordinate (COO) format."""

    height: int
    width: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.width)


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model: ascending `grades`, ascending `thresholds` between them, and shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for each latent score."""
        cumulative_probs = _sigmoid(self.thresholds - scores[:, None])
        return np.diff(cumulative_probs, axis=1, prepend=0.0, append=1.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _steps_to_thresholds(threshold_steps: np.ndarray) -> np.ndarray:
    """Convert the first threshold and log increments to monotonically increasing thresholds."""
    return np.cumsum(np.concatenate([threshold_steps[:1], np.exp(threshold_steps[1:])]))


def loss_gradient(
    parameters: np.ndarray, features: SparseMatrix, grade_indices: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood gradient for the weights, then the threshold steps."""
    weights, threshold_steps = np.split(parameters, [features.width])
    bounds = np.concatenate(
        [[-np.inf], _steps_to_thresholds(threshold_steps), [np.inf]]
    )
    scores = features.times(weights)
    lower = bounds[grade_indices]
    upper = bounds[grade_indices + 1]
    prob_above = _sigmoid(scores - upper)
    prob_below = _sigmoid(lower - scores)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    grad_bounds = np.bincount(grade_indices, prob_below + gap_term, len(bounds))
    grad_bounds -= np.bincount(grade_indices + 1, prob_above + gap_term, len(bounds))
    # Each step shifts its own threshold and all later ones, hence the reverse cumulative sum.
    grad_steps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.exp(threshold_steps[1:])]
    )
    return np.concatenate(
        [features.transposed_times(prob_above - prob_below), grad_steps]
    )


def fit_ordinal(features: SparseMatrix, labels: np.ndarray) -> OrdinalModel:
    """Maximize the penalized likelihood with Adam, constraining the weights to be non-negative.

    If all labels have the same grade, the model predicts it with probability 1. With no training
    examples, it predicts grade 0.
    """
    grades, grade_indices, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return OrdinalModel(np.resize(grades, 1), np.empty(0), np.zeros(features.width))
    cumulative_probs = np.cumsum(counts)[:-1] / len(grade_indices)
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = np.concatenate(
        [np.zeros(features.width), prior_logits[:1], np.log(np.diff(prior_logits))]
    )
    weights, threshold_steps = np.split(parameters, [features.width])
    learning_rates = np.full_like(parameters, LEARNING_RATE)
    learning_rates[features.width + 1 :] /= 10
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        gradient = loss_gradient(parameters, features, grade_indices)
        gradient[: features.width] += L1_PENALTY + 2 * L2_PENALTY * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= learning_rates * (1 - step / STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return OrdinalModel(grades, _steps_to_thresholds(threshold_steps), weights)
