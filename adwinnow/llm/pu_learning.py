"""Positive-unlabelled (PU) learning for linear models.

Positive examples are held in an in-memory matrix; the unlabelled dataset can be any size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MIN_SPREAD = 0.05
_ERROR_PROBABILITY = 0.1
# In units of misclassified examples, so memorising one text costs more than it saves, even on
# small datasets.
_L2_PENALTY = 4.0
_STEPS_PER_PASS = 15
_MARGIN_THRESHOLDS = np.linspace(-32, 32, 2**14 + 1)

# With these fixed-point scales, sums over a block of half-precision features are exact integers.
BLOCK_ROWS = 2**10
_SCORE_SCALE = 2**16
_FEATURE_SCALE = 2**24


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return (
            np.einsum("ij,j->i", features, self.weights).astype(np.float64) + self.bias
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(features))


@dataclass(frozen=True)
class UnlabelledDataset:
    """A dataset of ``count`` unlabelled examples, of which only ``sample`` is held in memory.

    ``total`` applies a function to all examples in blocks of at most ``BLOCK_ROWS`` rows and sums
    the resulting integer vectors. Its second argument is the vector length.
    """

    sample: np.ndarray
    count: int
    total: Callable[[Callable[[np.ndarray], np.ndarray], int], np.ndarray]

    def shares_reaching(self, model: LinearModel, thresholds: np.ndarray) -> np.ndarray:
        """Return the fraction of margins at or above each threshold. Thresholds must be ascending."""
        num_bins = len(thresholds) + 1

        def compute_histogram(features: np.ndarray) -> np.ndarray:
            bin_indices = np.searchsorted(thresholds, model.margins(features), "right")
            return np.bincount(bin_indices, minlength=num_bins)

        return (
            self.count - np.cumsum(self.total(compute_histogram, num_bins))[:-1]
        ) / self.count


def fit_ranker(positives: np.ndarray, unlabelled: UnlabelledDataset) -> LinearModel:
    """Fit a positive-versus-unlabelled logistic regression to rank texts without a class prior."""
    risk = _RiskFunction(
        lambda scores: scores, lambda positive_scores, _: (positive_scores - 1, 1)
    )
    initial_model = LinearModel(np.zeros(positives.shape[1], np.float32), 0.0)
    return _run_gradient_descent(
        initial_model, positives, unlabelled, risk, decay=0.1, steps=60, step_size=0.05
    )


def estimate_prior(
    positive_fractions: np.ndarray,
    unlabelled_fractions: np.ndarray,
    num_positives: int,
    num_unlabelled: int,
) -> float:
    """Estimate the positive class prior from the fraction of each set above each threshold.

    Above a threshold that no negative reaches, the ratio of the two fractions equals the prior. The
    ratio with the lowest upper confidence bound is selected. This is best-bin estimation, from Garg
    et al., "Mixture Proportion Estimation and PU Learning: A Modern Approach" (2021).
    """
    error_bound = np.sqrt(np.log(4 / _ERROR_PROBABILITY) / 2) * (
        num_positives**-0.5 + num_unlabelled**-0.5
    )
    best_bin = np.argmin((unlabelled_fractions + error_bound) / positive_fractions)
    return float(
        min(unlabelled_fractions[best_bin] / positive_fractions[best_bin], 1.0)
    )


def fit_non_negative_pu(
    positives: np.ndarray,
    unlabelled: UnlabelledDataset,
    prior: float,
    ranker: LinearModel,
) -> LinearModel:
    """Minimise the non-negative PU risk of Kiryo et al. (2017) under the sigmoid loss.

    The risk is ``prior * loss(positives as positive) + max(0, negative risk)``, where the negative
    risk, ``loss(unlabelled as negative) - prior * loss(positives as negative)``, is unbiased. It
    falls below zero only through overfitting, in which case a gradient ascent step corrects it. The
    loss is non-convex, so the model is initialised from the ranker, thresholded to match the prior.
    """

    def sigmoid_derivative(scores: np.ndarray) -> np.ndarray:
        return scores * (1 - scores)

    def compute_gradient_terms(
        positive_scores: np.ndarray, unlabelled_mean: float
    ) -> tuple[np.ndarray, int]:
        if unlabelled_mean < prior * positive_scores.mean():
            return prior * sigmoid_derivative(positive_scores), -1
        return -2 * prior * sigmoid_derivative(positive_scores), 1

    threshold = _MARGIN_THRESHOLDS[
        np.count_nonzero(
            unlabelled.shares_reaching(ranker, _MARGIN_THRESHOLDS[1:]) >= prior
        )
    ]
    initial_model = LinearModel(ranker.weights, ranker.bias - threshold)
    risk = _RiskFunction(sigmoid_derivative, compute_gradient_terms)
    decay = _L2_PENALTY / unlabelled.count
    return _run_gradient_descent(
        initial_model,
        positives,
        unlabelled,
        risk,
        decay=decay,
        steps=300,
        step_size=0.1,
    )


@dataclass(frozen=True)
class _RiskFunction:
    """A training objective defined by its loss derivatives.

    ``slope`` maps unlabelled scores to loss derivatives with respect to the margin. ``weigh`` takes
    the positive examples' scores and the mean unlabelled score, and returns the derivatives for the
    positive examples and the sign to apply to the unlabelled loss.
    """

    slope: Callable[[np.ndarray], np.ndarray]
    weigh: Callable[[np.ndarray, float], tuple[np.ndarray, int]]

    def on_sample(self, model: LinearModel, sample: np.ndarray) -> np.ndarray:
        """Return the unlabelled loss gradient on the sample, with the mean score appended."""
        scores = model.scores(sample)
        return np.append(_gradient(sample, self.slope(scores)), scores.mean())

    def on_all(self, model: LinearModel, unlabelled: UnlabelledDataset) -> np.ndarray:
        """Return the unlabelled loss gradient on the full dataset, with the mean score appended.

        Exact integer sums make the result independent of row order.
        """

        def compute_block_sums(features: np.ndarray) -> np.ndarray:
            scores = model.scores(features)
            derivatives, scores = np.rint(
                np.stack([self.slope(scores), scores]) * _SCORE_SCALE
            )
            sums = np.append(
                derivatives @ features.astype(np.float64),
                [derivatives.sum(), scores.sum()],
            )
            return (sums * _FEATURE_SCALE).astype(np.int64)

        total = unlabelled.total(compute_block_sums, len(model.weights) + 2)
        return total / _SCORE_SCALE / _FEATURE_SCALE / unlabelled.count


def _run_gradient_descent(
    initial_model: LinearModel,
    positives: np.ndarray,
    unlabelled: UnlabelledDataset,
    risk: _RiskFunction,
    *,
    decay: float,
    steps: int,
    step_size: float,
) -> LinearModel:
    """Run gradient descent with momentum, weight decay and a linearly decreasing step size.

    A periodic full pass computes the unlabelled risk and its gradient. Between passes, the sample
    only estimates how both change, as in Johnson and Zhang, "Accelerating Stochastic Gradient
    Descent using Predictive Variance Reduction" (2013). Weights are scaled by the positives'
    standard deviation, so features absent from the positives are only weakly regularised.
    """
    mean = positives.mean(axis=0)
    scale = positives.std(axis=0) + _MIN_SPREAD
    model = initial_model
    momentum = 0.0
    correction = 0.0
    params = np.append(
        initial_model.weights * scale, initial_model.bias + initial_model.weights @ mean
    )
    for step in range(steps):
        sample_estimate = risk.on_sample(model, unlabelled.sample)
        if step % _STEPS_PER_PASS == 0 and unlabelled.count > len(unlabelled.sample):
            correction = risk.on_all(model, unlabelled) - sample_estimate
        corrected_estimate = sample_estimate + correction
        derivatives, sign = risk.weigh(model.scores(positives), corrected_estimate[-1])
        gradient = _gradient(positives, derivatives) + sign * corrected_estimate[:-1]
        gradient[:-1] = (gradient[:-1] - gradient[-1] * mean) / scale + decay * params[
            :-1
        ]
        momentum = 0.8 * momentum + gradient
        params -= (
            step_size
            * (1 - step / steps)
            * momentum
            / (np.linalg.norm(momentum) + 1e-12)
        )
        weights = (params[:-1] / scale).astype(np.float32)
        model = LinearModel(weights, float(params[-1] - weights @ mean))
    return model


def _gradient(features: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
    """Return the mean gradient with respect to the weights and the bias."""
    return np.append(
        derivatives.astype(np.float32) @ features / len(derivatives), derivatives.mean()
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))
