"""Non-negative positive-unlabelled (PU) learning of a linear classifier, in NumPy.

Given the positive class `prior`, the risk on negatives is the risk on unlabelled examples minus
`prior` times the same risk on positives. A flexible model drives this estimate below zero by
overfitting the positives, so it is clamped at zero (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from dataclasses import dataclass

import numpy as np

TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
# L1 regularisation strength, divided in training by the square root of the number of positives.
_L1_PENALTY = 1e-4
# Adam's decay rates for the first and second moments of the gradient.
_ADAM_BETAS = (0.9, 0.999)
# Keep the bias below zero so an example with no features is negative regardless of the prior.
_MAX_BIAS = -0.2
# Failure probability (delta) of the confidence bound used to estimate the prior.
_DOUBT = 0.1


@dataclass(frozen=True)
class SparseExamples:
    """A sparse feature matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, parameters: np.ndarray) -> np.ndarray:
        """Return each row's sigmoid score, between 0 and 1. The last parameter is the bias."""
        weighted_sums = np.bincount(
            self.rows, self.values * parameters[self.columns], self.count
        )
        return 1 / (1 + np.exp(-np.clip(weighted_sums + parameters[-1], -500, 500)))

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss for all-negative labels) and its gradient."""
        scores = self.scores(parameters)
        logit_grads = scores * (1 - scores) / self.count
        weight_grads = np.bincount(
            self.columns, self.values * logit_grads[self.rows], len(parameters) - 1
        )
        return scores.mean(), np.append(weight_grads, logit_grads.sum())


def estimate_prior(
    observed_counts: np.ndarray, expected_counts: np.ndarray, num_positives: int
) -> float | None:
    """Estimate the positive class prior of the unlabelled data, or None if no feature is informative.

    `observed_counts` gives how many of the `num_positives` examples have each feature, and
    `expected_counts` how many would under the unlabelled distribution. For a feature exclusive to
    positives, expected / observed equals the prior. The feature with the lowest upper confidence
    bound is used (Garg, Wu, Smola, Balakrishnan and Lipton, 2021).
    """
    upper_bounds = (
        expected_counts + np.sqrt(num_positives * np.log(4 / _DOUBT) / 2)
    ) / observed_counts
    if not (upper_bounds < 1).any():
        return None
    return float((expected_counts / observed_counts)[upper_bounds.argmin()])


def init_parameters(num_features: int, prior: float) -> np.ndarray:
    """Return initial parameters that score every example as `prior`, capped below 0.5."""
    return np.append(
        np.zeros(num_features), min(np.log(prior / (1 - prior)), _MAX_BIAS)
    )


def risk_gradient(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    parameters: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the corrected PU risk.

    If the estimated risk on negatives is below zero, return its negated gradient to raise it again.
    """
    positive_mean, positive_grad = positives.mean_score(parameters)
    unlabelled_mean, unlabelled_grad = unlabelled.mean_score(parameters)
    negative_risk_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_mean < prior * positive_mean:
        return -negative_risk_grad
    return negative_risk_grad - prior * positive_grad


def train(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    feature_scales: np.ndarray,
) -> np.ndarray:
    """Fit non-negative weights and a negative bias by minimising the non-negative risk with Adam.

    `feature_scales` is the confidence in each feature: a larger scale gives its weight a higher
    learning rate and a lower L1 penalty.
    """
    parameters = init_parameters(len(feature_scales), prior)
    lr_scales = np.append(feature_scales, 1.0)
    penalty = np.append(_L1_PENALTY / np.sqrt(positives.count) / feature_scales, 0.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, TRAINING_STEPS + 1):
        gradient = risk_gradient(positives, unlabelled, prior, parameters) + penalty
        first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
        second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
        bias_correction = np.sqrt(1 - _ADAM_BETAS[1] ** step) / (
            1 - _ADAM_BETAS[0] ** step
        )
        parameters -= (
            _LEARNING_RATE
            * bias_correction
            * lr_scales
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
        parameters[-1] = min(parameters[-1], _MAX_BIAS)
    return parameters
