"""Linear classifier for non-negative positive-unlabelled learning (Kiryo et al., NIPS 2017)."""

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_non_negative(
    positive: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    num_steps: int = 300,
    learning_rate: float = 0.1,
    weight_decay: float = 1e-6,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with Adam, minimising the non-negative PU risk under sigmoid loss.

    Unlabelled rows are positive with probability `prior`, so the negative-class risk is estimated
    as the risk on unlabelled rows minus `prior` times the risk on positives. An estimate below zero
    indicates overfitting to the positives, so that step performs gradient ascent on it instead.
    Features are evidence for the positive class, so their weights are constrained to be
    non-negative. All weights include a shared term, so features seen in few positives still count.
    """
    # Parameter layout: per-feature weights, shared weight, bias.
    parameters = np.zeros(positive.shape[1] + 2)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)

    def get_weights() -> np.ndarray:
        return parameters[:-2] + parameters[-2]

    def compute_score_and_grad(features: SparseRows) -> tuple[float, np.ndarray]:
        scores = sigmoid(features.times(get_weights()) + parameters[-1])
        logit_grad = scores * (1 - scores) / len(scores)
        weight_grad = features.transposed().times(logit_grad)
        return scores.mean(), np.append(
            weight_grad, [weight_grad.sum(), logit_grad.sum()]
        )

    for step in range(1, num_steps + 1):
        positive_score, positive_grad = compute_score_and_grad(positive)
        unlabelled_score, unlabelled_grad = compute_score_and_grad(unlabelled)
        negative_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_score >= prior * positive_score:
            gradient = negative_grad - prior * positive_grad
        else:
            gradient = -negative_grad
        gradient[:-1] += weight_decay * parameters[:-1]

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= learning_rate * update
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return get_weights(), float(parameters[-1])
