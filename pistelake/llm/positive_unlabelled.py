"""Non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) of a linear classifier."""

from typing import NamedTuple

import numpy as np

# Adam learning rate and moment decay rates (Kingma and Ba, 2015).
_STEP = 0.1
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
# L1 and L2 regularisation strengths, relative to the summed loss of the unlabelled rows.
_LASSO, _RIDGE = 0.15, 0.02


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def risk_gradient(
    logits: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative risk with respect to the logits, using logistic loss.

    Unlabelled rows are positive with probability ``prior``. Their negative-class loss minus ``prior`` times that of the
    positives therefore estimates the loss on the true negatives. An estimate below zero indicates overfitting, in which
    case the negated gradient of that estimate is returned so that the update increases it.
    """
    positive_weights = prior * positive / positive.sum()
    unlabelled_weights = unlabelled / unlabelled.sum()
    negative_weights = unlabelled_weights - positive_weights
    probs = sigmoid(logits)
    if negative_weights @ np.logaddexp(0, logits) < 0:
        return -negative_weights * probs
    return negative_weights * probs - positive_weights * (1 - probs)


def fit_classifier(
    features: SparseRows,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    epochs: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights and bias. A row may be ``positive``, ``unlabelled`` or both.

    Weights are constrained to be non-negative, so a feature can only add evidence for the positive class.
    """
    params = np.append(np.zeros(features.shape[1]), np.log(prior / (1 - prior)))
    weights = params[:-1]
    moment1, moment2 = np.zeros((2, len(params)))
    for epoch in range(1, epochs + 1):
        logit_grad = risk_gradient(
            features.times(weights) + params[-1], positive, unlabelled, prior
        )
        penalty_grad = (_LASSO + _RIDGE * weights) / unlabelled.sum()
        gradient = np.append(
            features.transposed().times(logit_grad) + penalty_grad, logit_grad.sum()
        )
        moment1 += (1 - _MEAN_DECAY) * (gradient - moment1)
        moment2 += (1 - _SQUARE_DECAY) * (gradient**2 - moment2)
        params -= (
            _STEP
            * moment1
            / (1 - _MEAN_DECAY**epoch)
            / (np.sqrt(moment2 / (1 - _SQUARE_DECAY**epoch)) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(params[-1])
