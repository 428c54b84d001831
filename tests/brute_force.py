"""Simple, unoptimized NumPy reference implementations of model fitting and evaluation."""

import numpy as np


def build_design_matrix(x_train, x=None):
    """Standardize ``x`` with training statistics and add an intercept. Constant features become 0."""
    x = x_train if x is None else x
    scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), np.inf)
    return np.column_stack([np.ones(len(x)), (x - x_train.mean(axis=0)) / scale])


def risk(x, weights):
    return 1 / (1 + np.exp(-x @ weights))


def fit(x, y):
    """Minimize L2-regularized log loss, using a fixed Hessian bound that guarantees descent."""
    penalty = _build_penalty_matrix(x)
    inv_hessian_bound = np.linalg.inv(x.T @ x / 4 + penalty)
    weights = np.zeros(x.shape[1])
    while True:
        gradient = x.T @ (risk(x, weights) - y) + penalty @ weights
        if np.abs(gradient).max() < 1e-11:
            return weights
        weights -= inv_hessian_bound @ gradient


def strengths(x, weights):
    p = risk(x, weights)
    hessian = x.T @ (x * (p * (1 - p))[:, None]) + _build_penalty_matrix(x)
    return np.abs(weights) / np.sqrt(np.diag(np.linalg.inv(hessian)))


def log_loss(p, y):
    return float(-np.log(np.where(y, p, 1 - p)).mean())


def auc(scores, y):
    score_diffs = np.subtract.outer(scores[y == 1], scores[y == 0])
    return (
        float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())
        if score_diffs.size
        else None
    )


def _build_penalty_matrix(x):
    return np.diag([0.0] + [1.0] * (x.shape[1] - 1))
