"""Batched Newton's method for small, convex, L2-regularized problems."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping

import numpy as np

MAX_PASSES = 100

# A loss, its gradient and its Hessian.
Derivatives = tuple[float, np.ndarray, np.ndarray]


def minimize(
    initial_weights: Mapping[Hashable, np.ndarray],
    derivatives_fn: Callable[
        [dict[Hashable, np.ndarray]], Mapping[Hashable, Derivatives]
    ],
    ridge: np.ndarray,
    tolerance: float = 1e-5,
) -> dict[Hashable, tuple[np.ndarray, np.ndarray]]:
    """Minimize each loss plus ``ridge @ weights**2 / 2`` and return the weights and covariance.

    ``derivatives_fn`` is called once per iteration with the problems that have not converged. A
    step that increases the objective is halved. A problem converges at the first step below
    ``tolerance``, leaving an error of about that step squared.
    """
    active, converged = dict(initial_weights), {}
    best = {key: (math.inf, weights) for key, weights in initial_weights.items()}
    for _ in range(MAX_PASSES):
        if not active:
            return converged
        for key, (loss, gradient, hessian) in derivatives_fn(dict(active)).items():
            weights = active.pop(key)
            objective = loss + ridge @ weights**2 / 2
            best_objective, best_weights = best[key]
            if not (
                objective <= best_objective or math.isclose(objective, best_objective)
            ):
                active[key] = (best_weights + weights) / 2
                continue
            best[key] = (objective, weights)
            covariance = np.linalg.inv(hessian + np.diag(ridge))
            step = covariance @ (gradient + ridge * weights)
            if np.abs(step).max() < tolerance:
                converged[key] = (weights - step, covariance)
            else:
                active[key] = weights - step
    raise ArithmeticError(f"Newton's method did not converge in {MAX_PASSES} passes")
