"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one feature or a feature pair.
The tables are learned by cyclic gradient boosting of shallow trees.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature and bin boundaries given by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(
        cls, features: tuple[int, ...], edges_by_feature: list[np.ndarray]
    ) -> Term:
        """Create a term with an all-zero lookup table."""
        edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(features, edges, np.zeros([len(axis) + 1 for axis in edges]))

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(axis, samples[:, f])
            for f, axis in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Its size depends on the number of bins, not on the training set size."""

    intercept: float
    terms: tuple[Term, ...]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return logistic(log_odds)


@dataclass(frozen=True)
class CyclicBoosting:
    """Fits the main effects, then the pairwise interactions that best explain the residuals."""

    rounds: int = 60
    learning_rate: float = 0.1
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16
    ridge: float = 1.0

    def fit(self, samples: np.ndarray, targets: np.ndarray) -> AdditiveModel:
        """Fit a model to targets in ``[0, 1]``. With no samples, the model always predicts 0.5."""
        intercept = float(np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5)))
        log_odds = np.full(len(samples), intercept)
        main_edges, pair_edges = (
            [_quantile_bin_edges(x, n) for x in samples.T]
            for n in (self.bins, self.pair_bins)
        )

        main_terms = [
            Term.empty((f,), main_edges)
            for f, edges in enumerate(main_edges)
            if len(edges)
        ]
        self._boost(main_terms, samples, targets, log_odds)

        splittable_features = [
            feature for feature, edges in enumerate(pair_edges) if len(edges)
        ]
        residuals = _derivatives(targets, log_odds)
        pair_terms = sorted(
            (
                Term.empty(pair, pair_edges)
                for pair in combinations(splittable_features, 2)
            ),
            key=lambda term: -self._quadrants(
                _histogram(term, term.cells(samples), residuals)
            )[1],
        )[: self.pairs]
        self._boost(pair_terms, samples, targets, log_odds)
        return AdditiveModel(intercept, (*main_terms, *pair_terms))

    def _boost(
        self,
        terms: list[Term],
        samples: np.ndarray,
        targets: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Fit one shallow tree per term per round, updating tables and ``log_odds`` in place."""
        term_cells = [(term, term.cells(samples)) for term in terms]
        for _ in range(self.rounds):
            for term, cells in term_cells:
                hist = _histogram(term, cells, _derivatives(targets, log_odds))
                is_pair = len(term.features) == 2
                leaves = (
                    self._quadrants(hist)[0] if is_pair else self._ranges(hist, depth=2)
                )
                gradient, hessian = (
                    np.bincount(leaves.ravel(), sums.ravel()) for sums in hist
                )
                step = self.learning_rate * (gradient / (hessian + self.ridge))[leaves]
                np.add(term.table, step, out=term.table)
                log_odds += step.ravel()[cells]

    def _ranges(self, hist: np.ndarray, depth: int) -> np.ndarray:
        """Greedily grow a tree on one feature and return each bin's leaf index."""
        if depth == 0 or hist.shape[1] < 2:
            return np.zeros(hist.shape[1], np.int64)
        cumsum = hist.cumsum(axis=1)
        split = 1 + np.argmax(
            self._gain(cumsum[:, :-1]) + self._gain(cumsum[:, -1:] - cumsum[:, :-1])
        )
        left, right = (
            self._ranges(child, depth - 1) for child in np.hsplit(hist, [split])
        )
        return np.concatenate([left, right + left[-1] + 1])

    def _quadrants(self, hist: np.ndarray) -> tuple[np.ndarray, float]:
        """Return each cell's leaf index and the gain of the best tree with one split per feature."""
        cumsum = hist.cumsum(axis=1).cumsum(axis=2)
        both = cumsum[:, :-1, :-1]
        first = cumsum[:, :-1, -1:]
        second = cumsum[:, -1:, :-1]
        neither = cumsum[:, -1:, -1:] - first - second + both
        gains = sum(map(self._gain, (both, first - both, second - both, neither)))
        row_split, column_split = np.unravel_index(gains.argmax(), gains.shape)
        row, column = np.indices(hist.shape[1:])
        return 2 * (row > row_split) + (column > column_split), gains.max()

    def _gain(self, sums: np.ndarray) -> np.ndarray:
        gradient, hessian = sums
        return gradient**2 / (hessian + self.ridge)


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile bin edges, placed midway between adjacent values to generalise better."""
    distinct, counts = np.unique(values, return_counts=True)
    is_bin_end = (
        np.diff(np.cumsum(counts) * num_bins // max(len(values), 1), prepend=0) > 0
    )
    bin_ends = np.flatnonzero(is_bin_end[:-1] | (counts[1:] * num_bins >= len(values)))
    return (distinct[bin_ends] + distinct[bin_ends + 1]) / 2


def _derivatives(
    targets: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each sample's log-likelihood."""
    probabilities = logistic(log_odds)
    return targets - probabilities, probabilities * (1 - probabilities)


def _histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, ...]
) -> np.ndarray:
    sums = [
        np.bincount(cells, derivative, term.table.size) for derivative in derivatives
    ]
    return np.reshape(sums, (len(sums), *term.table.shape))
