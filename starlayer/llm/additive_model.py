"""A generalised additive model with pairwise interactions, where each term is stored as a lookup table.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013).
Shallow trees are boosted on one feature at a time, round-robin, and summed into that feature's table. The feature
pairs that best explain the residuals are then fitted the same way, using two-dimensional tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

# Added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
L2_REGULARISATION = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: bins per feature, leaves per tree, boosting rounds, learning rate and interaction pairs."""

    bins: int = 48
    leaves: int = 3
    cycles: int = 40
    learning_rate: float = 0.1
    pairs: int = 6


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. The log-odds of a row are ``intercept`` plus one cell from each lookup table.

    ``edges[f]`` holds the upper bounds of all but the last bin of feature ``f``. ``tables`` maps a tuple of one or
    two feature indices to a lookup table with one axis per feature.
    """

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to 0/1 labels using logistic loss. With no training rows, the model always predicts 0.5."""
    if not len(labels):
        return AdditiveModel([np.empty(0)] * features.shape[1], 0.0, {})
    quantiles = np.linspace(0, 1, config.bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) for column in features.T]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

    state = _TrainingState(
        _bin_features(features, edges),
        [len(bounds) + 1 for bounds in edges],
        labels,
        intercept,
        config,
    )
    tables = state.boost([(feature,) for feature in range(len(edges))])
    tables |= state.boost(state.strongest_pairs())
    return AdditiveModel(edges, intercept, tables)


class _TrainingState:
    """The binned training data and its current log-odds predictions."""

    def __init__(
        self,
        bins: list[np.ndarray],
        sizes: list[int],
        labels: np.ndarray,
        start: float,
        config: BoostingConfig,
    ):
        self.bins = bins
        self.sizes = sizes
        self.labels = labels
        self.how = config
        self.log_odds = np.full(len(labels), start)

    def boost(
        self, terms: Sequence[tuple[int, ...]]
    ) -> dict[tuple[int, ...], np.ndarray]:
        """Cycle through the terms, updating each table with a tree fitted to the residuals, scaled by the learning rate."""
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        cell_indices = {term: self._cells(term) for term in terms}
        for _ in range(self.how.cycles):
            for term, table in tables.items():
                histogram = _build_gradient_histogram(
                    cell_indices[term], table.shape, self._derivatives()
                )
                tree = (
                    _fit_main_effect_tree(histogram, self.how.leaves)
                    if len(term) == 1
                    else _fit_interaction_tree(histogram)[1]
                )
                table += self.how.learning_rate * tree
                self.log_odds += (
                    self.how.learning_rate * tree.ravel()[cell_indices[term]]
                )
        return tables

    def strongest_pairs(self) -> list[tuple[int, ...]]:
        """Return the feature pairs whose best four-quadrant split reduces the loss the most."""
        derivatives = self._derivatives()
        gains = {
            pair: _fit_interaction_tree(
                _build_gradient_histogram(
                    self._cells(pair), self._shape(pair), derivatives
                )
            )[0]
            for pair in combinations(range(len(self.bins)), 2)
        }
        return sorted(gains, key=gains.get, reverse=True)[: self.how.pairs]

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        probabilities = _sigmoid(self.log_odds)
        return self.labels - probabilities, probabilities * (1 - probabilities)

    def _shape(self, term: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(self.sizes[feature] for feature in term)

    def _cells(self, term: tuple[int, ...]) -> np.ndarray:
        return np.ravel_multi_index(
            [self.bins[feature] for feature in term], self._shape(term)
        )


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bounds, column)
        for bounds, column in zip(edges, features.T, strict=True)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _build_gradient_histogram(
    cell_indices: np.ndarray, shape: tuple[int, ...], derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the residuals and Hessians per cell, stacking the two results along the first axis."""
    return np.stack(
        [
            np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
            for values in derivatives
        ]
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + L2_REGULARISATION)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_main_effect_tree(histogram: np.ndarray, max_leaves: int) -> np.ndarray:
    """Grow a single-feature tree by greedily taking the highest-gain split, and return its value for each bin."""
    prefix_sums = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
    splits = [0, histogram.shape[1]]
    for _ in range(max_leaves - 1):
        gains = np.zeros(histogram.shape[1])
        for start, end in pairwise(splits):
            left = prefix_sums[:, start:end] - prefix_sums[:, [start]]
            total = prefix_sums[:, [end]] - prefix_sums[:, [start]]
            gains[start:end] = (
                _leaf_gain(left) + _leaf_gain(total - left) - _leaf_gain(total)
            )
        splits = sorted({*splits, int(gains.argmax())})
    return np.repeat(_leaf_value(np.diff(prefix_sums[:, splits])), np.diff(splits))


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain of the best four-quadrant split and the resulting leaf value for each cell."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=-1,
    )
    gains = _leaf_gain(quadrants).sum(axis=-1)
    split_row, split_column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return (
        float(gains.max()),
        _leaf_value(quadrants[:, split_row, split_column])[
            2 * (rows > split_row) + (columns > split_column)
        ],
    )
