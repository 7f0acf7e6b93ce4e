"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair. Cyclic boosting
updates the tables round-robin with shallow trees and a small learning rate, so that no feature absorbs the effects of
the others.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from castgauge.llm.training import sigmoid

# L2 regularisation added to each leaf's Hessian sum, which shrinks leaves with few rows towards 0.
_RIDGE = 1.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two features, with one axis and one array of bin edges per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(cls, x: np.ndarray, features: tuple[int, ...], max_bins: int) -> "Term":
        """Create a zero-initialised term over quantile bins. Each edge is the midpoint of two observed values."""
        edges = []
        for feature in features:
            distinct = np.unique(x[:, feature])
            quantiles = np.quantile(
                x[:, feature], np.arange(max_bins) / max_bins, method="lower"
            )
            lower_indices = np.unique(np.searchsorted(distinct, quantiles))
            lower_indices = lower_indices[lower_indices < len(distinct) - 1]
            edges.append((distinct[lower_indices] + distinct[lower_indices + 1]) / 2)
        return cls(
            features,
            tuple(edges),
            np.zeros([len(axis_edges) + 1 for axis_edges in edges]),
        )

    def cells(self, x: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of the feature matrix."""
        bins = [
            np.searchsorted(edges, x[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are the intercept plus one entry from each term's lookup table."""

    intercept: float
    terms: tuple[Term, ...]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        logits = np.full(len(x), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(x))
        return sigmoid(logits)


def fit_additive_model(
    x: np.ndarray,
    labels: np.ndarray,
    n_rounds: int = 60,
    learning_rate: float = 0.05,
    n_pairs: int = 6,
    max_bins: int = 64,
    max_pair_bins: int = 16,
) -> AdditiveModel:
    """Boost the main effects, rank all feature pairs by their gain on the residuals, and boost the top `n_pairs`.

    Labels must be 0 or 1. With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    logits = np.full(len(labels), intercept)
    main_effects = [
        Term.empty(x, (feature,), max_bins) for feature in range(x.shape[1])
    ]
    _boost_terms(main_effects, x, labels, logits, n_rounds, learning_rate)

    coarse_terms = [
        Term.empty(x, term.features, max_pair_bins) for term in main_effects
    ]
    candidates = [
        Term(
            a.features + b.features,
            a.edges + b.edges,
            np.zeros(a.table.shape + b.table.shape),
        )
        for a, b in combinations(coarse_terms, 2)
    ]
    gains = [
        _fit_shallow_tree(_histogram(term, term.cells(x), labels, logits))[0]
        for term in candidates
    ]
    interactions = [
        candidates[i] for i in np.argsort(gains, kind="stable")[::-1][:n_pairs]
    ]
    _boost_terms(interactions, x, labels, logits, n_rounds, learning_rate)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _boost_terms(
    terms: list[Term],
    x: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    n_rounds: int,
    learning_rate: float,
) -> None:
    indices_by_term = [term.cells(x) for term in terms]
    for _ in range(n_rounds):
        for term, bin_indices in zip(terms, indices_by_term):
            update = (
                learning_rate
                * _fit_shallow_tree(_histogram(term, bin_indices, labels, logits))[1]
            )
            term.table[...] += update
            logits += update.take(bin_indices)


def _histogram(
    term: Term, bin_indices: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Sum the residuals and Hessians in each bin of the term's table, stacking the two along the last axis."""
    probs = 1 / (1 + np.exp(-logits))
    sums = [
        np.bincount(bin_indices, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _RIDGE)


def _leaf_value(histogram: np.ndarray) -> float:
    residual, hessian = histogram.reshape(-1, 2).sum(axis=0)
    return residual / (hessian + _RIDGE)


def _find_best_splits(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain and index of the best split on the last bin axis. An index past the last bin means no split."""
    left_sums = histogram.cumsum(axis=-2)
    gains = _gain(left_sums) + _gain(left_sums[..., -1:, :] - left_sums)
    return gains.max(axis=-1), gains.argmax(axis=-1) + 1


def _fit_shallow_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a depth-2 tree to a histogram and return its gain and per-bin Newton updates."""
    if histogram.ndim == 3:
        tree = _fit_pair_tree(histogram)
        transposed_tree = _fit_pair_tree(histogram.transpose(1, 0, 2))
        return (
            tree
            if tree[0] >= transposed_tree[0]
            else (transposed_tree[0], transposed_tree[1].T)
        )
    children = [
        child
        for child in np.split(histogram, [_find_best_splits(histogram)[1]])
        if len(child)
    ]
    leaves = [
        leaf
        for child in children
        for leaf in np.split(child, [_find_best_splits(child)[1]])
    ]
    updates = np.concatenate([np.full(len(leaf), _leaf_value(leaf)) for leaf in leaves])
    return sum(_gain(leaf.sum(axis=0)) for leaf in leaves), updates


def _fit_pair_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a tree that splits the root on the first feature and each child on the second, using exhaustive search."""
    left_sums = histogram.cumsum(axis=0)
    gains, child_splits = _find_best_splits(
        np.stack([left_sums, left_sums[-1] - left_sums])
    )
    best_index = int(gains.sum(axis=0).argmax())
    updates = np.zeros(histogram.shape[:2])
    for rows, split in zip(
        [slice(best_index + 1), slice(best_index + 1, None)],
        child_splits[:, best_index],
    ):
        for columns in (slice(split), slice(split, None)):
            updates[rows, columns] = _leaf_value(histogram[rows, columns])
    return gains[:, best_index].sum(), updates
