"""Gradient-boosted trees for binary classification, small enough to run inside the candidate generation task."""

from typing import NamedTuple

import numpy as np

# Features are non-negative integers below this value, so they serve directly as histogram bin indices.
N_LEVELS = 32


class TreeEnsemble(NamedTuple):
    """An ensemble of complete binary trees, stored one tree per array row.

    Attributes:
        features: Split feature of each internal node, in level order.
        limits: Split threshold of each internal node. Values at or below it go to the left child.
        leaves: Leaf values.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's log-odds as the sum of its leaf values. Traversal is vectorized across trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.limits[trees, nodes])
        return self.leaves[trees, nodes - n_internal].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> TreeEnsemble:
    """Train an ensemble with Newton boosting on the logistic loss."""
    distinct, weights = np.unique(
        np.column_stack([samples, labels]), axis=0, return_counts=True
    )
    samples = distinct[:, :-1]
    labels = distinct[:, -1]
    trees, log_odds = [], np.zeros(len(samples))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        trees.append(
            _fit_tree(
                samples,
                weights * (labels - probs),
                weights * probs * (1 - probs),
                depth,
                learning_rate,
            )
        )
        log_odds += trees[-1].log_odds(samples)
    return TreeEnsemble(*map(np.concatenate, zip(*trees)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _fit_tree(
    samples: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> TreeEnsemble:
    n_features = samples.shape[1]
    feature_bins = samples + N_LEVELS * np.arange(n_features)
    nodes = np.zeros(len(samples), np.intp)
    splits = []
    for level in range(depth):
        shape = (2**level, n_features, N_LEVELS)
        bins = (feature_bins + (nodes * n_features * N_LEVELS)[:, None]).ravel()
        cum_res, cum_hess = (
            np.bincount(bins, np.repeat(values, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gains = cum_res**2 / (cum_hess + 1) + (cum_res[..., -1:] - cum_res) ** 2 / (
            cum_hess[..., -1:] - cum_hess + 1
        )
        splits.append(gains.reshape(2**level, -1).argmax(axis=1))
        features, thresholds = np.divmod(splits[-1][nodes], N_LEVELS)
        nodes = 2 * nodes + (samples[np.arange(len(samples)), features] > thresholds)
    leaves = (
        learning_rate
        * np.bincount(nodes, residuals, 2**depth)
        / (np.bincount(nodes, hessians, 2**depth) + 1)
    )
    return TreeEnsemble(
        *np.divmod(np.concatenate(splits)[None], N_LEVELS), leaves[None]
    )
