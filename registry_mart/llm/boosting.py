"""Gradient-boosted binary classification and isotonic calibration for a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. The root is node 1. A sample moves from node ``n``
    to ``2n``, or to ``2n + 1`` if its feature value exceeds the split threshold in ``cuts``.
    """

    prior: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each sample."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(samples), n_trees), int)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                np.take_along_axis(samples, self.features[trees, nodes], 1)
                > self.cuts[trees, nodes]
            )
        return self.prior + self.leaves[trees, nodes - n_leaves].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.25,
    l2_penalty: float = 1.0,
    min_gain: float = 4.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. A node splits at its best quantile if gain >= ``min_gain``."""
    candidates = np.array([_compute_split_candidates(column) for column in samples.T])
    bins = np.column_stack(
        [
            np.searchsorted(thresholds, column)
            for thresholds, column in zip(candidates, samples.T)
        ]
    )
    bins += np.arange(len(candidates)) * NUM_BINS
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    shape = n_trees, 2**depth
    model = BoostedTrees(
        prior, np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape)
    )

    margins = np.full(len(labels), prior)
    for features, thresholds, leaves in zip(model.features, model.cuts, model.leaves):
        probs = 1 / (1 + np.exp(-margins))
        derivatives = labels - probs, probs * (1 - probs)
        nodes = np.ones(len(labels), int)
        for width in 2 ** np.arange(depth):
            hist_idx = ((nodes - width)[:, None] * candidates.size + bins).ravel()
            histograms = [
                np.bincount(
                    hist_idx, deriv.repeat(len(candidates)), width * candidates.size
                )
                for deriv in derivatives
            ]
            left = np.reshape(histograms, (2, width, *candidates.shape)).cumsum(axis=-1)
            total = left[..., -1:]
            scores = [
                neg_grad**2 / (hess + l2_penalty)
                for neg_grad, hess in (left, total - left, total)
            ]
            gains = (scores[0] + scores[1] - scores[2]).reshape(width, -1)
            best_split = gains.argmax(axis=1)
            features[width : 2 * width] = best_split // NUM_BINS
            thresholds[width : 2 * width] = np.where(
                gains.max(axis=1) >= min_gain, candidates.ravel()[best_split], np.inf
            )
            nodes = 2 * nodes + (
                samples[np.arange(len(samples)), features[nodes]] > thresholds[nodes]
            )
        neg_grad, hess = (
            np.bincount(nodes - len(leaves), deriv, len(leaves))
            for deriv in derivatives
        )
        leaves[:] = learning_rate * neg_grad / (hess + l2_penalty)
        margins += leaves[nodes - len(leaves)]
    return model


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit a least-squares isotonic regression by pooling adjacent violators. Empty input gives a constant 0."""
    if not len(margins):
        return Calibration(np.zeros(1), np.zeros(1))
    values, groups, counts = np.unique(margins, return_inverse=True, return_counts=True)
    pools = []
    for high, positives, count in zip(values, np.bincount(groups, labels), counts):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((low, high, positives, count))
    table = np.array(pools)
    return Calibration(table[:, :2].ravel(), (table[:, 2] / table[:, 3]).repeat(2))


def _compute_split_candidates(column: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, evenly spaced by rank and padded with infinity."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, NUM_BINS - len(midpoints)), constant_values=np.inf)
