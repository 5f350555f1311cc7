"""Array routines that run inside tasks, each on a piece of data whose size its caller has bounded.

The module is sent along with the tasks, so executors do not need this package installed.
"""

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def component_roots(src: np.ndarray, dst: np.ndarray, nodes: int) -> np.ndarray:
    """For nodes numbered from 0, the smallest node that each is connected to."""
    root = np.arange(nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        apart = root[src] != root[dst]
        src, dst = root[src[apart]], root[dst[apart]]
    return root


def pairwise_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The squared distance of every point (row) from every centre (column)."""
    return np.column_stack(
        [
            np.einsum("ij,ij->i", gap, gap)
            for gap in (points - centre for centre in centres)
        ]
    )


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, iterations: int = 500
) -> np.ndarray:
    """Up to ``k`` centres by Lloyd's algorithm from a greedy k-means++ start with a fixed seed."""
    random = np.random.default_rng(0)
    centres = points[[weights.argmax()]]
    gaps = pairwise_squared_distances(points, centres)[:, 0]
    while len(centres) < k and gaps.any():
        offers = points[
            random.choice(len(points), size=2 * k, p=weights * gaps / (weights @ gaps))
        ]
        remaining = np.minimum(
            pairwise_squared_distances(points, offers), gaps[:, None]
        )
        best = (weights @ remaining).argmin()
        centres = np.vstack([centres, offers[best]])
        gaps = remaining[:, best]

    for _ in range(iterations):
        members = (
            np.eye(len(centres))[
                pairwise_squared_distances(points, centres).argmin(axis=1)
            ].T
            * weights
        )
        members = members[members.any(axis=1)]
        means = members @ points / members.sum(axis=1, keepdims=True)
        if np.array_equal(means, centres):
            break
        centres = means
    return centres


def sparse_dot_products(
    left: tuple, right: tuple, columns_at_once: int = 2048
) -> np.ndarray:
    """All dot products between two sets of sparse vectors, each given as (index arrays, value arrays)."""
    shared = np.intersect1d(np.concatenate(left[0]), np.concatenate(right[0]))

    def dense(vectors: tuple, columns: np.ndarray) -> np.ndarray:
        rows = np.repeat(
            np.arange(len(vectors[0])), [len(vector) for vector in vectors[0]]
        )
        indices, values = map(np.concatenate, vectors)
        inside = np.isin(indices, columns)
        matrix = np.zeros((len(vectors[0]), len(columns)))
        matrix[rows[inside], np.searchsorted(columns, indices[inside])] = values[inside]
        return matrix

    products = np.zeros((len(left[0]), len(right[0])))
    for start in range(0, len(shared), columns_at_once):
        columns = shared[start : start + columns_at_once]
        products += dense(left, columns) @ dense(right, columns).T
    return products
