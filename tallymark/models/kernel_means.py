"""Weighted kernel k-means for a few dozen points, given only their Gram matrix."""

import numpy as np

_RESTARTS = 20
_MIN_GAIN = 1e-10


def fit_kernel_kmeans(gram: np.ndarray, weights: np.ndarray, k: int) -> list[int]:
    """Assign points to `k` non-empty clusters, or to one cluster each if there are at most `k`.

    Initializes from Ward linkage and from several random assignments, refines each by moving one
    point at a time, and returns the labels with the lowest cost.
    """
    n = len(weights)
    if n <= k:
        return list(range(n))
    rng = np.random.default_rng(0)
    weighted_gram = gram * np.outer(weights, weights)
    inits = [
        _cluster_by_ward_linkage(weighted_gram, weights, k),
        *(rng.permutation(n) % k for _ in range(_RESTARTS)),
    ]
    results = (_refine_clusters(weighted_gram, weights, labels, k) for labels in inits)
    return max(results, key=lambda result: round(result[0], 9))[1].tolist()


def _cluster_by_ward_linkage(
    weighted_gram: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Repeatedly merge the pair of clusters with the smallest cost increase until `k` remain."""
    labels = np.arange(len(weights))
    for n_clusters in range(len(weights), k, -1):
        membership = np.eye(n_clusters)[labels]
        cluster_gram = membership.T @ weighted_gram @ membership
        sizes = weights @ membership
        sq_norms = np.diag(cluster_gram)
        merged_scores = (sq_norms[:, None] + sq_norms + 2 * cluster_gram) / (
            sizes[:, None] + sizes
        )
        merge_costs = (
            (sq_norms / sizes)[:, None]
            + sq_norms / sizes
            - merged_scores
            + np.diag([np.inf] * n_clusters)
        )
        target, source = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        _, labels = np.unique(
            np.where(labels == source, target, labels), return_inverse=True
        )
    return labels


def _refine_clusters(
    weighted_gram: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> tuple[float, np.ndarray]:
    """Greedily reassign single points until convergence, and return the total score and labels.

    A cluster's score is the squared norm of its vector sum divided by its weight. A higher total
    score means a lower k-means cost.
    """
    points = np.arange(len(weights))
    point_sq_norms = np.diag(weighted_gram)
    while True:
        membership = np.eye(k)[labels]
        products = weighted_gram @ membership
        sizes = weights @ membership
        sq_norms = (membership * products).sum(axis=0)
        scores = sq_norms / sizes
        sizes_without = sizes[labels] - weights
        scores_without = (
            sq_norms[labels] - 2 * products[points, labels] + point_sq_norms
        ) / np.maximum(sizes_without, 1)
        gains = (sq_norms + 2 * products + point_sq_norms[:, None]) / (
            sizes + weights[:, None]
        ) - scores
        gains += (scores_without - scores[labels])[:, None]
        gains[(membership > 0) | (sizes_without == 0)[:, None]] = 0
        if gains.max() <= _MIN_GAIN * scores.sum():
            return scores.sum(), labels
        point, cluster = np.unravel_index(gains.argmax(), gains.shape)
        labels[point] = cluster
