"""Learned partitions of a vector space (Dong et al., "Learning space partitions", 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a classifier is trained on
those labels so it can route any vector. The classifier is then retrained on the votes of each
vector's neighbours, which moves its decision boundaries out of dense regions.
"""

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 10
_MIN_PARTITION_SIZE = 24
_ROW_BATCH_SIZE = 512
_SMOOTHING_STEPS, _SHARPENING_STEPS = 30, 10
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-4
_RELEARNINGS, _BALANCING_STEPS = 3, 20
# Allowed partition size, as a multiple of the mean partition size in the sample.
_MAX_IMBALANCE = 1.25


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps a vector's direction to a partition."""

    weights: np.ndarray

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return np.argmax(_build_features(vectors) @ self.weights, axis=1)

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of every partition for each vector."""
        return _log_softmax(_build_features(vectors) @ self.weights)


def fit_router(sample: np.ndarray, max_partitions: int, seed: int = 0) -> Router:
    """Fit a router with a power-of-two partition count, up to ``max_partitions``.

    Fewer partitions are used if the sample is too small to fill them.
    """
    features = np.unique(_build_features(sample).astype(np.float32), axis=0)
    halvings = max(
        0, min(max_partitions, len(features) // _MIN_PARTITION_SIZE).bit_length() - 1
    )
    if not halvings:
        return Router(np.zeros((features.shape[1], 1)))
    neighbours = build_knn_graph(features[:, :-1])
    one_hot = np.eye(1 << halvings, dtype=np.float32)

    def smooth_votes(votes: np.ndarray) -> np.ndarray:
        return sum((votes[column] for column in neighbours.T), votes) / (
            neighbours.shape[1] + 1
        )

    # Use soft labels averaged over each neighbourhood, since a query should probe those partitions.
    weights = _fit_softmax(
        features, smooth_votes(one_hot[partition_graph(neighbours, halvings, seed)])
    )
    for _ in range(_RELEARNINGS):
        votes = smooth_votes(
            smooth_votes(one_hot[np.argmax(features @ weights, axis=1)])
        )
        weights = _fit_softmax(features, smooth_votes(one_hot[_balanced_argmax(votes)]))
    return Router(weights.astype(np.float64))


def _balanced_argmax(votes: np.ndarray) -> np.ndarray:
    """Return each row's top partition, down-weighting oversized partitions to limit skew."""
    n_rows, n_partitions = votes.shape
    for _ in range(_BALANCING_STEPS):
        loads = (
            np.bincount(votes.argmax(axis=1), minlength=n_partitions)
            * n_partitions
            / n_rows
        )
        votes = votes / np.maximum(loads / _MAX_IMBALANCE, 1) ** 0.25
    return votes.argmax(axis=1)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _build_features(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    unit_vectors = scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return np.column_stack([unit_vectors, np.ones(len(vectors))])


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of each unit vector's nearest neighbours, excluding itself."""
    degree = min(GRAPH_DEGREE, len(unit_vectors) - 1)
    neighbour_batches = []
    for start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
        distances = -unit_vectors[start : start + _ROW_BATCH_SIZE] @ unit_vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbour_batches.append(
            np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy()
        )
    return np.concatenate(neighbour_batches)


def partition_graph(neighbours: np.ndarray, halvings: int, seed: int = 0) -> np.ndarray:
    """Assign nodes to equal-sized partitions with few cut edges, using recursive bisection.

    Each partition is split at the median of a score diffused along its internal edges. The first
    steps propagate raw scores, which approximates the spectral cut. Later steps propagate binary
    votes for a side, which reduces the cut size.
    """
    n_nodes = len(neighbours)
    rng = np.random.default_rng(seed)
    src = np.repeat(np.arange(n_nodes), neighbours.shape[1])
    dst = neighbours.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    partition_ids = np.zeros(n_nodes, np.int64)
    for _ in range(halvings):
        is_internal = partition_ids[src] == partition_ids[dst]
        src, dst = src[is_internal], dst[is_internal]
        degrees = np.bincount(src, minlength=n_nodes) + 1
        sizes = np.bincount(partition_ids)
        scores = rng.standard_normal(n_nodes)
        for step in range(_SMOOTHING_STEPS + _SHARPENING_STEPS):
            messages = (
                scores
                if step < _SMOOTHING_STEPS
                else _in_upper_half(scores, partition_ids) - 0.5
            )
            scores = (scores + np.bincount(src, messages[dst], n_nodes) / degrees) / 2
            scores -= (np.bincount(partition_ids, scores) / sizes)[partition_ids]
        partition_ids = 2 * partition_ids + _in_upper_half(scores, partition_ids)
    return partition_ids


def _in_upper_half(scores: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partition_ids)
    ranks = np.argsort(np.lexsort((scores, partition_ids)))
    return ranks >= (np.cumsum(sizes) - sizes // 2)[partition_ids]


def _fit_softmax(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit softmax weights by minimising cross-entropy with full-batch Adam."""
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        errors = np.exp(_log_softmax(features @ weights)) - targets
        gradient = features.T @ errors / len(features) + _WEIGHT_DECAY * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9
        weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
    return weights
