"""Learned vector space partitioning, based on Dong, Indyk, Razenshteyn and Wagner (ICLR 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small neural network is then
trained to predict the partitions of a vector's neighbours, so it can route any vector and rank partitions for a query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from eventmart.llm.learning import (
    Weights,
    optimize_with_adam,
    init_weight_matrix,
    softmax,
)

GRAPH_NEIGHBOURS = 10

# Maximum partition size, as a multiple of the average partition size.
IMBALANCE = 1.05

_HIDDEN_SIZE = 128
_TRAINING_STEPS = 600
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """Single-hidden-layer network that maps a normalized vector to partition probabilities."""

    weights: Weights
    centre: np.ndarray
    spread: float

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
        """Train on a matrix of non-zero vectors, using each one's own and neighbouring partitions as soft labels."""
        rng = np.random.default_rng(seed)
        unit_vectors = _normalize_vectors(sample)
        weights = {
            "hidden": init_weight_matrix(rng, _HIDDEN_SIZE, sample.shape[1]),
            "hidden_bias": np.zeros(_HIDDEN_SIZE, np.float32),
            "output": 0.1 * init_weight_matrix(rng, num_partitions, _HIDDEN_SIZE),
        }
        centre = unit_vectors.mean(axis=0)
        router = cls(weights, centre, float((unit_vectors - centre).std()) or 1.0)
        if num_partitions > 1:
            graph = build_knn_graph(
                unit_vectors, min(GRAPH_NEIGHBOURS, len(sample) - 1)
            )
            labels = partition_graph(graph, num_partitions, rng)
            knn_labels = np.column_stack([labels, labels[graph]])
            targets = (
                _count_by_node_and_partition(
                    np.indices(knn_labels.shape)[0],
                    knn_labels,
                    len(labels),
                    num_partitions,
                )
                / knn_labels.shape[1]
            )

            def compute_batch_gradients() -> Weights:
                batch_indices = rng.integers(len(sample), size=_ROWS_PER_BATCH)
                return router._gradients(
                    sample[batch_indices], targets[batch_indices].astype(np.float32)
                )

            optimize_with_adam(
                weights, compute_batch_gradients, _TRAINING_STEPS, rate=0.01
            )
        return router

    @property
    def partitions(self) -> int:
        """Number of partitions."""
        return len(self.weights["output"])

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return a probability matrix with one row per vector and one column per partition."""
        return self._layers(vectors)[-1]

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's partition indices in descending order of probability."""
        return np.argsort(-self.probabilities(vectors), axis=1, kind="stable")

    def _layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (_normalize_vectors(vectors) - self.centre) / self.spread
        hidden = np.maximum(
            inputs @ self.weights["hidden"].T + self.weights["hidden_bias"], 0
        )
        return inputs, hidden, softmax(hidden @ self.weights["output"].T, axis=1)

    def _gradients(self, vectors: np.ndarray, targets: np.ndarray) -> Weights:
        inputs, hidden, probabilities = self._layers(vectors)
        d_logits = (probabilities - targets) / len(vectors)
        d_hidden = d_logits @ self.weights["output"] * (hidden > 0)
        return {
            "hidden": d_hidden.T @ inputs,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits.T @ hidden,
        }


def build_knn_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest neighbours by inner product, excluding the row itself."""
    graph = []
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        scores = vectors[start : start + _ROWS_PER_BATCH] @ vectors.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        graph.append(np.argpartition(scores, -k, axis=1)[:, -k:].copy())
    return np.concatenate(graph)


def partition_graph(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each node's partition, using balanced spectral bisection refined until the edge cut stops shrinking."""
    num_nodes = len(graph)
    src = np.repeat(np.arange(num_nodes), graph.shape[1])
    dst = graph.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    labels = _bisect(num_nodes, src, dst, num_partitions, rng)
    capacity = math.ceil(IMBALANCE * num_nodes / num_partitions)
    while True:
        affinity = _count_by_node_and_partition(
            src, labels[dst], num_nodes, num_partitions
        ) + 0.5 * rng.random((num_nodes, num_partitions))
        # Pin a random half of the nodes so that neighbours don't just swap partitions.
        affinity[np.arange(num_nodes), labels] += len(src) * rng.integers(
            2, size=num_nodes
        )
        new_labels = _assign_with_capacity(affinity, capacity)
        if (new_labels[src] != new_labels[dst]).sum() >= (
            labels[src] != labels[dst]
        ).sum():
            return labels
        labels = new_labels


def _bisect(
    num_nodes: int,
    src: np.ndarray,
    dst: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Recursively bisect the graph, sorting and splitting nodes by a random score smoothed over the edges."""
    labels = np.zeros(num_nodes, np.int64)
    if num_partitions == 1:
        return labels
    degrees = np.bincount(src, minlength=num_nodes) + 2
    scores = rng.standard_normal(num_nodes)
    for _ in range(60):
        scores = (np.bincount(src, scores[dst], num_nodes) + 2 * scores) / degrees
        scores = np.tanh((scores - np.median(scores)) / (scores.std() or 1))
    is_lower = np.zeros(num_nodes, bool)
    is_lower[
        np.argsort(scores)[: num_nodes * (num_partitions // 2) // num_partitions]
    ] = True
    for node_mask, label_offset, num_labels in (
        (is_lower, 0, num_partitions // 2),
        (~is_lower, num_partitions // 2, num_partitions - num_partitions // 2),
    ):
        local_ids = np.cumsum(node_mask) - 1
        edge_mask = node_mask[src] & node_mask[dst]
        labels[node_mask] = label_offset + _bisect(
            int(node_mask.sum()),
            local_ids[src[edge_mask]],
            local_ids[dst[edge_mask]],
            num_labels,
            rng,
        )
    return labels


def _assign_with_capacity(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each node to its best partition with free capacity, giving priority to higher affinities."""
    labels = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(free_slots > 0, affinity[unassigned], -np.inf).argmax(
            axis=1
        )
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < free_slots[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        free_slots -= np.bincount(preferred[accepted], minlength=len(free_slots))
    return labels


def _count_by_node_and_partition(
    node_ids: np.ndarray, labels: np.ndarray, num_nodes: int, num_partitions: int
) -> np.ndarray:
    return np.bincount(
        (node_ids * num_partitions + labels).ravel(),
        minlength=num_nodes * num_partitions,
    ).reshape(num_nodes, num_partitions)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
