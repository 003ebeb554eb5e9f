"""Learn a partition of a vector space from a sample (Dong et al. 2020, Learning Space Partitions).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A small classifier is
then trained to predict the partitions of each point and its neighbours, which extends the partitioning to any vector.
"""

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 10
_KNN_BATCH_ROWS = 256
_SMOOTHING_STEPS = 30
_REFINING_STEPS = 12
_TRAINING_STEPS = 300
_TRAINING_BATCH_ROWS = 512
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Router:
    """A softmax classifier that assigns vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def partition_count(self) -> int:
        return len(self.biases)

    def most_probable(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return the `top_k` partitions for each vector, in descending order of probability."""
        logits = vectors @ self.weights + self.biases
        return (
            logits.argmax(axis=1)[:, None]
            if top_k == 1
            else np.argsort(-logits, axis=1, kind="stable")[:, :top_k]
        )


def fit_router(sample: np.ndarray, partition_count: int, seed: int = 0) -> Router:
    """Learn at most `partition_count` partitions from a sample of vectors, ignoring duplicates."""
    points = np.unique(sample, axis=0)
    partition_count = min(partition_count, len(points))
    if partition_count <= 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    # Scale by medians and clip, so that a few extreme outliers do not collapse all other points together.
    centre = np.median(points, axis=0)
    scale = np.median(np.abs(points - centre).mean(axis=1)) or 1.0
    points = np.clip((points - centre) / scale, -100, 100).astype(np.float32)

    rng = np.random.default_rng(seed)
    graph = build_knn_graph(points, min(_GRAPH_DEGREE, len(points) - 1))
    labels = partition_graph(graph, partition_count, rng)
    weights, biases = _fit_softmax_regression(
        points, np.column_stack([labels, labels[graph]]), partition_count, rng
    )
    return Router(weights / scale, biases - centre / scale @ weights)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the row indices of each point's `degree` nearest neighbours, excluding the point itself."""
    squared_norms = (points**2).sum(axis=1)
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), _KNN_BATCH_ROWS):
        rows = np.arange(start, min(start + _KNN_BATCH_ROWS, len(points)))
        distances = squared_norms - 2 * points[rows] @ points.T
        distances[rows - start, rows] = np.inf
        graph[rows] = np.argpartition(distances, degree - 1, axis=1)[:, :degree]
    return graph


def partition_graph(
    graph: np.ndarray, partition_count: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to a partition by recursive bisection. Partition sizes differ by at most one."""
    labels = np.zeros(len(graph), np.int64)
    edges = np.stack([np.arange(len(graph)).repeat(graph.shape[1]), graph.ravel()])
    pending = [
        (np.arange(len(graph)), np.hstack([edges, edges[::-1]]), partition_count)
    ]
    while pending:
        nodes, edges, count = pending.pop()
        if count > 1:
            left_mask = _bisect(
                edges, len(nodes), len(nodes) * (count // 2) // count, rng
            )
            labels[nodes[~left_mask]] += count // 2
            for mask, side_count in (
                (left_mask, count // 2),
                (~left_mask, count - count // 2),
            ):
                local_ids = np.cumsum(mask) - 1
                pending.append(
                    (
                        nodes[mask],
                        local_ids[edges[:, mask[edges].all(axis=0)]],
                        side_count,
                    )
                )
    return labels


def _bisect(
    edges: np.ndarray, node_count: int, left_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a boolean mask selecting `left_size` nodes with a small edge cut.

    Repeatedly averaging random values over neighbours approximates the Fiedler vector, whose lowest entries give the
    initial cut. Refinement then moves nodes towards the side with most of their neighbours, keeping both sizes fixed.
    """
    closed_degree = np.bincount(edges[0], minlength=node_count) + 1

    def smooth(values: np.ndarray) -> np.ndarray:
        return (
            values + np.bincount(edges[0], values[edges[1]], node_count)
        ) / closed_degree

    def select_lowest(values: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(values, kind="stable")) < left_size

    scores = rng.normal(size=node_count)
    for _ in range(_SMOOTHING_STEPS):
        scores = smooth(scores - scores.mean())
        scores /= np.abs(scores).max() or 1.0
    for _ in range(_REFINING_STEPS):
        scores = (scores + smooth(np.where(select_lowest(scores), -1.0, 1.0))) / 2
    return select_lowest(scores)


def _fit_softmax_regression(
    points: np.ndarray, labels: np.ndarray, class_count: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases that predict each point's label distribution, using minibatch AdaGrad."""
    inputs = np.column_stack([points, np.ones(len(points))])
    weights = np.zeros((inputs.shape[1], class_count))
    squared_gradients = np.full_like(weights, 1e-12)
    for _ in range(_TRAINING_STEPS):
        batch = rng.integers(len(points), size=_TRAINING_BATCH_ROWS)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(_TRAINING_BATCH_ROWS)[:, None], labels[batch]),
            1 / labels.shape[1],
        )
        gradient = inputs[batch].T @ errors
        squared_gradients += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradients)
    return weights[:-1], weights[-1]
