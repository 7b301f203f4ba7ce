"""Multinomial logistic regression on a review's mean-pooled word embeddings."""

from dataclasses import dataclass

import numpy as np

from tamiz.kernels.descent import SparseGradient, Weights, log_loss_gradient, softmax
from tamiz.settings import CLASS_IDS

_VECTORS_PER_CHUNK = 2048


def mean_pool_embeddings(
    weights: Weights, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per sequence, the number of ids with an embedding and the mean of those embeddings (zeros if none)."""
    has_embedding = weights["found"][ids]
    counts = has_embedding.sum(axis=1)
    means = np.zeros((len(ids), weights["embedding"].shape[1]))
    for count in np.unique(counts[counts > 0]):
        rows = np.flatnonzero(counts == count)
        for chunk in np.array_split(rows, 1 + len(rows) * count // _VECTORS_PER_CHUNK):
            word_ids = ids[chunk][has_embedding[chunk]].reshape(-1, count)
            means[chunk] = weights["embedding"][word_ids].mean(axis=1, dtype=float)
    return counts, means


class _SparseMeanPooling:
    """Mean pooling expressed as a sparse matrix of sequences by distinct words.

    The model is linear, so words can be projected to logits before pooling. This averages three
    values per position instead of a full embedding.
    """

    def __init__(self, weights: Weights, ids: np.ndarray):
        self.n_sequences = len(ids)
        self.sequence, position = np.nonzero(weights["found"][ids])
        unique_ids, self.word = np.unique(
            ids[self.sequence, position], return_inverse=True
        )
        self.vectors = weights["embedding"][unique_ids]
        self.share = 1 / np.bincount(self.sequence)[self.sequence]

    def _multiply(
        self, values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
    ) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(target, column[source] * self.share, size)
                for column in values.T
            ]
        )

    def probabilities(self, weights: Weights) -> np.ndarray:
        logits = self._multiply(
            self.vectors @ weights["output_kernel"],
            self.word,
            self.sequence,
            self.n_sequences,
        )
        return softmax(logits + weights["output_bias"])

    def kernel_gradient(self, d_logits: np.ndarray) -> np.ndarray:
        d_word_logits = self._multiply(
            d_logits, self.sequence, self.word, len(self.vectors)
        )
        return self.vectors.T @ d_word_logits.astype(self.vectors.dtype)


@dataclass(frozen=True)
class PooledLogistic:
    """An `Architecture` that ignores word order and keeps its embeddings frozen."""

    def shapes(self, vector_size: int) -> dict[str, tuple[int, int]]:
        return {
            "output_kernel": (vector_size, len(CLASS_IDS)),
            "output_bias": (1, len(CLASS_IDS)),
        }

    def initial_weights(self, vectors: Weights, rng: np.random.Generator) -> Weights:
        return {
            name: np.zeros(shape, np.float32)
            for name, shape in self.shapes(vectors["embedding"].shape[1]).items()
        }

    def probabilities(self, weights: Weights, ids: np.ndarray) -> np.ndarray:
        return _SparseMeanPooling(weights, ids).probabilities(weights)

    def gradients(
        self,
        weights: Weights,
        ids: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, dict[str, SparseGradient]]:
        pooling = _SparseMeanPooling(weights, ids)
        probabilities = pooling.probabilities(weights)
        d_logits = log_loss_gradient(probabilities, labels)
        return probabilities, {
            "output_kernel": SparseGradient(pooling.kernel_gradient(d_logits)),
            "output_bias": SparseGradient(d_logits.sum(axis=0)),
        }
