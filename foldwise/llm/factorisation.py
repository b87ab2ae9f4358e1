"""A factorisation machine for binary classification (Rendle, ICDM 2010).

Each feature i has a weight w_i and a latent vector v_i, and each pair of features interacts with weight v_i . v_j:

    logit = sum_i w_i x_i + sum_{i<j} (v_i . v_j) x_i x_j

Pairs are never enumerated. Their sum is half of |sum_i v_i x_i|^2 - sum_i |v_i x_i|^2, which takes linear time.
The weights are stored in one matrix with a column per feature: w in the first row and v in the remaining rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foldwise.llm.batches import sizes_to_offsets

FACTOR_INIT_SCALE = 0.02


class SparseRows(NamedTuple):
    """A CSR feature matrix. Row r's ``columns`` and ``values`` start at ``offsets[r]``. Rows must be non-empty."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = sizes_to_offsets(sizes)
        entry_indices = np.repeat(
            self.offsets[row_indices] - offsets[:-1], sizes
        ) + np.arange(offsets[-1])
        return SparseRows(
            offsets, self.columns[entry_indices], self.values[entry_indices]
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self.offsets[:-1], axis=-1)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets), axis=-1)


def init_weights(n_features: int, rank: int, seed: int) -> np.ndarray:
    """Return zero linear weights and small random latent vectors, since all-zero vectors would get no gradient."""
    factors = np.random.default_rng(seed).normal(
        0, FACTOR_INIT_SCALE, (rank, n_features)
    )
    return np.vstack([np.zeros(n_features), factors], dtype=np.float32)


def _forward(
    weights: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = weights.take(rows.columns, axis=1) * rows.values
    sums = rows.row_sums(terms)
    sum_squares = rows.row_sums(np.einsum("ij,ij->j", terms[1:], terms[1:]))
    return (
        sums[0] + (np.square(sums[1:], dtype=np.float64).sum(axis=0) - sum_squares) / 2,
        sums,
        terms,
    )


def logits(weights: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the logit of each row."""
    return _forward(weights, rows)[0]


def sigmoid(row_logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(row_logits / 2)) / 2


def gradient(
    weights: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features present in ``rows`` and the gradient of the mean logistic loss for their weights."""
    row_logits, sums, terms = _forward(weights, rows)
    grads = rows.spread(sums) - terms
    grads[0] = 1
    grads *= rows.spread((sigmoid(row_logits) - labels) / len(labels)) * rows.values
    features, inverse = np.unique(rows.columns, return_inverse=True)
    return features, np.stack(
        [np.bincount(inverse, factor_grads) for factor_grads in grads]
    )


def descend(
    weights: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    batches: np.ndarray,
    step_size: float,
    l2_penalty: float,
) -> np.ndarray:
    """Return the weights after one SGD step per batch of row indices. Only features in the batch are regularised."""
    weights = weights.copy()
    for batch in batches:
        features, grads = gradient(weights, rows.take(batch), labels[batch])
        # Clip the gradient norm, since the gradient of the latent vectors grows with their magnitude.
        grads /= max(np.linalg.norm(grads), 1)
        weights[:, features] -= step_size * (grads + l2_penalty * weights[:, features])
    return weights
