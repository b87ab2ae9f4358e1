"""Plain SGD updates, vectorized across a stack of dense networks.

For small batches, memory allocation and data movement cost more than the arithmetic. All steps therefore reuse the
same buffers, and the full gradient is never materialized: each chunk is subtracted from the weights while it is still
in the CPU cache. The arithmetic matches :meth:`Network.backward`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np

from foldwise.training.network import Network, column_sums

# The row indices for each network, and a function that maps their outputs to the loss gradient.
Batch = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]

_VALUES_PER_PIECE = 1 << 16
_VALUES_PER_CACHE_LINE = 16

# BLAS copies an output-major matrix before multiplying, unless the product has at most this many values.
_MAX_UNCOPIED_OUTPUTS = 1200
# BLAS also copies any matrix that is too large, so each product is limited to this many inputs.
_INPUTS_PER_PRODUCT = 448


def _round_up_to_cache_line(n_values: float) -> int:
    return math.ceil(n_values / _VALUES_PER_CACHE_LINE) * _VALUES_PER_CACHE_LINE


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zero-filled array aligned to a cache line."""
    buffer = np.zeros(math.prod(shape) + _VALUES_PER_CACHE_LINE, dtype)
    return buffer[-buffer.ctypes.data // buffer.itemsize % _VALUES_PER_CACHE_LINE :][
        : math.prod(shape)
    ].reshape(shape)


def _chunk_slices(length: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]


def _allocate_batch_buffer(
    n: int, batch_size: int, width: int, dtype: np.dtype
) -> np.ndarray:
    """Allocate one batch per network. NumPy skips BLAS for outer products, so a single row is zero-padded to two."""
    if batch_size == 1:
        return np.zeros((2, n, width), dtype).swapaxes(0, 1)
    return _aligned_zeros((n, batch_size, width), dtype)


class _Layer:
    """One layer across all networks, with its latest ``inputs`` and output gradients (``slopes``)."""

    def __init__(
        self,
        matrix: np.ndarray,
        bias: np.ndarray,
        has_bias: bool,
        steps: np.ndarray,
        batch_size: int,
    ):
        self._matrix = matrix
        self._bias = bias
        self._has_bias = has_bias
        self._steps = steps
        inputs, output_grads = (
            _allocate_batch_buffer(
                len(matrix), batch_size, param.shape[-1], matrix.dtype
            )
            for param in (matrix, bias)
        )
        self.inputs = inputs[:, :batch_size]
        self.slopes = output_grads[:, :batch_size]
        self._zeros = np.zeros(self.inputs.shape, matrix.dtype)
        self._pieces = []
        products = self._gradient_products(inputs, output_grads)
        networks_per_chunk = max(_VALUES_PER_PIECE // products[0][0][0].size, 1)
        scratch = _aligned_zeros(
            (products[0][0][:networks_per_chunk].size,), matrix.dtype
        )
        for chunk in _chunk_slices(len(matrix), networks_per_chunk):
            for weights, left, right in products:
                gradient = scratch[: weights[chunk].size].reshape(weights[chunk].shape)
                chunk_steps = steps[chunk] if steps.ndim else steps
                self._pieces.append(
                    (weights[chunk], left[chunk], right[chunk], gradient, chunk_steps)
                )

    def _gradient_products(
        self, inputs: np.ndarray, output_grads: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return the blocks of the weight matrix, largest first, each with the two factors of its gradient."""
        return [(self._matrix, output_grads.mT, inputs)]

    def _product(self, out: np.ndarray) -> None:
        np.matmul(self.inputs, self._matrix.mT, out=out)

    def outputs(self, out: np.ndarray) -> np.ndarray:
        self._product(out)
        return np.add(out, self._bias, out=out) if self._has_bias else out

    def take_from(self, before: _Layer) -> None:
        np.maximum(before.outputs(self.inputs), self._zeros, out=self.inputs)

    def pass_back(self, before: _Layer) -> None:
        (np.matmul if self.slopes.shape[-1] > 1 else np.multiply)(
            self.slopes, self._matrix, out=before.slopes
        )
        before.slopes *= self.inputs > self._zeros

    def descend(self) -> None:
        for weights, left, right, gradient, steps in reversed(self._pieces):
            np.matmul(left, right, out=gradient)
            gradient *= steps
            weights -= gradient
        if self._has_bias:
            self._bias -= column_sums(self.slopes) * self._steps


class _InputMajorLayer(_Layer):
    """A first layer whose weights are stored input-major, with the outputs zero-padded to whole cache lines."""

    def _gradient_products(
        self, inputs: np.ndarray, output_grads: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        _, n_padded, n_in = self._matrix.shape
        chunks = _chunk_slices(
            n_in, _round_up_to_cache_line(n_in / math.ceil(n_in / _INPUTS_PER_PRODUCT))
        )
        self._padded = _aligned_zeros(
            (*output_grads.shape[:2], n_padded), output_grads.dtype
        )
        self._factors = [
            (inputs[..., chunk], self._matrix.mT[:, chunk]) for chunk in chunks
        ]
        return [(weights, rows.mT, self._padded) for rows, weights in self._factors]

    def _product(self, out: np.ndarray) -> None:
        np.matmul(*self._factors[0], out=self._padded)
        for rows, weights in self._factors[1:]:
            self._padded += rows @ weights
        out[:] = self._padded[..., : out.shape[-1]]

    def descend(self) -> None:
        self._padded[..., : self.slopes.shape[-1]] = self.slopes
        super().descend()


class DenseStack:
    """A working copy of the ``weights`` of several networks with the same architecture, stored by layer."""

    def __init__(self, network: Network, weights: np.ndarray, batch_size: int):
        self._network = network
        self._batch_size = batch_size
        self._layers = []
        for matrix, bias in network.parts(weights):
            n, n_out, n_in = matrix.shape
            if (
                self._layers
                or batch_size == 1
                or batch_size * n_out <= _MAX_UNCOPIED_OUTPUTS
            ):
                layer_cls = _Layer
                buffer = _aligned_zeros(matrix.shape, matrix.dtype)
            else:
                layer_cls = _InputMajorLayer
                buffer = _aligned_zeros(
                    (n, n_in, _round_up_to_cache_line(n_out)), matrix.dtype
                ).mT
            buffer[:, :n_out] = matrix
            self._layers.append((layer_cls, buffer, bias.copy()))

    def learn(
        self, n: int, steps: np.ndarray, features: np.ndarray, batches: Iterable[Batch]
    ) -> None:
        """Update the first ``n`` networks once per batch. ``steps`` is a scalar step size or a per-network column."""
        layer_args = (
            self._network.bias,
            steps[..., None] if steps.ndim else np.asarray(steps),
            self._batch_size,
        )
        layers = [
            layer_cls(matrix[:n], bias[:n], *layer_args)
            for layer_cls, matrix, bias in self._layers
        ]
        first = layers[0]
        last = layers[-1]
        layer_pairs = list(pairwise(layers))
        for row_indices, grad_fn in batches:
            features.take(row_indices, axis=0, out=first.inputs, mode="wrap")
            for prev_layer, layer in layer_pairs:
                layer.take_from(prev_layer)
            last.slopes[:] = grad_fn(last.outputs(last.slopes))
            for prev_layer, layer in reversed(layer_pairs):
                layer.pass_back(prev_layer)
                layer.descend()
            first.descend()

    def copy_to(self, weights: np.ndarray) -> None:
        for (matrix, bias), (_, src_matrix, src_bias) in zip(
            self._network.parts(weights), self._layers
        ):
            matrix[:], bias[:] = src_matrix[:, : matrix.shape[1]], src_bias
