"""Forward and backward passes of a ReLU network on one batch of rows. A linear model is a single-layer network.

Weights are stored as one flat vector. Arrays may have extra leading axes to vectorize across several fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The weight matrix (outputs by inputs) and bias row of each layer, as views of a flat vector.
LayerParams = list[tuple[np.ndarray, np.ndarray]]

ROWS_PER_CHUNK = 512

_MIN_PADDED_VALUES = 1 << 13
# NumPy is slow to broadcast a short row over many rows, so the biases of a narrow layer are repeated first.
_MAX_SHORT_ROW = 32


def _pad_with_zero_row(row: np.ndarray) -> np.ndarray:
    padded = np.zeros((*row.shape[:-2], 2, row.shape[-1]), row.dtype)
    padded[..., :1, :] = row
    return padded


def _product(
    left: np.ndarray, right: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``left @ right``. NumPy skips BLAS for outer products, so large ones are zero-padded to use it."""
    if left.shape[-1] > 1:
        return np.matmul(left, right, out=out)
    if left.size * right.shape[-1] < _MIN_PADDED_VALUES:
        return np.multiply(left, right, out=out)
    return np.matmul(_pad_with_zero_row(left.mT).mT, _pad_with_zero_row(right), out=out)


def column_sums(values: np.ndarray) -> np.ndarray:
    """Return the column sums as one row. ``einsum`` adds short rows in the same order as ``sum``, but faster."""
    if values.shape[-2] == 1:
        return values
    return (
        np.einsum("...ij->...j", values)
        if values.shape[-1] > 1
        else values.sum(axis=-2)
    )[..., None, :]


@dataclass(frozen=True)
class Dense:
    """A fully connected layer."""

    n_in: int
    n_out: int

    @property
    def fan_in(self) -> int:
        return self.n_in

    @property
    def sizes(self) -> tuple[int, int]:
        """The number of input and output values per row."""
        return self.n_in, self.n_out


@dataclass(frozen=True)
class Conv:
    """An unpadded convolution of ``n_in`` square channels, computed as a dense layer on each patch."""

    n_in: int
    n_out: int
    side: int
    kernel: int = 3
    stride: int = 4

    @property
    def fan_in(self) -> int:
        return self.n_in * self.kernel**2

    @property
    def sizes(self) -> tuple[int, int]:
        return self.n_in * self.side**2, self.n_out * len(self.patches)

    @cached_property
    def patches(self) -> np.ndarray:
        """The input indices in the receptive field of each output position."""
        indices = np.arange(self.n_in * self.side**2).reshape(
            self.n_in, self.side, self.side
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            indices, (self.n_in, self.kernel, self.kernel)
        )
        return windows[0, :: self.stride, :: self.stride].reshape(-1, self.fan_in)


@dataclass(frozen=True)
class Network:
    """A feed-forward network with ReLU between layers and no output activation."""

    layers: tuple[Dense | Conv, ...]
    bias: bool = True

    def __post_init__(self) -> None:
        for i, (layer, next_layer) in enumerate(zip(self.layers, self.layers[1:])):
            if layer.sizes[1] != next_layer.sizes[0]:
                raise ValueError(
                    f"layer {i} gives {layer.sizes[1]} values; the next takes {next_layer.sizes[0]}"
                )

    @classmethod
    def of_shape(
        cls,
        width: int,
        units: Sequence[int],
        channels: Sequence[int] = (),
        bias: bool = True,
    ) -> Network:
        """Build convolutions with the given channels over a square image, then dense layers with the given units."""
        layers, size = [], width
        for n_in, n_out in zip((1, *channels), channels):
            layers.append(conv_layer(size, n_in, n_out))
            size = layers[-1].sizes[1]
        return cls((*layers, *map(Dense, (size, *units), units)), bias)

    @property
    def width(self) -> int:
        return self.layers[0].sizes[0]

    @property
    def n_outputs(self) -> int:
        return self.layers[-1].sizes[1]

    @property
    def n_weights(self) -> int:
        return sum(layer.n_out * (layer.fan_in + 1) for layer in self.layers)

    @cached_property
    def _is_chained(self) -> list[bool]:
        """Whether each layer is a non-overlapping convolution after another convolution, plus a trailing False."""
        pairs = zip((None, *self.layers), (*self.layers, None))
        return [
            isinstance(prev, Conv)
            and isinstance(cur, Conv)
            and cur.stride >= cur.kernel
            for prev, cur in pairs
        ]

    @cached_property
    def _used_patches(self) -> dict[int, np.ndarray]:
        """Each convolution's patch indices. If the next layer is chained, only the patches it reads, in read order."""
        used = {}
        for i, layer in reversed(list(enumerate(self.layers))):
            if self._is_chained[i + 1]:
                used[i] = layer.patches[
                    used[i + 1][:, : self.layers[i + 1].kernel ** 2].ravel()
                ]
            elif isinstance(layer, Conv):
                used[i] = layer.patches
        return used

    @property
    def seen_inputs(self) -> tuple[int, ...] | None:
        """The input indices read by a leading convolution, in patch order. None if the first layer is dense."""
        return (
            tuple(self._used_patches[0].ravel().tolist())
            if 0 in self._used_patches
            else None
        )

    @cached_property
    def on_seen_inputs(self) -> Network:
        """An equivalent network for rows that contain only the ``seen_inputs`` columns."""
        return _PrecomputedPatchNetwork(self.layers, self.bias)

    def _patches(self, layer_idx: int, values: np.ndarray) -> np.ndarray:
        return values.take(self._used_patches[layer_idx], axis=-1)

    def parts(self, weights: np.ndarray) -> LayerParams:
        params = []
        start = 0
        lead_dims = weights.shape[:-1]
        for layer in self.layers:
            bias_start = start + layer.n_out * layer.fan_in
            matrix = weights[..., start:bias_start]
            bias = weights[..., bias_start : bias_start + layer.n_out]
            params.append(
                (
                    matrix.reshape(*lead_dims, layer.n_out, layer.fan_in),
                    bias[..., None, :],
                )
            )
            start = bias_start + layer.n_out
        return params

    def random_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return zero biases and uniform weights that preserve variance through inner layers (He et al., 2015).

        The first and last layers start smaller: random input weights add noise that is hard to unlearn from few rows.
        """
        weights = np.zeros(self.n_weights)
        for i, (layer, (matrix, _)) in enumerate(zip(self.layers, self.parts(weights))):
            bound = math.sqrt((6 if 0 < i < len(self.layers) - 1 else 1) / layer.fan_in)
            matrix[:] = rng.uniform(-bound, bound, matrix.shape)
        return weights

    def outputs(self, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Compute the network outputs for any number of rows, in chunks."""
        params = self.parts(weights)
        starts = range(0, len(features), ROWS_PER_CHUNK)
        chunks = [
            self.forward(params, features[start : start + ROWS_PER_CHUNK])[0]
            for start in starts
        ]
        return np.concatenate(chunks) if chunks else np.empty((0, self.n_outputs))

    def forward(
        self, params: LayerParams, x: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run the forward pass, returning the outputs and the input to each layer's matrix multiplication."""
        inputs, lead_dims = [], x.shape[:-2]
        for i, (layer, (matrix, bias)) in enumerate(zip(self.layers, params)):
            if self._is_chained[i]:
                x = x.reshape(*lead_dims, -1, layer.kernel**2, layer.n_in).mT.reshape(
                    *lead_dims, -1, layer.fan_in
                )
            elif isinstance(layer, Conv):
                x = self._patches(i, x).reshape(*lead_dims, -1, layer.fan_in)
            if inputs:
                x.clip(0, np.inf, out=x)
            inputs.append(x)
            x = x @ matrix.mT
            if self.bias:
                x += (
                    bias.repeat(x.shape[-2], axis=-2)
                    if 1 < layer.n_out <= _MAX_SHORT_ROW
                    else bias
                )
            if isinstance(layer, Conv) and not self._is_chained[i + 1]:
                by_position = x.reshape(*lead_dims, -1, len(layer.patches), layer.n_out)
                x = by_position.mT.reshape(*by_position.shape[:-2], -1)
        return x, inputs

    def backward(
        self,
        params: LayerParams,
        features: np.ndarray,
        grad_fn: Callable[[np.ndarray], np.ndarray],
        grads: LayerParams,
    ) -> np.ndarray:
        """Backpropagate into ``grads`` and return the outputs. ``grad_fn`` maps the outputs to the loss gradient."""
        outputs, inputs = self.forward(params, features)
        delta = grad_fn(outputs)
        lead_dims = features.shape[:-2]
        for i in reversed(range(len(self.layers))):
            layer, layer_input = self.layers[i], inputs[i]
            if isinstance(layer, Conv) and not self._is_chained[i + 1]:
                delta = delta.reshape(
                    *lead_dims, -1, layer.n_out, len(layer.patches)
                ).mT.reshape(*lead_dims, -1, layer.n_out)
            _product(delta.mT, layer_input, out=grads[i][0])
            if self.bias:
                grads[i][1][:] = column_sums(delta)
            if i == 0:
                break
            delta = _product(delta, params[i][0])
            delta *= layer_input > 0
            if self._is_chained[i]:
                delta = delta.reshape(
                    *lead_dims, -1, layer.n_in, layer.kernel**2
                ).mT.reshape(*lead_dims, -1, layer.n_in)
            elif isinstance(layer, Conv):
                by_patch = delta.reshape(*lead_dims, -1, *self._used_patches[i].shape)
                delta = np.zeros((*by_patch.shape[:-2], layer.sizes[0]), by_patch.dtype)
                for position, patch in enumerate(self._used_patches[i]):
                    delta[..., patch] += by_patch[..., position, :]
        return outputs


class _PrecomputedPatchNetwork(Network):
    def _patches(self, layer_idx: int, values: np.ndarray) -> np.ndarray:
        return super()._patches(layer_idx, values) if layer_idx else values


def conv_layer(n_values: int, n_in: int, n_out: int) -> Conv:
    """Build a convolution that treats ``n_values`` inputs as ``n_in`` square channels."""
    side = math.isqrt(n_values // n_in)
    if n_in * side * side != n_values or side < Conv.kernel:
        raise ValueError(
            f"{n_values} values are not {n_in} square channels that a kernel fits into"
        )
    return Conv(n_in, n_out, side)
