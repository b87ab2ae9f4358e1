"""Per-row loss functions and their gradients with respect to the network outputs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Apply the logistic function. Overflow in ``exp`` is harmless, since it gives the correct limit."""
    return 1 / (1 + np.exp(-logits))


def _less_greatest(logits: np.ndarray) -> np.ndarray:
    """Subtract each row's maximum. Uses a transposed copy because NumPy is slow to reduce a short last axis."""
    return logits - logits.T.copy().max(axis=0).T[..., None]


def _shift_binary_logits(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the two columns of :func:`_less_greatest` separately, to avoid reducing an axis of length two."""
    first, second = logits[..., 0], logits[..., 1]
    max_logit = np.maximum(first, second)
    return first - max_logit, second - max_logit


def predicted_class(logits: np.ndarray) -> np.ndarray:
    """Return the class with the largest logit. A single logit predicts class 1 when it is positive."""
    return logits[..., 0] > 0 if logits.shape[-1] == 1 else logits.argmax(axis=-1)


@dataclass(frozen=True)
class SquaredLoss:
    def value(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (outputs[..., 0] - labels) ** 2

    def slope(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return 2 * (outputs - labels[..., None])


@dataclass(frozen=True)
class LogisticLoss:
    def value(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, (1 - 2 * labels) * outputs[..., 0])

    def slope(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return sigmoid(outputs) - labels[..., None]


@dataclass(frozen=True)
class CrossEntropyLoss:
    def value(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        if outputs.shape[-1] == 2:
            first, second = _shift_binary_logits(outputs)
            return np.log(np.exp(first) + np.exp(second)) - np.where(
                labels == 1, second, first
            )
        shifted = _less_greatest(outputs)
        label_logits = np.take_along_axis(
            shifted, labels[..., None].astype(np.intp), axis=-1
        )[..., 0]
        return np.log(np.exp(shifted).sum(axis=-1)) - label_logits

    def slope(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        if outputs.shape[-1] == 2:
            first, second = map(np.exp, _shift_binary_logits(outputs))
            total = first + second
            grads = np.empty_like(outputs)
            grads[..., 0], grads[..., 1] = first / total - (
                labels == 0
            ), second / total - (labels == 1)
            return grads
        exp_logits = np.exp(_less_greatest(outputs))
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True) - (
            labels[..., None] == np.arange(outputs.shape[-1])
        )


Loss = SquaredLoss | LogisticLoss | CrossEntropyLoss


def select_loss(
    n_classes: int | None, logit_per_class: bool = False
) -> tuple[Loss, int]:
    """Return the loss function and number of outputs for a task. Binary classification needs only one logit."""
    if n_classes is None:
        return SquaredLoss(), 1
    return (
        (LogisticLoss(), 1)
        if n_classes == 2 and not logit_per_class
        else (CrossEntropyLoss(), n_classes)
    )
