"""Optimizers and step size schedules."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class StepSize:
    """A step size that is constant, or decays linearly from ``first`` to ``last`` and then stays constant."""

    first: float
    last: float | None = None
    decay_epochs: int = 50

    @property
    def ends(self) -> tuple[float, ...]:
        """The initial step size and the final one, if set, in the format that jobs accept."""
        return (self.first,) if self.last is None else (self.first, self.last)

    def at(self, epoch: int) -> float:
        if self.last is None:
            return self.first
        progress = min(epoch / self.decay_epochs, 1)
        return self.first - (self.first - self.last) * progress


@dataclass(frozen=True)
class MomentumSGD:
    """Gradient descent with optional momentum."""

    momentum: float = 0.0

    @property
    def n_memories(self) -> int:
        return 1 if self.momentum else 0

    def __str__(self) -> str:
        return f"SGD{self.momentum}"

    def direction(
        self, gradient: np.ndarray, state: np.ndarray, step: np.ndarray | int
    ) -> None:
        """Update ``state`` in place and overwrite ``gradient`` with the update direction, before step size scaling."""
        if self.momentum:
            state[0] *= self.momentum
            state[0] += gradient
            gradient[:] = state[0]


@dataclass(frozen=True)
class Adam:
    """Scales updates by running, bias-corrected moment estimates of the gradient (Kingma and Ba, 2015)."""

    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8

    n_memories = 2

    def __str__(self) -> str:
        return f"Adam({self.beta1}, {self.beta2})"

    def direction(
        self, gradient: np.ndarray, state: np.ndarray, step: np.ndarray | int
    ) -> None:
        first_moment, second_moment = state
        first_moment *= self.beta1
        first_moment += (1 - self.beta1) * gradient
        gradient *= gradient
        gradient *= 1 - self.beta2
        second_moment *= self.beta2
        second_moment += gradient
        sqrt_bias_correction = (1 - self.beta2**step) ** 0.5
        np.sqrt(second_moment, out=gradient)
        gradient += self.epsilon * sqrt_bias_correction
        np.divide(first_moment, gradient, out=gradient)
        gradient *= sqrt_bias_correction / (1 - self.beta1**step)


Optimizer = MomentumSGD | Adam


def parse_optimizer(name: str) -> Optimizer:
    """Parse an optimizer from a name such as 'SGD0.3' or 'Adam(0.9, 0.99)'."""
    if match := re.fullmatch(r"SGD(.+)", name):
        return MomentumSGD(float(match[1]))
    if match := re.fullmatch(r"Adam\((.+),(.+)\)", name):
        return Adam(float(match[1]), float(match[2]))
    raise ValueError(f"'{name}' is neither like 'SGD0.3' nor like 'Adam(0.9, 0.99)'")
