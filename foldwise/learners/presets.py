"""Preset training configurations for the experiments. Use ``dataclasses.replace`` to override settings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from foldwise.training.minibatch import TrainingConfig
from foldwise.training.updates import Adam, MomentumSGD, Optimizer, StepSize

# Binary classification with a batch size of 1.
BINARY_SHALLOW = TrainingConfig(
    hidden=(100,), step=StepSize(0.01), batch_size=1, epochs=100
)
BINARY_DEEP = replace(BINARY_SHALLOW, hidden=(10, 50, 100))

# Binary classification, no biases, summed gradients. A step size this large often leaves all units dead, so retry.
BIAS_FREE_LINEAR = TrainingConfig(
    step=StepSize(0.1), batch_size=10, epochs=100, bias=False, summed=True, retries=6
)
BIAS_FREE_DEEP = replace(BIAS_FREE_LINEAR, hidden=(10, 5, 5))

# Regression on standardized targets.
REGRESSION_LINEAR = TrainingConfig(step=StepSize(0.005), batch_size=20, epochs=100)
REGRESSION_DEEP = replace(REGRESSION_LINEAR, hidden=(100,))

# Ten-class image classification.
MULTICLASS_LINEAR = TrainingConfig(step=StepSize(0.015), batch_size=20, epochs=150)
MULTICLASS_DEEP = replace(MULTICLASS_LINEAR, hidden=(100, 50))

# Binary image classification with step size decay.
PAIR_LINEAR = TrainingConfig(step=StepSize(0.05, 0.02), batch_size=20, epochs=300)
PAIR_DENSE = replace(PAIR_LINEAR, hidden=(36, 210, 128))
PAIR_CONV = replace(PAIR_LINEAR, channels=(32, 64), hidden=(128,))

# Hyperparameter grids for the depth and optimizer searches.
DEPTHS = ((), (10,), (100, 50), (100, 10, 10), (100, 10, 10, 10), (100, 10, 10, 10, 10))
OPTIMIZERS = (MomentumSGD(0.1), MomentumSGD(0.3), Adam(0.85, 0.99), Adam(0.9, 0.99))
DEPTH_NAMES = tuple(",".join(map(str, hidden)) for hidden in DEPTHS)
OPTIMIZER_NAMES = tuple(map(str, OPTIMIZERS))

# Step sizes by dataset. The depth search does not scale the mail features, so it needs a very small step size.
DEPTH_SEARCH_STEPS = {"digits": StepSize(0.015), "mail": StepSize(0.0001)}
OPTIMIZER_SEARCH_STEPS = {"digits": StepSize(0.02, 0.01), "mail": StepSize(0.03, 0.01)}


def parse_depth(spec: str) -> tuple[int, ...]:
    """Parse a string such as '100,50' into hidden layer sizes. An empty string denotes a linear model."""
    return tuple(int(units) for units in spec.split(",") if units)


def depth_grid(
    step: StepSize,
    depths: Iterable[Sequence[int]] = DEPTHS,
    batch_size: int = 20,
    epochs: int = 100,
) -> tuple[TrainingConfig, ...]:
    """Build one training configuration per hidden layer architecture."""
    return tuple(
        TrainingConfig(tuple(hidden), step, batch_size, epochs, logit_per_class=True)
        for hidden in depths
    )


def optimizer_grid(
    step: StepSize,
    optimizers: Iterable[Optimizer] = OPTIMIZERS,
    hidden: Sequence[int] = (50, 10),
    batch_size: int = 20,
    epochs: int = 100,
) -> tuple[TrainingConfig, ...]:
    """Build one training configuration per optimizer for a fixed architecture."""
    return tuple(
        TrainingConfig(
            tuple(hidden), step, batch_size, epochs, opt, logit_per_class=True
        )
        for opt in optimizers
    )
