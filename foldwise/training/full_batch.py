"""Full-batch training, with one update over the whole table per epoch.

Shards only sum gradients, so the result is the same on any cluster, up to floating-point summation order.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np

from foldwise.training.losses import Loss
from foldwise.training.network import ROWS_PER_CHUNK, Network
from foldwise.training.progress import NO_CHECKPOINT, CheckpointConfig
from foldwise.training.shards import Shard, ShardedTable, Split, Sums, with_size_hint
from foldwise.training.updates import Optimizer, StepSize


@dataclass
class TrainingResult:
    """Training state. Row e of ``losses`` holds the mean subtrain and validation loss after the update in epoch e."""

    SAVED = ("weights", "memory", "losses", "epochs_run")

    weights: np.ndarray
    memory: np.ndarray
    losses: np.ndarray
    epochs_run: int = 0


def _compute_losses_and_gradient(
    network: Network, loss: Loss, weights: np.ndarray, split: Split, shard: Shard
) -> Sums:
    features, (subtrain, validation) = shard.features(split.fold), shard.rows(split)
    subtrain_loss = 0.0
    total_gradient = np.zeros_like(weights)
    gradient = np.zeros_like(weights)
    for start in range(0, len(subtrain), ROWS_PER_CHUNK):
        row_indices = subtrain[start : start + ROWS_PER_CHUNK]
        grad_fn = partial(loss.slope, labels=shard.labels[row_indices])
        outputs = network.backward(
            network.parts(weights),
            features[row_indices],
            grad_fn,
            network.parts(gradient),
        )
        subtrain_loss += loss.value(outputs, shard.labels[row_indices]).sum()
        total_gradient += gradient
    validation_loss = loss.value(
        network.outputs(weights, features[validation]), shard.labels[validation]
    ).sum()
    return [np.array([subtrain_loss, validation_loss]), total_gradient]


def train_full_batch(
    table: ShardedTable,
    split: Split,
    network: Network,
    weights: np.ndarray,
    loss: Loss,
    optimizer: Optimizer,
    step_size: StepSize,
    epochs: int,
    progress: CheckpointConfig = NO_CHECKPOINT,
) -> TrainingResult:
    """Minimize the mean subtrain loss, starting from ``weights``. Each pass also evaluates the previous update."""
    state = TrainingResult(
        weights.copy(), np.zeros((optimizer.n_memories, len(weights))), np.empty((0, 2))
    )
    checkpoint_key = (
        table.fingerprint,
        split,
        network,
        zlib.crc32(weights),
        loss,
        optimizer,
        step_size,
        epochs,
    )
    checkpointer = progress.resume([state], checkpoint_key)
    sizes = table.sizes(split)
    while len(state.losses) < epochs:
        aggregator = partial(
            _compute_losses_and_gradient, network, loss, state.weights, split
        )
        loss_sums, gradient = table.sum(
            with_size_hint(aggregator, state.weights.nbytes)
        )
        if state.epochs_run:
            mean_losses = [
                total / size if size else np.nan
                for total, size in zip(loss_sums, sizes)
            ]
            state.losses = np.vstack([state.losses, mean_losses])
        if state.epochs_run < epochs:
            direction = gradient / max(sizes[0], 1)
            optimizer.direction(direction, state.memory, state.epochs_run + 1)
            state.weights = state.weights - step_size.at(state.epochs_run) * direction
            state.epochs_run += 1
        checkpointer.after_pass(is_last=len(state.losses) == epochs)
    return state
