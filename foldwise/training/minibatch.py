"""Mini-batch training of many networks at once.

In each Spark pass, every shard runs one epoch of shuffled batches from the same starting weights, and the results are
averaged, weighted by row count (McDonald, Hall and Mann, NAACL 2010). The next pass evaluates the averaged weights on
the full subtrain and validation sets while it runs the next epoch.

Call overhead far outweighs the arithmetic for a small batch, so each task vectorizes its steps across several fits and
shards. They remain independent, and each ends with exactly the weights it would get if trained alone.
"""

from __future__ import annotations

import copy
import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple, TypeVar

import numpy as np

from foldwise.training.dense_steps import Batch, DenseStack
from foldwise.training.losses import SquaredLoss, select_loss, predicted_class
from foldwise.training.network import Network
from foldwise.training.progress import NO_CHECKPOINT, CheckpointConfig
from foldwise.training.shards import (
    Shard,
    ShardedTable,
    Split,
    Sums,
    MultiShardAggregator,
    with_size_hint,
)
from foldwise.training.updates import MomentumSGD, Optimizer, StepSize

log = logging.getLogger(__name__)

T = TypeVar("T")

PRECISION = np.float32

# Maximum number of values in a wave (a group of fits that share passes). Bounds the data a pass sends and collects.
WAVE_VALUES = 1 << 22

# A classifier has collapsed if, after this many epochs, it makes over half as many errors as a majority-class baseline.
GRACE_EPOCHS = 5
RETRY_STEP_FACTOR = 0.5

# Limits how many fits are stacked, so that the working set of a step stays in the CPU cache.
_VALUES_SIDE_BY_SIDE = 1_200_000
# Limits how many shards a task holds at once, by their total number of feature and result values.
_VALUES_AT_ONCE = 1 << 22
# The report rows for one epoch use about as much memory as this many weights.
_VALUES_PER_EPOCH = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. The dataset determines the inputs, outputs and loss.

    ``channels`` adds convolutions before the ``hidden`` dense layers. ``summed`` sums the gradients of a batch
    instead of averaging them. ``logit_per_class`` uses two outputs rather than one for binary classification. A
    fit that diverges or collapses restarts with a smaller step size, up to ``retries`` times. If the run was too
    short to attribute the failure to the step size, each step size is tried twice. If every attempt fails, the one
    with the lowest loss is used.

    All epochs run unless ``patience`` enables early stopping: a fit then stops once its training loss has improved
    by less than ``least_gain`` over that many epochs.
    """

    hidden: tuple[int, ...] = ()
    step: StepSize = StepSize(0.01)
    batch_size: int = 20
    epochs: int = 100
    optimizer: Optimizer = MomentumSGD()
    channels: tuple[int, ...] = ()
    bias: bool = True
    summed: bool = False
    logit_per_class: bool = False
    retries: int = 0
    seed: int = 1
    patience: int | None = None
    least_gain: float = 0.005

    def __post_init__(self) -> None:
        if min(self.batch_size, self.epochs, *self.hidden, *self.channels) < 1:
            raise ValueError(
                "batch size, epochs, units and channels must all be at least 1"
            )

    @property
    def is_plain(self) -> bool:
        """Whether all layers are dense and the optimizer is stateless."""
        return not self.channels and not self.optimizer.n_memories

    def network(self, width: int, n_classes: int | None) -> Network:
        """Build the network for a dataset of the given shape."""
        n_outputs = select_loss(n_classes, self.logit_per_class)[1]
        return Network.of_shape(
            width, (*self.hidden, n_outputs), self.channels, self.bias
        )

    def n_values(self, width: int, n_classes: int | None) -> int:
        """Estimate the number of values one fit stores: weights, optimizer state and training history."""
        n_weights = self.network(width, n_classes).n_weights
        return (
            1 + self.optimizer.n_memories
        ) * n_weights + _VALUES_PER_EPOCH * self.epochs


class Fit:
    """The training state of one network on one split.

    Row e of ``losses`` holds the mean subtrain and validation loss after e + 1 epochs. ``latest`` holds the
    weights after ``epochs_run`` epochs, and ``weights`` holds those to use if training stopped now. The ``spare``
    fields hold the best failed attempt as a fallback.
    """

    SAVED = (
        *(
            "attempt",
            "step_factor",
            "epochs_run",
            "weights",
            "latest",
            "memory",
            "losses",
            "is_done",
        ),
        *("spare_step_factor", "spare_weights", "spare_losses"),
    )

    def __init__(
        self,
        table: ShardedTable,
        recipe: TrainingConfig,
        split: Split,
        step_factor: float = 1.0,
    ):
        self.recipe, self.split = recipe, split
        self.loss, _ = select_loss(table.n_classes, recipe.logit_per_class)
        self.network = recipe.network(table.width, table.n_classes)
        self.sizes = table.sizes(split)
        self.spare_step_factor = 1.0
        self.spare_weights = np.empty(0, PRECISION)
        self.spare_losses = np.empty((0, 2))
        self._start(0, step_factor)

    def _start(self, attempt: int, step_factor: float) -> None:
        self.attempt, self.step_factor, self.epochs_run, self.is_done = (
            attempt,
            step_factor,
            0,
            False,
        )
        self.weights = self.latest = self.network.random_weights(self.random()).astype(
            PRECISION
        )
        self.losses = np.empty((0, 2))
        self.memory = np.zeros(
            (self.recipe.optimizer.n_memories, len(self.weights)), PRECISION
        )

    def __getstate__(self) -> dict:
        """Omit ``weights`` and ``spare_weights`` when pickling, since tasks only need ``latest``."""
        return {**vars(self), "weights": None, "spare_weights": None}

    @property
    def has_epochs_left(self) -> bool:
        """Whether the next pass trains. The final pass only evaluates."""
        return self.epochs_run < self.recipe.epochs

    def random(self, *extra_seeds: int) -> np.random.Generator:
        """Return an RNG seeded only by this fit and ``extra_seeds``, so retried tasks and resumed jobs reproduce it."""
        inner_seed = (
            0 if self.split.validation_fold is None else self.split.validation_fold + 2
        )
        return np.random.default_rng(
            [
                self.recipe.seed,
                self.split.fold + 1,
                inner_seed,
                self.attempt,
                *extra_seeds,
            ]
        )

    def step_size(self, epoch: int) -> float:
        return self.recipe.step.at(epoch) * self.step_factor

    def measure(self, subsets: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return the latest subtrain and validation loss sums, then the model and baseline subtrain error counts."""
        totals = np.zeros(4)
        for i, (features, labels) in enumerate(subsets if self.epochs_run else ()):
            if not len(labels):
                continue
            outputs = self.network.outputs(self.latest, features)
            totals[i] = self.loss.value(outputs.astype(np.float64), labels).sum()
            if i == 0 and self.recipe.retries and self.loss != SquaredLoss():
                totals[2] = np.count_nonzero(predicted_class(outputs) != labels)
                totals[3] = len(labels) - np.bincount(labels.astype(int)).max(initial=0)
        return totals

    def absorb(
        self, metrics: np.ndarray, change: np.ndarray, opt_state: np.ndarray
    ) -> None:
        """Apply the results of a pass, which evaluated the latest epoch and then trained the next."""
        if self.epochs_run:
            self._close_epoch(metrics[:2])
            if self._has_failed(*metrics[2:]):
                if self.attempt < self.recipe.retries:
                    self._try_again()
                    return
                if self.is_done and _final_loss(self.spare_losses) < _final_loss(
                    self.losses
                ):
                    self.step_factor, self.weights = (
                        self.spare_step_factor,
                        self.spare_weights,
                    )
                    self.losses, self.epochs_run = self.spare_losses, len(
                        self.spare_losses
                    )
        if not self.is_done:
            self.latest, self.memory, self.epochs_run = (
                self.latest + change,
                opt_state,
                self.epochs_run + 1,
            )

    def is_worth_keeping(self, epoch: int) -> bool:
        """Return whether an evaluated epoch's weights should replace the earlier ones. False if it diverged."""
        return bool(np.isfinite(self.losses[epoch, 0]))

    def _close_epoch(self, loss_sums: np.ndarray) -> None:
        self.losses = np.vstack(
            [self.losses, loss_sums / [size or np.nan for size in self.sizes]]
        )
        subtrain = self.losses[:, 0]
        patience = self.recipe.patience
        if self.is_worth_keeping(len(subtrain) - 1):
            self.weights = self.latest
        gain = (
            subtrain[:-patience].min(initial=np.inf) - subtrain.min()
            if patience
            else np.inf
        )
        self.is_done = bool(
            gain < self.recipe.least_gain
            or not np.isfinite(subtrain[-1])
            or not self.has_epochs_left
        )

    def _try_again(self) -> None:
        if _final_loss(self.losses) < _final_loss(self.spare_losses):
            self.spare_step_factor, self.spare_weights, self.spare_losses = (
                self.step_factor,
                self.weights,
                self.losses,
            )
        is_short_run = len(self.losses) < GRACE_EPOCHS and np.isfinite(
            self.losses[-1, 0]
        )
        reuse_step_size = is_short_run and self.attempt % 2 == 0
        self._start(
            self.attempt + 1,
            self.step_factor * (1 if reuse_step_size else RETRY_STEP_FACTOR),
        )

    def _has_failed(self, n_errors: float, n_baseline_errors: float) -> bool:
        grace_period_over = self.is_done or len(self.losses) >= GRACE_EPOCHS
        return not np.isfinite(self.losses[-1, 0]) or (
            grace_period_over and n_errors > n_baseline_errors / 2
        )


def _final_loss(losses: np.ndarray) -> float:
    """Return an attempt's last finite subtrain loss, or infinity if there is none."""
    return np.append(np.inf, losses[np.isfinite(losses[:, 0]), 0])[-1]


class _ShardEpoch(NamedTuple):
    """One epoch of one fit on the shard at index ``place``. ``order`` holds the row indices in training order."""

    fit: Fit
    place: int
    order: np.ndarray


def _count_batches(turns: Sequence[_ShardEpoch]) -> np.ndarray:
    return np.array(
        [math.ceil(len(epoch.order) / epoch.fit.recipe.batch_size) for epoch in turns]
    )


def _iter_batch_groups(
    turns: Sequence[_ShardEpoch], labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray, list[Batch]]]:
    """Yield batch groups as (number of active shard epochs, scalar or column of step sizes, batches)."""
    recipe = turns[0].fit.recipe
    loss = turns[0].fit.loss
    n_batches = _count_batches(turns)

    def compute_loss_grad(batch_idx: int, outputs: np.ndarray) -> np.ndarray:
        return (
            loss.slope(outputs, labels[batch_idx, : len(outputs)])
            * row_weights[batch_idx, : len(outputs)]
        )

    padded = np.full((len(turns), n_batches[0] * recipe.batch_size), -1)
    for padded_order, epoch in zip(padded, turns):
        padded_order[: len(epoch.order)] = epoch.order
    row_indices = (
        padded.reshape(len(turns), n_batches[0], recipe.batch_size)
        .swapaxes(0, 1)
        .copy()
    )
    valid_mask, labels = row_indices >= 0, labels[row_indices].astype(PRECISION)
    divisors = (
        1 if recipe.summed else np.maximum(valid_mask.sum(axis=2, keepdims=True), 1)
    )
    row_weights = (valid_mask / divisors).astype(PRECISION)[..., None]
    steps = np.array(
        [[epoch.fit.step_size(epoch.fit.epochs_run)] for epoch in turns], PRECISION
    )
    all_steps_equal = not np.ptp(steps)

    for start, end in pairwise(np.union1d(0, n_batches)):
        n_active = np.count_nonzero(n_batches > start)
        batches = [
            (row_indices[i, :n_active], partial(compute_loss_grad, i))
            for i in range(start, end)
        ]
        yield n_active, steps[0, 0] if all_steps_equal else steps[:n_active], batches


def _run_epoch(turns: Sequence[_ShardEpoch], features: np.ndarray, labels: np.ndarray):
    """Run a stack of shard epochs that share a config, and return the weights and optimizer state of each.

    ``turns`` must be sorted longest first. The last row of ``features`` and ``labels`` is all zeros and pads the
    final batch of each shard epoch.
    """
    fits = [epoch.fit for epoch in turns]
    recipe, network = fits[0].recipe, fits[0].network
    all_weights = np.stack([fit.latest for fit in fits])
    all_states = np.stack([fit.memory for fit in fits], axis=1)
    all_gradients = np.zeros_like(all_weights)
    prior_updates = (_count_batches(turns) * [fit.epochs_run for fit in fits]).astype(
        PRECISION
    )[:, None]
    n_updates = 0

    for n_active, steps, batches in _iter_batch_groups(turns, labels):
        weights = all_weights[:n_active]
        opt_state = all_states[:, :n_active]
        gradient = all_gradients[:n_active]
        params = network.parts(weights)
        param_grads = network.parts(gradient)
        for row_indices, grad_fn in batches:
            n_updates += 1
            network.backward(
                params, features.take(row_indices, axis=0), grad_fn, param_grads
            )
            recipe.optimizer.direction(
                gradient, opt_state, prior_updates[:n_active] + n_updates
            )
            gradient *= steps
            weights -= gradient
    return zip(all_weights, all_states.swapaxes(0, 1))


def _run_plain_epoch(
    turns: Sequence[_ShardEpoch], features: np.ndarray, labels: np.ndarray
):
    """Run a faster equivalent of :func:`_run_epoch` for configs where ``is_plain`` is true."""
    fits = [epoch.fit for epoch in turns]
    weights = np.stack([fit.latest for fit in fits])
    stack = DenseStack(fits[0].network, weights, fits[0].recipe.batch_size)
    for n_active, steps, batches in _iter_batch_groups(turns, labels):
        stack.learn(n_active, steps, features, batches)
    stack.copy_to(weights)
    return zip(weights, (fit.memory for fit in fits))


def _get_stack_size(fit: Fit) -> int:
    """Return how many shard epochs with this fit's config to run at once."""
    values_per_batch = fit.recipe.batch_size * sum(
        layer.sizes[0] for layer in fit.network.layers
    )
    n_copies = 1 if fit.recipe.is_plain else 2 + len(fit.memory)
    return max(
        _VALUES_SIDE_BY_SIDE // (n_copies * len(fit.latest) + 2 * values_per_batch), 1
    )


def _stack_split_rows(
    splits: set[Split], shards: Sequence[Shard], columns: Sequence[int] | None = None
):
    """Stack the features and labels used by the splits, once per scaling.

    Also returns the subtrain and validation row indices for each shard and split.
    """
    by_scaling = {}
    indices_by_shard = [{} for _ in shards]
    end = 0
    for shard_idx, shard in enumerate(shards):
        for split in splits:
            by_scaling.setdefault((shard_idx, shard.scalings[split.fold]), []).append(
                split
            )
    capacity = sum(len(shards[shard_idx].labels) for shard_idx, _ in by_scaling) + 1
    width = len(columns) if columns else shards[0].raw_features.shape[1]
    features = np.empty((capacity, width), PRECISION)
    labels = np.empty(capacity)
    for (shard_idx, scaling), split_group in by_scaling.items():
        shard = shards[shard_idx]
        raw, shard_labels, rows = (
            shard.raw_features,
            shard.labels,
            {split: shard.rows(split) for split in split_group},
        )
        if len(split_group) == 1 and scaling is not None:
            used_indices = np.concatenate(rows[split_group[0]])
            raw = raw.take(used_indices, axis=0)
            shard_labels = shard_labels[used_indices]
            rows = {
                split_group[0]: np.split(
                    np.arange(len(used_indices)), [len(rows[split_group[0]][0])]
                )
            }
        start, end, scaled = (
            end,
            end + len(shard_labels),
            raw if scaling is None else scaling.of_matrix(raw),
        )
        features[start:end], labels[start:end] = (
            scaled.take(columns, axis=1) if columns else scaled
        ), shard_labels
        indices_by_shard[shard_idx] |= {
            split: [start + idx for idx in subsets] for split, subsets in rows.items()
        }
    features[end] = labels[end] = 0
    return features[: end + 1], labels[: end + 1], indices_by_shard


def _on_shared_patches(
    fits: Sequence[Fit],
) -> tuple[Sequence[Fit], Sequence[int] | None]:
    """Return copies of the fits that accept precomputed patches, and the patch columns to extract once.

    Returns the original fits and None unless all fits read the same input patches.
    """
    columns, *other_columns = {fit.network.seen_inputs for fit in fits}
    if other_columns or not columns:
        return fits, None
    fit_copies = [copy.copy(fit) for fit in fits]
    for fit in fit_copies:
        fit.network = fit.network.on_seen_inputs
    return fit_copies, columns


def _train_on_shard_group(
    fits: Sequence[Fit],
    fit_groups: Iterable[Sequence[Fit]],
    shards: Sequence[Shard],
    columns: Sequence[int] | None,
) -> list[Sums]:
    features, labels, indices_by_shard = _stack_split_rows(
        {fit.split for fit in fits}, shards, columns
    )
    sums = [{} for _ in shards]
    for shard_sums, indices_by_split in zip(sums, indices_by_shard):
        for split, subset_indices in indices_by_split.items():
            subsets = [
                (features.take(idx, axis=0), labels[idx]) for idx in subset_indices
            ]
            shard_sums |= {
                fit: [fit.measure(subsets), 0, 0] for fit in fits if fit.split == split
            }

    for group in fit_groups:
        shard_epochs = [
            _ShardEpoch(
                fit,
                i,
                fit.random(fit.epochs_run + 1, shard.number).permutation(
                    indices_by_shard[i][fit.split][0]
                ),
            )
            for i, shard in enumerate(shards)
            for fit in group
        ]
        shard_epochs.sort(key=lambda epoch: -len(epoch.order))
        n_stacks = math.ceil(len(shard_epochs) / _get_stack_size(group[0]))
        run_epoch = _run_plain_epoch if group[0].recipe.is_plain else _run_epoch
        for stack in batched(shard_epochs, math.ceil(len(shard_epochs) / n_stacks)):
            for (fit, shard_idx, order), (weights, opt_state) in zip(
                stack, run_epoch(stack, features, labels)
            ):
                row_fraction = len(order) / max(fit.sizes[0], 1)
                sums[shard_idx][fit][1:] = (
                    row_fraction * (weights - fit.latest),
                    row_fraction * opt_state,
                )
    return [[entry for fit in fits for entry in shard_sums[fit]] for shard_sums in sums]


def _visit(fits: Sequence[Fit], shards: Iterator[Shard]) -> Iterator[Sums]:
    """For each shard, yield every fit's metrics, plus its weight delta and optimizer state scaled by row fraction."""
    fits, columns = _on_shared_patches(fits)
    folds = {fit.split.fold for fit in fits}
    n_results = sum(fit.latest.size + fit.memory.size for fit in fits)
    fit_groups: dict[TrainingConfig, list[Fit]] = {}
    for fit in fits:
        if fit.has_epochs_left:
            fit_groups.setdefault(replace(fit.recipe, epochs=1), []).append(fit)
    max_shards = max(
        [1, *(_get_stack_size(group[0]) // len(group) for group in fit_groups.values())]
    )

    def estimate_size(shard: Shard) -> int:
        n_feature_values = (
            len({shard.scalings[fold] for fold in folds}) * shard.raw_features.size
        )
        return max(
            n_feature_values + len(fits) * len(shard.labels) + n_results,
            _VALUES_AT_ONCE // max_shards,
        )

    for shard_group in chunk_by_size(shards, estimate_size, _VALUES_AT_ONCE):
        yield from _train_on_shard_group(
            fits, fit_groups.values(), shard_group, columns
        )


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Split items into consecutive chunks of total size at most ``limit``. An oversized item gets its own chunk."""
    chunk, total = [], 0
    for item in items:
        if chunk and total + size_fn(item) > limit:
            yield chunk
            chunk, total = [], 0
        chunk.append(item)
        total += size_fn(item)
    if chunk:
        yield chunk


def train(
    table: ShardedTable,
    fits: Sequence[Fit],
    progress: CheckpointConfig = NO_CHECKPOINT,
    wave_values: int = WAVE_VALUES,
) -> None:
    """Train the fits to completion, in order. Fits in the same wave share Spark passes but remain independent."""
    for wave in chunk_by_size(
        fits, lambda fit: fit.recipe.n_values(table.width, table.n_classes), wave_values
    ):
        _train_together(table, wave, progress)


def _train_together(
    table: ShardedTable, fits: Sequence[Fit], progress: CheckpointConfig
) -> None:
    checkpoint_key = (
        table.fingerprint,
        table.n_shards,
        [(fit.recipe, fit.split, fit.step_factor) for fit in fits],
    )
    checkpointer = progress.resume(fits, checkpoint_key)
    while active_fits := [fit for fit in fits if not fit.is_done]:
        aggregator = with_size_hint(
            MultiShardAggregator(_visit, active_fits),
            sum(fit.latest.nbytes + fit.memory.nbytes for fit in active_fits),
        )
        with np.errstate(all="ignore"):
            for fit, sums in zip(active_fits, batched(table.sum(aggregator), 3)):
                fit.absorb(*sums)
        checkpointer.after_pass(is_last=all(fit.is_done for fit in fits))
    for fit in fits:
        if not np.isfinite(fit.losses[-1, 0]):
            log.warning(
                "%s diverged on %s in epoch %d",
                fit.recipe,
                fit.split,
                fit.epochs_run - 1,
            )
