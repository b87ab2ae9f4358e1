"""Learners for mini-batch training of linear, dense and convolutional networks."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np

from foldwise.dataset import DataSet
from foldwise.learners.base import Fitted, Learner, score_held_out_rows
from foldwise.learners.models import NetworkModel
from foldwise.learners.search import (
    LossCurves,
    finite_or_none,
    finite_argmin,
    loss_curves,
)
from foldwise.operators.folds import INNER_FOLDS, FoldScheme
from foldwise.session import small_frame
from foldwise.training.minibatch import Fit, TrainingConfig, train
from foldwise.training.progress import NO_CHECKPOINT, CheckpointConfig
from foldwise.training.shards import SHARD_ROWS, ShardedTable, Split

TRAINING_LOSS_SCHEMA = "fold int, epoch int, step_size double, loss double"
FITS_SCHEMA = "fold int, attempts int, first_step_size double, epochs int"
CANDIDATES_SCHEMA = (
    "fold int, candidate_no int, hidden_layers int, opt_facet string, subtrain_loss double, "
    "validation_loss double, best_epoch int, is_best boolean"
)


def get_final_models(
    table: ShardedTable, fits: Mapping[int, Fit]
) -> dict[int, NetworkModel]:
    """Build a model from the final weights of each outer fold's fit."""
    return {
        fold: NetworkModel(
            fit.network, fit.weights, table.n_classes, table.scalings[fold]
        )
        for fold, fit in fits.items()
    }


@dataclass(frozen=True)
class PlainNetwork(Learner):
    """Trains a single configuration on the full training set.

    ``scale`` selects the type of standard deviation used for feature scaling. Each epoch averages over shards of
    ``shard_rows`` rows: larger shards make more progress per epoch, while smaller ones increase parallelism.
    Results do not depend on the cluster.
    """

    recipe: TrainingConfig
    scale: int | None = None
    shard_rows: int = SHARD_ROWS

    def fit_folds(
        self,
        data: DataSet,
        folds: Sequence[int],
        checkpoint: CheckpointConfig = NO_CHECKPOINT,
    ) -> Fitted:
        with ShardedTable(
            data, folds, scale=self.scale, shard_rows=self.shard_rows
        ) as table:
            fits = {fold: Fit(table, self.recipe, Split(fold)) for fold in folds}
            train(table, list(fits.values()), checkpoint)
        loss_rows = [
            (fold, epoch, fit.step_size(epoch), finite_or_none(loss))
            for fold, fit in fits.items()
            for epoch, loss in enumerate(fit.losses[:, 0])
        ]
        fit_rows = [
            (fold, fit.attempt + 1, fit.step_size(0), fit.epochs_run)
            for fold, fit in fits.items()
        ]
        reports = {
            "training_loss": small_frame(data.spark, loss_rows, TRAINING_LOSS_SCHEMA),
            "fits": small_frame(data.spark, fit_rows, FITS_SCHEMA),
        }
        models = get_final_models(table, fits)
        selected_params = {
            fold: {"epochs": fit.epochs_run} for fold, fit in fits.items()
        }
        return Fitted(
            models, score_held_out_rows(table.data, models), selected_params, reports
        )


@dataclass(frozen=True)
class EarlyStoppedNetwork(Learner):
    """Selects a configuration and epoch count by mean validation loss over the ``inner`` folds, then refits.

    All candidates share the same inner folds. Ties go to the first candidate and the earliest epoch, and
    candidates with no finite loss rank last. See :class:`PlainNetwork` for ``scale`` and ``shard_rows``.
    Searches with the same ``scale``, ``shard_rows`` and ``inner`` folds can share every pass over the data.
    """

    candidates: Sequence[TrainingConfig]
    inner: FoldScheme = INNER_FOLDS
    scale: int | None = None
    shard_rows: int = SHARD_ROWS

    @property
    def team(self) -> Hashable:
        return type(self), self.inner, self.scale, self.shard_rows

    def fit_folds(
        self,
        data: DataSet,
        folds: Sequence[int],
        checkpoint: CheckpointConfig = NO_CHECKPOINT,
    ) -> Fitted:
        return self.fit_team([self], data, folds, checkpoint)[0]

    @classmethod
    def fit_team(
        cls,
        learners: Sequence[EarlyStoppedNetwork],
        data: DataSet,
        folds: Sequence[int],
        checkpoint: CheckpointConfig = NO_CHECKPOINT,
    ) -> list[Fitted]:
        first = learners[0]
        with ShardedTable(
            data, folds, first.inner, first.scale, first.shard_rows
        ) as table:
            searches = [
                _HyperparameterSearch(
                    table, learner.candidates, folds, first.inner.validation_folds
                )
                for learner in learners
            ]
            train(
                table,
                [fit for search in searches for fit in search.first_fits()],
                checkpoint,
            )
            train(
                table,
                [fit for search in searches for fit in search.choose()],
                checkpoint,
            )
        return [search.outcome() for search in searches]


class _HyperparameterSearch:
    """Tracks the trials of one :class:`EarlyStoppedNetwork` and the refit of each outer fold's best candidate."""

    def __init__(
        self,
        table: ShardedTable,
        candidates: Sequence[TrainingConfig],
        folds: Sequence[int],
        inner_folds: Sequence[int],
    ):
        self._table = table
        self._candidates = candidates
        self._folds = folds
        self._trials = {
            (candidate_idx, fold): [
                Fit(table, config, Split(fold, inner_fold))
                for inner_fold in inner_folds
            ]
            for candidate_idx, config in enumerate(candidates)
            for fold in folds
        }
        # A refit can share data passes with the trials if the best candidate is known up front and the fits run in
        # lockstep. This is worthwhile when the trials account for most of the work.
        refit_in_lockstep = (
            len(candidates) == 1 and not candidates[0].retries and len(inner_folds) > 1
        )
        self._refits = (
            {fold: _LockstepRefit(table, self._trials[0, fold]) for fold in folds}
            if refit_in_lockstep
            else {}
        )
        self._curves, self._winners = {}, {}

    def first_fits(self) -> list[Fit]:
        return [*chain(*self._trials.values()), *self._refits.values()]

    def choose(self) -> list[Fit]:
        """Select each fold's best candidate from the completed trials and return the pending refits."""
        for fold in self._folds:
            self._curves[fold] = [
                get_loss_curves(self._trials[i, fold])
                for i in range(len(self._candidates))
            ]
            self._winners[fold] = finite_argmin(
                np.array([curve.validation_loss for curve in self._curves[fold]])
            )
        if self._refits:
            return []
        for fold, best_idx in self._winners.items():
            min_step_factor = min(
                fit.step_factor for fit in self._trials[best_idx, fold]
            )
            self._refits[fold] = Fit(
                self._table, self._winning_recipe(fold), Split(fold), min_step_factor
            )
        return list(self._refits.values())

    def outcome(self) -> Fitted:
        selected_params, candidate_rows = {}, []
        for fold, best_idx in self._winners.items():
            best_config = self._winning_recipe(fold)
            selected_params[fold] = {
                "candidate_no": best_idx,
                "hidden_layers": len(best_config.hidden),
                "epochs": best_config.epochs,
            }
            candidate_rows += [
                (
                    fold,
                    i,
                    len(config.hidden),
                    str(config.optimizer),
                    *_min_losses(curve),
                    i == best_idx,
                )
                for i, (config, curve) in enumerate(
                    zip(self._candidates, self._curves[fold])
                )
            ]
        reports = {
            "loss_curves": loss_curves(self._table.spark, self._curves),
            "candidates": small_frame(
                self._table.spark, candidate_rows, CANDIDATES_SCHEMA
            ),
        }
        models = get_final_models(self._table, self._refits)
        return Fitted(
            models,
            score_held_out_rows(self._table.data, models),
            selected_params,
            reports,
        )

    def _winning_recipe(self, fold: int) -> TrainingConfig:
        best_idx = self._winners[fold]
        return replace(
            self._candidates[best_idx],
            epochs=self._curves[fold][best_idx].best_epoch + 1,
        )


class _LockstepRefit(Fit):
    """A refit that never runs ahead of the search trials and keeps its own weights from their best epoch."""

    def __init__(self, table: ShardedTable, search: Sequence[Fit]):
        super().__init__(table, search[0].recipe, Split(search[0].split.fold))
        self.search = search

    def is_worth_keeping(self, epoch: int) -> bool:
        return (
            super().is_worth_keeping(epoch)
            and epoch <= get_loss_curves(self.search).best_epoch
        )


def get_loss_curves(fits: Sequence[Fit]) -> LossCurves:
    """Build one candidate's loss curves from its inner-fold fits."""
    losses = {fit.split.validation_fold: fit.losses for fit in fits}
    return LossCurves(losses, {fit.split.validation_fold: fit.sizes for fit in fits})


def _min_losses(curves: LossCurves) -> tuple[float | None, float | None, int | None]:
    """Return the minimum mean subtrain loss, the minimum mean validation loss and the best validation epoch."""
    subtrain_losses = curves.means[:, 0]
    validation_loss = finite_or_none(curves.validation_loss)
    best_epoch = None if validation_loss is None else curves.best_epoch
    return (
        finite_or_none(subtrain_losses[finite_argmin(subtrain_losses)]),
        validation_loss,
        best_epoch,
    )
