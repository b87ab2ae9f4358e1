"""Linear learners: penalised logistic regression, gradient descent with early stopping, and the lasso."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

from foldwise.dataset import DataSet
from foldwise.functions.numeric import SCORE_DECIMALS
from foldwise.learners.base import Fitted, Learner, score_held_out_rows
from foldwise.learners.models import NetworkModel
from foldwise.learners.search import (
    LossCurves,
    InnerFoldScores,
    inner_scores,
    loss_curves,
)
from foldwise.operators.folds import (
    Contiguous,
    FoldScheme,
    Holdout,
    Stratified,
    assign_nested_folds,
)
from foldwise.operators.scaling import POPULATION, SAMPLE, fit_fold_scalings
from foldwise.training import lasso
from foldwise.training.descent import Path, descend, path_losses
from foldwise.training.penalised import PenalisedSolver
from foldwise.training.progress import NO_CHECKPOINT, CheckpointConfig
from foldwise.training.shards import ShardedTable, Split


@dataclass(frozen=True)
class PenalisedLogistic(Learner):
    """Logistic regression, binary or multinomial, on scaled features with a tuned L2 penalty.

    Selects the inverse regularisation strength from ``cs`` by mean accuracy over ``inner`` folds.
    Every fit runs to convergence.
    """

    inner: FoldScheme = Stratified(5)
    cs: Sequence[float] = tuple(10 ** (-4 + 8 * i / 9) for i in range(10))

    def fit_folds(
        self,
        data: DataSet,
        folds: Sequence[int],
        progress: CheckpointConfig = NO_CHECKPOINT,
    ) -> Fitted:
        if data.n_classes is None:
            raise ValueError(f"'{data.name}' has no classes")
        inner_folds = self.inner.validation_folds
        with ShardedTable(data, folds, self.inner, POPULATION) as table:
            solver = PenalisedSolver(table, folds)
            fits = {
                (fold, inner_fold, c): solver.new_fit(Split(fold, inner_fold), c)
                for fold, inner_fold, c in product(folds, inner_folds, self.cs)
            }
            solver.minimise(list(fits.values()))
            accuracies = solver.validation_accuracies(list(fits.values())).reshape(
                len(folds), len(inner_folds), -1
            )
            scores = {
                fold: InnerFoldScores(self.cs, fold_accuracies.T, decimals=None)
                for fold, fold_accuracies in zip(folds, accuracies)
            }

            refits = {}
            for fold in folds:
                c = self.cs[scores[fold].best]
                warm_start = np.mean(
                    [fits[fold, inner_fold, c].point for inner_fold in inner_folds],
                    axis=0,
                )
                refits[fold] = solver.new_fit(Split(fold), c, warm_start)
            solver.minimise(list(refits.values()))

        models = {
            fold: NetworkModel.linear(
                *solver.weights_and_intercepts(fit),
                data.n_classes,
                table.scalings[fold],
            )
            for fold, fit in refits.items()
        }
        best_params = {fold: {"c": fit.c} for fold, fit in refits.items()}
        reports = {"inner_scores": inner_scores(data.spark, scores)}
        return Fitted(
            models, score_held_out_rows(table.data, models), best_params, reports
        )


@dataclass(frozen=True)
class LogisticDescent(Learner):
    """Gradient descent on the summed logistic loss of scaled features, with early stopping on a holdout set.

    The refit's optimisation path does not depend on the stopping iteration, so it is computed in the same passes.
    """

    n_steps: int = 2000
    max_step_size: float = 0.0001
    inner: FoldScheme = Holdout()

    def path(self, table: ShardedTable, split: Split) -> Path:
        """Create a descent path. The summed gradient grows with the row count, so the step size shrinks for stability."""
        step_size = min(self.max_step_size, 0.5 / max(table.sizes(split)[0], 1))
        return Path(table.width, split, step_size, self.n_steps)

    def fit_folds(
        self,
        data: DataSet,
        folds: Sequence[int],
        progress: CheckpointConfig = NO_CHECKPOINT,
    ) -> Fitted:
        if data.n_classes != 2:
            raise ValueError(f"'{data.name}' does not have two classes")
        inner_folds = self.inner.validation_folds
        with ShardedTable(data, folds, self.inner, SAMPLE) as table:
            tuning_paths = [
                self.path(table, Split(fold, inner_fold))
                for fold in folds
                for inner_fold in inner_folds
            ]
            refits = {fold: self.path(table, Split(fold)) for fold in folds}
            descend(table, [*tuning_paths, *refits.values()], progress)
            losses = {
                path.split: curve
                for path, curve in zip(tuning_paths, path_losses(table, tuning_paths))
            }

        models, best_params, curves = {}, {}, {}
        for fold, refit in refits.items():
            splits = {inner_fold: Split(fold, inner_fold) for inner_fold in inner_folds}
            curve = LossCurves(
                {inner_fold: losses[split] for inner_fold, split in splits.items()},
                {
                    inner_fold: table.sizes(split)
                    for inner_fold, split in splits.items()
                },
                SCORE_DECIMALS,
            )
            models[fold] = NetworkModel.linear(
                refit.points[[curve.best_epoch]], np.zeros(1), 2, table.scalings[fold]
            )
            best_params[fold] = {
                "best_iteration": curve.best_epoch,
                "validation_loss": curve.validation_loss,
            }
            curves[fold] = [curve]
        reports = {"loss_curves": loss_curves(data.spark, curves)}
        return Fitted(
            models, score_held_out_rows(table.data, models), best_params, reports
        )


@dataclass(frozen=True)
class FixedDescent(Learner):
    """:class:`LogisticDescent` without early stopping: runs all ``n_steps`` on the full training set."""

    n_steps: int = LogisticDescent.n_steps

    def fit_folds(
        self,
        data: DataSet,
        folds: Sequence[int],
        progress: CheckpointConfig = NO_CHECKPOINT,
    ) -> Fitted:
        if data.n_classes != 2:
            raise ValueError(f"'{data.name}' does not have two classes")
        with ShardedTable(data, folds, scale=SAMPLE) as table:
            paths = {
                fold: LogisticDescent(self.n_steps).path(table, Split(fold))
                for fold in folds
            }
            descend(table, list(paths.values()), progress)
        models = {
            fold: NetworkModel.linear(
                path.points[-1:], np.zeros(1), 2, table.scalings[fold]
            )
            for fold, path in paths.items()
        }
        return Fitted(models, score_held_out_rows(table.data, models))


@dataclass(frozen=True)
class Lasso(Learner):
    """L1-penalised least squares, with the penalty chosen by mean squared error over ``inner`` folds.

    Candidate alphas are log-spaced from the smallest that zeroes every weight down to ``1 / span`` of that value.
    """

    inner: FoldScheme = Contiguous(2)
    n_alphas: int = 100
    span: float = 1000.0
    scale: int | None = None

    def fit_folds(
        self,
        data: DataSet,
        folds: Sequence[int],
        progress: CheckpointConfig = NO_CHECKPOINT,
    ) -> Fitted:
        data = assign_nested_folds(data, folds, [self.inner])
        scalings = fit_fold_scalings(data, folds, self.scale)
        nested = data.by_scheme(self.inner)
        models, scores = {}, {}
        for fold, inner_moments in lasso.second_moments(
            nested, data.width, scalings, self.inner.k
        ).items():
            total_moments = inner_moments.sum(axis=0)
            alphas = lasso.largest_useful_alpha(
                total_moments
            ) * self.span ** -np.linspace(0, 1, self.n_alphas)
            errors = [
                lasso.mean_squared_errors(
                    val_moments, lasso.lasso_path(total_moments - val_moments, alphas)
                )
                for val_moments in inner_moments[list(self.inner.validation_folds)]
            ]
            scores[fold] = InnerFoldScores(
                alphas, np.transpose(errors), higher_is_better=False, decimals=None
            )
            refit = lasso.lasso_path(total_moments, alphas[[scores[fold].best]])
            models[fold] = NetworkModel.linear(
                refit[:, 1:], refit[:, 0], None, scalings[fold]
            )
        best_params = {
            fold: {"alpha": float(search.settings[search.best])}
            for fold, search in scores.items()
        }
        return Fitted(
            models,
            score_held_out_rows(data, models),
            best_params,
            {"inner_scores": inner_scores(data.spark, scores)},
        )
