"""Base class and shared helpers for learners."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.dataset import DataSet
from foldwise.learners.models import NetworkModel, score_by_key
from foldwise.operators.folds import NO_FOLD, FoldScheme, without_folds
from foldwise.training.progress import NO_CHECKPOINT, CheckpointConfig


@dataclass(frozen=True, eq=False)
class Fitted:
    """The result of fitting a learner, keyed by outer fold.

    ``predictions`` holds the out-of-fold predictions for those folds, with columns ``row_id``, ``fold``, ``label``
    and ``prediction``. ``chosen`` holds the selected hyperparameters, and ``reports`` holds small tables of
    tuning diagnostics.
    """

    models: dict[int, Model]
    predictions: DataFrame
    chosen: dict[int, dict[str, float]] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def model(self) -> Model:
        """The model fitted on the full dataset."""
        return self.models[NO_FOLD]


class Learner(ABC):
    """Base class for algorithms that tune and fit a model on labelled data.

    ``inner`` declares the inner fold scheme, so that folds can be assigned once for all learners. Learners with
    the same ``team`` key can share passes over the data. A learner's ``repr`` must include all of its parameters.
    """

    inner: FoldScheme | None = None
    team: Hashable = None

    @abstractmethod
    def fit_folds(
        self,
        data: DataSet,
        folds: Sequence[int],
        progress: CheckpointConfig = NO_CHECKPOINT,
    ) -> Fitted:
        """Fit one model for each of ``folds``, training on the rows outside that fold."""

    @classmethod
    def fit_team(
        cls,
        learners: Sequence[Learner],
        data: DataSet,
        folds: Sequence[int],
        progress: CheckpointConfig = NO_CHECKPOINT,
    ) -> list[Fitted]:
        """Run :meth:`fit_folds` for each learner in a group with the same ``team`` key."""
        return [learner.fit_folds(data, folds, progress) for learner in learners]

    def fit(self, data: DataSet, progress: CheckpointConfig = NO_CHECKPOINT) -> Fitted:
        """Fit on the full dataset."""
        return self.fit_folds(without_folds(data), [NO_FOLD], progress)


def held_out_rows(data: DataSet, folds: Sequence[int]) -> DataFrame:
    return data.rows.filter(F.col("fold").isin(*folds)).drop("nesting")


def score_held_out_rows(data: DataSet, models: Mapping[int, NetworkModel]) -> DataFrame:
    """Score each held-out fold with its corresponding model."""
    return score_by_key(held_out_rows(data, list(models)), F.col("fold"), models).drop(
        "features"
    )
