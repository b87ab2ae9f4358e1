"""Shared steps for the training jobs."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame

from foldwise.dataset import DataSet, config_digest
from foldwise.learners import Fitted, Learner
from foldwise.operators.folds import OUTER_FOLDS, NestedDataSet, assign_nested_folds
from foldwise.operators.reshape import union_with_tag
from foldwise.session import run_concurrently
from foldwise.sources.models import is_current, load_model, save_models
from foldwise.sources.store import Outputs
from foldwise.training.progress import CheckpointConfig


class Stored(NamedTuple):
    """Fit results per data set, and the learner's reports tagged with a ``data_set`` column."""

    fits: dict[str, Fitted]
    reports: dict[str, DataFrame]


def fit_and_store(outputs: Outputs, learner: Learner, *data_sets: DataSet) -> Stored:
    """Tune and fit on all rows of each data set. Saves the reports, and each model under its data set's name."""
    actions = [
        partial(
            learner.fit,
            data_set,
            CheckpointConfig(outputs.within(f"training/{data_set.name}")),
        )
        for data_set in data_sets
    ]
    fits = {
        data_set.name: fitted
        for data_set, fitted in zip(data_sets, run_concurrently(outputs.spark, actions))
    }
    reports = {
        report_name: union_with_tag(
            {
                name: fitted.reports[report_name].drop("fold")
                for name, fitted in fits.items()
            },
            "data_set",
        )
        for report_name in fits[data_sets[0].name].reports
    }
    models = {name: fitted.model for name, fitted in fits.items()}
    save_models(outputs, models, reports, _training_fingerprint(learner, *data_sets))
    return Stored(fits, reports)


def _training_fingerprint(learner: Learner, *data_sets: DataSet) -> str:
    return config_digest(
        learner, [(data_set.name, data_set.fingerprint) for data_set in data_sets]
    )


def load_or_fit_model(outputs: Outputs, learner: Learner, data_set: DataSet) -> Model:
    """Load a data set's saved model, fitting it first if it is missing or the data or config has changed."""
    if not is_current(outputs, _training_fingerprint(learner, data_set)):
        fit_and_store(outputs, learner, data_set)
    return load_model(outputs, data_set.name)


def load_or_fit_fold_models(
    outputs: Outputs, learner: Learner, data_set: NestedDataSet
) -> dict[int, Model]:
    """Like :func:`load_or_fit_model`, but with one model per held-out fold. Reports are saved with the models."""
    fingerprint = _training_fingerprint(learner, data_set)
    if not is_current(outputs, fingerprint):
        fitted = learner.fit_folds(
            data_set, data_set.folds, CheckpointConfig(outputs.within("training"))
        )
        models = {f"fold_{fold}": model for fold, model in fitted.models.items()}
        save_models(outputs, models, fitted.reports, fingerprint)
    return {fold: load_model(outputs, f"fold_{fold}") for fold in data_set.folds}


def cross_predict_and_store(
    outputs: Outputs, learner: Learner, data_set: DataSet
) -> DataFrame:
    """Return out-of-fold predictions over three folds. Saves the reports, and the models as ``fold_0`` etc."""
    checkpoint_config = CheckpointConfig(outputs.within(f"training/{data_set.name}"))
    nested_data_set = assign_nested_folds(
        data_set, OUTER_FOLDS.validation_folds, [learner.inner], OUTER_FOLDS
    )
    fitted = learner.fit_folds(
        nested_data_set, nested_data_set.folds, checkpoint_config
    )
    save_models(
        outputs,
        {f"fold_{fold}": model for fold, model in fitted.models.items()},
        fitted.reports,
    )
    return fitted.predictions
