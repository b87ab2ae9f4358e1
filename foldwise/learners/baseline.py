"""The baseline that every other learner should outperform."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import functions as F

from foldwise.dataset import DataSet
from foldwise.functions.numeric import constant_array
from foldwise.learners.base import Fitted, Learner, held_out_rows
from foldwise.learners.models import ConstantModel
from foldwise.training.progress import NO_CHECKPOINT, CheckpointConfig


@dataclass(frozen=True)
class Featureless(Learner):
    """Baseline that ignores the features and predicts the majority training class (lowest on ties) or the mean target.

    For binary classification, ``score`` is the fraction of training rows in class 1.
    """

    def fit_folds(
        self,
        data: DataSet,
        folds: Sequence[int],
        progress: CheckpointConfig = NO_CHECKPOINT,
    ) -> Fitted:
        agg_exprs = []
        for labels in (F.when(F.col("fold") != fold, F.col("label")) for fold in folds):
            agg_exprs.append(
                F.struct(
                    F.avg(labels) if data.n_classes is None else F.mode(labels, True),
                    F.avg(labels),
                )
            )
        fold_stats = zip(folds, data.rows.agg(*agg_exprs).first())
        models = {
            fold: ConstantModel(value, data.n_classes, mean)
            for fold, (value, mean) in fold_stats
        }
        fold_outputs = [model.outputs() for model in models.values()]
        position = F.array_position(constant_array(folds, "int"), F.col("fold")).cast(
            "int"
        )
        output_cols = {
            name: F.element_at(
                F.array(*(outputs[name] for outputs in fold_outputs)), position
            )
            for name in fold_outputs[0]
        }
        return Fitted(models, held_out_rows(data, folds).withColumns(output_cols))
