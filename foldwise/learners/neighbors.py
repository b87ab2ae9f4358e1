"""k-nearest neighbors with k tuned by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.dataset import DataSet
from foldwise.functions.numeric import constant_array
from foldwise.learners.base import Fitted, Learner
from foldwise.learners.models import NeighborModel
from foldwise.learners.search import InnerFoldScores, inner_scores
from foldwise.operators.folds import (
    TEST,
    FoldScheme,
    Stratified,
    assign_nested_folds,
    explode_outer_folds,
)
from foldwise.operators.metrics import compute_tuning_score
from foldwise.operators.neighbors import nearest_neighbors
from foldwise.operators.points import QUERY_KEY
from foldwise.operators.scaling import fit_fold_scalings, scale_by_fold
from foldwise.operators.votes import predict_from_neighbors, predictions_by_k
from foldwise.training.progress import NO_CHECKPOINT, CheckpointConfig


def _search_role(fold: Column, inner_fold: Column) -> Column:
    return F.struct(
        fold.alias("search"),
        inner_fold.alias("part"),
        (inner_fold != TEST).alias("is_candidate"),
    )


@dataclass(frozen=True)
class NearestNeighbors(Learner):
    """Selects k from ``ks`` by mean accuracy or R-squared over the ``inner`` folds, taking the first on ties.

    A single neighbor join at the largest k is reused for every k, every inner fold and the test rows. ``scale``
    selects the type of standard deviation used for feature scaling. ``recall`` enables approximate search, both
    here and in the fitted models. Unscaled features are identical across outer folds, so without scaling each
    row enters the join only once.
    """

    ks: Sequence[int] = range(1, 21)
    inner: FoldScheme = Stratified(5)
    scale: int | None = None
    recall: float | None = None

    def __post_init__(self) -> None:
        if not self.ks or min(self.ks) < 1:
            raise ValueError("need one or more numbers of neighbours, each at least 1")

    def fit_folds(
        self,
        data: DataSet,
        folds: Sequence[int],
        checkpoint: CheckpointConfig = NO_CHECKPOINT,
    ) -> Fitted:
        data = assign_nested_folds(data, folds, [self.inner])
        scalings = fit_fold_scalings(data, folds, self.scale)
        df = data.by_scheme(self.inner)
        if self.scale is None:
            roles = F.array(
                *(
                    _search_role(F.lit(fold), F.get("inner_folds", i))
                    for i, fold in enumerate(folds)
                )
            )
            points = df.select("row_id", "label", "features", roles.alias("roles"))
        else:
            exploded_df = explode_outer_folds(df, folds).withColumn(
                "role", _search_role(F.col("fold"), F.col("inner_fold"))
            )
            points = exploded_df.select(
                "row_id", "label", scale_by_fold(scalings).alias("features"), "role.*"
            )
        neighbors = nearest_neighbors(points, data.width, max(self.ks), self.recall)
        scores = self._scores(neighbors, folds, data.n_classes)
        best_k = {fold: self.ks[scores[fold].best] for fold in folds}

        best_k_map = F.map_from_arrays(
            constant_array(folds, "int"), constant_array(best_k.values(), "int")
        )
        test_neighbors = neighbors.filter(
            (F.col("part") == TEST)
            & (F.col("neighbor_rank") <= best_k_map[F.col("search")])
        )
        models = {
            fold: NeighborModel(data, k, scalings[fold], self.recall, fold)
            for fold, k in best_k.items()
        }
        predictions = predict_from_neighbors(test_neighbors, data.n_classes)
        return Fitted(
            models,
            predictions.select(
                "row_id",
                F.col("search").alias("fold"),
                *predictions.drop(*QUERY_KEY).columns,
            ),
            {fold: {"k": k} for fold, k in best_k.items()},
            {"inner_scores": inner_scores(data.spark, scores)},
        )

    def _scores(
        self, neighbors: DataFrame, folds: Sequence[int], n_classes: int | None
    ) -> dict[int, InnerFoldScores]:
        validation_df = neighbors.filter(
            F.col("part").isin(*self.inner.validation_folds)
        )
        predictions = predictions_by_k(validation_df, max(self.ks), n_classes)
        scores_by_fold = {
            fold: np.full((max(self.ks) + 1, self.inner.k), np.nan) for fold in folds
        }
        for fold, k, inner_fold, score in compute_tuning_score(
            predictions, ["search", "k", "part"], n_classes
        ).collect():
            scores_by_fold[fold][k, inner_fold] = score
        return {
            fold: InnerFoldScores(self.ks, scores[list(self.ks)])
            for fold, scores in scores_by_fold.items()
        }
