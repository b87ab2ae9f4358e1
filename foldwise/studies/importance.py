"""Permutation importance: how much held-out predictions degrade when one feature is shuffled (Breiman, 2001).

Within each fold, every row takes the shuffled value from the next row (its donor) in a single random ordering. One
join therefore supplies the donor values for all features, and one pass scores every feature with every model. That
pass emits only partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import to_matrix, to_vector
from foldwise.dataset import DataSet
from foldwise.learners.models import NetworkModel
from foldwise.operators.ranking import shuffled_order, with_ranks
from foldwise.session import checkpoint, partition_count
from foldwise.training.losses import select_loss, predicted_class
from foldwise.workers import broadcast, settle_worker

# Models keyed by algorithm, then by held-out fold.
FoldModels = Mapping[str, Mapping[int, NetworkModel]]

_METRICS = ("loss", "accuracy", "shuffled_loss", "shuffled_accuracy")
IMPORTANCE_SCHEMA = ", ".join(
    ["algorithm string", "feature_no int", *(f"{name} double" for name in _METRICS)]
)


def _add_donor_features(data: DataSet, folds: Sequence[int], seed: int) -> DataFrame:
    """Add a ``donor`` column with the features of the next row in the same fold, wrapping around at the end."""
    fold_filters = {f"_rank_{i}": F.col("fold") == fold for i, fold in enumerate(folds)}
    ranked_df, fold_sizes = with_ranks(
        data.rows, shuffled_order(data.rows, seed), fold_filters
    )
    prev_rank = F.coalesce(
        *(
            F.pmod(F.col(name) - 1, F.lit(max(size, 1)))
            for name, size in fold_sizes.items()
        )
    )
    recipients_df = ranked_df.select(
        "fold", F.coalesce(*fold_filters).alias("place"), "features", "label"
    )
    donors_df = ranked_df.select(
        "fold", prev_rank.alias("place"), F.col("features").alias("donor")
    )
    repartitioned_df = recipients_df.repartition(
        partition_count(ranked_df), "fold", "place"
    )
    return repartitioned_df.join(donors_df.hint("merge"), ["fold", "place"]).drop(
        "place"
    )


def _evaluate_model(
    model: NetworkModel, scaled_features: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the total loss and the number of correct predictions."""
    loss, _ = select_loss(model.n_classes, model.network.n_outputs > 1)
    outputs = model.network.outputs(model.weights, scaled_features)
    return loss.value(outputs, labels).sum(), np.count_nonzero(
        predicted_class(outputs) == labels
    )


def _sum_metrics(model: NetworkModel, batch: pa.RecordBatch) -> np.ndarray:
    """Return one row per feature: the sums of ``_METRICS`` over the batch, followed by the row count."""
    original, donors = (
        to_matrix(batch[name], model.network.width) for name in ("features", "donor")
    )
    if model.scaling is not None:
        original = model.scaling.of_matrix(original)
        donors = model.scaling.of_matrix(donors)
    permuted = original.copy()
    labels = to_vector(batch["label"]).astype(np.float64)
    shuffled_sums = []
    for feature in range(model.network.width):
        permuted[:, feature] = donors[:, feature]
        shuffled_sums.append(_evaluate_model(model, permuted, labels))
        permuted[:, feature] = original[:, feature]
    baseline_sums = _evaluate_model(model, permuted, labels)
    return np.array([(*baseline_sums, *sums, len(batch)) for sums in shuffled_sums])


def _measure(
    models: Broadcast[FoldModels], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    settle_worker()
    for batch in batches:
        folds = to_vector(batch["fold"])
        for algorithm, fold in product(models.value, np.unique(folds)):
            sums = _sum_metrics(
                models.value[algorithm][fold], batch.filter(folds == fold)
            )
            keys = [[algorithm] * len(sums), np.arange(len(sums), dtype=np.int32)]
            yield pa.record_batch(
                [*keys, *sums.T], ["algorithm", "feature_no", *_METRICS, "n_rows"]
            )


def permutation_importance(data: DataSet, models: FoldModels, seed: int) -> DataFrame:
    """Score each row with the models for its ``fold``, both unchanged and with each feature shuffled in turn.

    Returns the mean ``loss`` and ``accuracy`` per ``algorithm`` and ``feature_no``, along with their ``shuffled_``
    counterparts. The loss function is the one used in training. Accuracies are null for regression.
    """
    folds = sorted(
        {fold for models_by_fold in models.values() for fold in models_by_fold}
    )
    means = {name: F.sum(name) / F.sum("n_rows") for name in _METRICS}
    if data.n_classes is None:
        means |= dict.fromkeys(
            ("accuracy", "shuffled_accuracy"), F.lit(None).cast("double")
        )
    with broadcast(data.spark, models) as models_bc:
        sums_df = _add_donor_features(data, folds, seed).mapInArrow(
            partial(_measure, models_bc), f"{IMPORTANCE_SCHEMA}, n_rows double"
        )
        by_feature = sums_df.groupBy("algorithm", "feature_no")
        return checkpoint(
            by_feature.agg(*(mean.alias(name) for name, mean in means.items()))
        )
