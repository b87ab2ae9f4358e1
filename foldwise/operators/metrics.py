"""Evaluation metrics for rows with a ``label`` and a ``prediction``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foldwise.functions.numeric import SCORE_DECIMALS
from foldwise.session import checkpoint, partition_count


def accuracy(predictions: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute ``n_test``, ``n_correct`` and ``accuracy`` per key. Null predictions count as incorrect."""
    counts = predictions.groupBy(*keys).agg(
        F.count("*").alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def compute_regression_metrics(
    predictions: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Compute ``n_test``, ``mse`` and ``r_squared`` per key. R squared is null if all labels are equal."""
    error = F.col("label") - F.col("prediction")
    mse = F.avg(error * error)
    r_squared = F.when(
        F.min("label") < F.max("label"), 1 - F.try_divide(mse, F.var_pop("label"))
    )
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_test"), mse.alias("mse"), r_squared.alias("r_squared")
    )


def compute_tuning_score(
    predictions: DataFrame, keys: Sequence[str], n_classes: int | None
) -> DataFrame:
    """Compute the ``score`` that tuning maximises per key: accuracy for classification, R squared for regression."""
    if n_classes is None:
        return compute_regression_metrics(predictions, keys).select(
            *keys, F.col("r_squared").alias("score")
        )
    return accuracy(predictions, keys).select(*keys, F.col("accuracy").alias("score"))


def mean_loss(rows: DataFrame, keys: Sequence[str], loss: Column) -> DataFrame:
    """Compute ``n_test`` and the mean of a row-wise loss per key."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n_test"), F.avg(loss).alias("loss")
    )


def compute_roc_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC curve per key from ``score`` and a 0/1 ``label``, with one row per distinct score.

    Points are numbered from 0 by descending ``threshold``, and count the rows of each label strictly above it.
    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with ties counting half.

    The points of all curves are range-partitioned. Cumulative sums are computed within each partition, and only one
    row per curve and partition is summed across them, so a curve of any size is distributed over the cluster.
    """
    # Adding zero normalizes -0.0 to 0.0.
    points = scored.groupBy(*keys, (F.col("score") + 0.0).alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("ones"),
        F.count_if(F.col("label") == 0).alias("zeros"),
    )
    partitioned = points.repartitionByRange(
        partition_count(points), *keys, F.desc("threshold")
    )
    range_points = checkpoint(
        partitioned.withColumns({"range": F.spark_partition_id(), "points": F.lit(1)})
    )
    count_cols = ("points", "ones", "zeros")
    curve_window = Window.partitionBy(*keys)

    def exclusive_cumsums(window: WindowSpec, suffix: str) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            f"{name}_{suffix}": F.sum(name).over(running_window) - F.col(name)
            for name in count_cols
        }

    range_points = range_points.withColumns(
        exclusive_cumsums(
            Window.partitionBy(*keys, "range").orderBy(F.desc("threshold")), "above"
        )
    )
    concordant = F.sum(
        F.col("zeros") * (F.col("ones_above") + F.col("ones") / 2)
    ).alias("wins")
    ranges = range_points.groupBy(*keys, "range").agg(
        *(F.sum(name).alias(name) for name in count_cols), concordant
    )
    n_positive = F.sum("ones").over(curve_window)
    n_negative = F.sum("zeros").over(curve_window)
    total_concordant = F.sum(
        F.col("wins") + F.col("ones_earlier").cast("double") * F.col("zeros")
    ).over(curve_window)
    auc = F.try_divide(total_concordant, n_positive.cast("double") * n_negative)
    totals = {"n_positive": n_positive, "n_negative": n_negative, "auc": auc}
    ranges = (
        ranges.withColumns(exclusive_cumsums(curve_window.orderBy("range"), "earlier"))
        .withColumns(totals)
        .drop(*count_cols)
    )
    aliases = zip(count_cols, ("point_no", "true_positives", "false_positives"))
    point_no, *positives = (
        (F.col(f"{name}_earlier") + F.col(f"{name}_above")).alias(alias)
        for name, alias in aliases
    )
    return range_points.join(ranges, [*keys, "range"]).select(
        *keys, point_no, "threshold", *positives, *totals
    )


def rank_algorithms(
    fold_scores: DataFrame,
    experiment_keys: Sequence[str],
    baseline: str = "featureless",
) -> DataFrame:
    """Aggregate the accuracy of each ``algorithm`` across folds, and rank it within its experiment.

    ``folds_won`` counts the folds in which it strictly beats the baseline, and is null for an experiment
    without a baseline. The windows hold one row per algorithm, regardless of how many predictions were scored.
    """
    score = F.col("accuracy")
    baseline_score = F.col("_baseline")
    fold_window = Window.partitionBy(*experiment_keys, "fold")
    experiment_window = Window.partitionBy(*experiment_keys)
    summary = (
        fold_scores.withColumn(
            "_baseline",
            F.max(F.when(F.col("algorithm") == baseline, score)).over(fold_window),
        )
        .groupBy(*experiment_keys, "algorithm")
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg(score).alias("mean_accuracy"),
            F.min(score).alias("min_accuracy"),
            F.max(score).alias("max_accuracy"),
            F.count_if(score > baseline_score).cast("int").alias("folds_won"),
        )
    )
    return summary.withColumns(
        {
            "folds_won": F.when(
                F.max(F.col("algorithm") == baseline).over(experiment_window),
                F.col("folds_won"),
            ),
            "place": F.rank().over(
                experiment_window.orderBy(
                    F.round("mean_accuracy", SCORE_DECIMALS).desc()
                )
            ),
        }
    )
