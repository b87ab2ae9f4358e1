"""Aggregate nearest neighbours into predictions. All functions reuse the partitioning of the neighbour join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.scores import threshold_class
from foldwise.operators.points import QUERY_COLUMNS, QUERY_KEY


def majority_vote(neighbors: DataFrame) -> DataFrame:
    """Return each query's most frequent neighbour class as ``prediction``, with its ``votes``. The lowest class wins ties."""
    vote_counts = neighbors.groupBy(*QUERY_COLUMNS, "neighbor_label").agg(
        F.count("neighbor_label").alias("votes")
    )
    return vote_counts.groupBy(*QUERY_COLUMNS).agg(
        F.min_by("neighbor_label", F.struct(-F.col("votes"), "neighbor_label"))
        .cast("int")
        .alias("prediction"),
        F.nullif(F.max("votes"), F.lit(0)).cast("int").alias("votes"),
    )


def mean_label(neighbors: DataFrame) -> DataFrame:
    """Return the mean label of each query's neighbours as ``prediction``."""
    return neighbors.groupBy(*QUERY_COLUMNS).agg(
        F.avg("neighbor_label").alias("prediction")
    )


def predict_from_neighbors(neighbors: DataFrame, n_classes: int | None) -> DataFrame:
    """Compute each query's ``prediction`` by mean or majority vote. Binary tasks add ``score``, the class 1 fraction."""
    if n_classes is None:
        return mean_label(neighbors)
    if n_classes > 2:
        return majority_vote(neighbors).drop("votes")
    scores = mean_label(neighbors).withColumnRenamed("prediction", "score")
    return scores.withColumn("prediction", threshold_class(F.col("score"), 0.5))


def predictions_by_k(
    neighbors: DataFrame, max_k: int, n_classes: int | None
) -> DataFrame:
    """Compute each query's ``prediction`` for every ``k`` up to ``max_k``, using cumulative votes over a single join.

    For regression the prediction is the mean label. A query with fewer than k neighbours uses all of them.
    """
    rank = F.col("neighbor_rank")
    label = F.col("neighbor_label")
    rank_window = Window.partitionBy(*QUERY_KEY).orderBy(rank)
    cumulative_window = rank_window.rowsBetween(Window.unboundedPreceding, 0)
    if n_classes is None:
        prediction = F.avg(label).over(cumulative_window)
    elif n_classes == 2:
        prediction = threshold_class(F.avg(label).over(cumulative_window), 0.5)
    else:
        class_window = Window.partitionBy(*QUERY_KEY, label).orderBy(rank)
        neighbors = neighbors.withColumn("_votes", F.row_number().over(class_window))
        prediction = (
            F.min_by(label, F.struct(-F.col("_votes"), label))
            .over(cumulative_window)
            .cast("int")
        )
    last_k = F.lead(rank, 1, max_k + 1).over(rank_window) - 1
    predictions = neighbors.select(
        *QUERY_COLUMNS, rank, prediction.alias("prediction"), last_k.alias("_last_k")
    )
    return predictions.select(
        *QUERY_COLUMNS,
        F.explode(F.sequence(rank, F.col("_last_k"))).alias("k"),
        "prediction",
    )
