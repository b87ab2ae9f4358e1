"""Convert logged model ``scores`` to predictions and join them with ground-truth labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import is_vector
from foldwise.functions.scores import argmax_class, threshold_class
from foldwise.operators.validation import Task


def prediction_from_scores(scores: Column, n_classes: int | None) -> Column:
    """Derive a prediction from an array holding a regression estimate, a binary logit, or one logit per class.

    Returns null unless the array has the expected length and all its values are finite.
    """
    if n_classes is None:
        return F.when(is_vector(scores, 1), F.get(scores, 0))
    if n_classes == 2:
        return F.when(is_vector(scores, 1), threshold_class(F.get(scores, 0)))
    return F.when(is_vector(scores, n_classes), argmax_class(scores))


def with_predictions(log: DataFrame, tasks: Mapping[str, Task]) -> DataFrame:
    """Add ``prediction`` using the task for each record's ``data_set``. It is null for data sets not in ``tasks``."""
    prediction = F.lit(None).cast("double")
    for name, task in tasks.items():
        task_prediction = prediction_from_scores(F.col("scores"), task.n_classes).cast(
            "double"
        )
        prediction = F.when(F.col("data_set") == name, task_prediction).otherwise(
            prediction
        )
    return log.withColumn("prediction", prediction)


def deduplicate_records(log: DataFrame, *columns: str) -> DataFrame:
    """Drop redelivered records, shuffling only the columns needed downstream."""
    return log.select("log_id", "data_set", "row_id", *columns).distinct()


def with_labels(records: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Join each record with the ``label`` of the row it scored.

    Both sides grow with the data, so neither has a broadcast hint. Both feed the join directly from a shuffle,
    which lets adaptive query execution split partitions skewed by a hot ``row_id``. Records with a null
    ``row_id`` never match, so outer joins salt their join key with ``log_id`` to avoid skew.
    """
    if how == "inner":
        return records.join(labels, ["data_set", "row_id"])
    salted_records = records.withColumn("_key", F.coalesce("row_id", "log_id"))
    label_lookup = labels.select(
        F.col("data_set").alias("_data_set"), F.col("row_id").alias("_row_id"), "label"
    )
    data_set_key = F.when(F.col("row_id").isNotNull(), F.col("data_set"))
    join_condition = (data_set_key == F.col("_data_set")) & (
        F.col("_key") == F.col("_row_id")
    )
    return salted_records.join(label_lookup, join_condition, how).drop(
        "_key", "_data_set", "_row_id"
    )
