"""Jobs that compute metrics, rankings and loss curves from experiment logs.

Log records may arrive late or be duplicated. Every job here counts each record once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import scores
from foldwise.functions.numeric import finite_or_null
from foldwise.operators import contrasts, curves, metrics
from foldwise.operators.predictions import (
    deduplicate_records,
    with_labels,
    with_predictions,
)
from foldwise.operators.reshape import explode_parallel_arrays, parallel_arrays_error
from foldwise.operators.selection import last_row_per_key
from foldwise.session import checkpoint
from foldwise.sources.catalog import (
    CLASSIFICATION_SOURCES,
    REGRESSION_SOURCES,
    SOURCES,
    load_labels,
)
from foldwise.sources.store import Outputs
from foldwise.sources.tables import read_table

__all__ = [
    "algorithm_ranking",
    "align_predictions",
    "best_candidate",
    "best_epoch",
    "confusion_matrices",
    "cross_entropy",
    "explode_curves",
    "learning_curves",
    "logistic_loss",
    "loss_by_depth",
    "optimizer_ranking",
    "paired_algorithm_tests",
    "prediction_accuracy",
    "regression_scores",
    "roc_curves",
]

MODEL = ["run_id", "fold", "algorithm"]
MODEL_AND_DATA_SET = ["run_id", "data_set", "fold", "algorithm"]

# Maps each parallel array column of a curve bundle to its exploded column name.
BUNDLE_ENTRIES = {"set_names": "set_name", "epochs": "epoch", "losses": "loss"}


def filter_valid_records(log_df: DataFrame, data_sets: Sequence[str]) -> DataFrame:
    """Return the given data sets' records that have well-formed scores, adding a ``prediction`` column."""
    tasks = {name: SOURCES[name].task for name in data_sets}
    predictions = with_predictions(
        log_df.filter(F.col("data_set").isin(*data_sets)), tasks
    )
    return predictions.filter(F.col("prediction").isNotNull())


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, data_sets: Sequence[str], output: str
) -> DataFrame:
    records = filter_valid_records(
        read_table(spark, data_dir, "prediction_log"), data_sets
    )
    return with_labels(
        deduplicate_records(records, *MODEL, output),
        load_labels(spark, data_dir, data_sets),
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged scores to predictions and join the true labels. Invalid predictions and labels are null."""
    tasks = {name: source.task for name, source in SOURCES.items()}
    predictions = with_predictions(read_table(spark, data_dir, "prediction_log"), tasks)
    records = deduplicate_records(predictions, "run_id", "prediction")
    aligned = with_labels(records, load_labels(spark, data_dir, SOURCES), "left")
    return aligned.select(
        "log_id", "run_id", "data_set", "row_id", "label", "prediction"
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged classifier's test accuracy, as a fraction, per experiment, data set and fold."""
    return metrics.accuracy(
        _load_labelled_predictions(
            spark, data_dir, CLASSIFICATION_SOURCES, "prediction"
        ),
        MODEL_AND_DATA_SET,
    )


def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged regressor's test MSE and R squared per experiment, data set and fold."""
    return metrics.compute_regression_metrics(
        _load_labelled_predictions(spark, data_dir, REGRESSION_SOURCES, "prediction"),
        MODEL_AND_DATA_SET,
    )


def logistic_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean logistic loss of each logged spam classifier, without clipping."""
    loss = scores.logistic_loss(F.get("scores", 0), F.col("label"))
    return metrics.mean_loss(
        _load_labelled_predictions(spark, data_dir, ["mail"], "scores"), MODEL, loss
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy of each logged digit classifier, without clipping."""
    loss = scores.cross_entropy(F.col("scores"), F.col("label"))
    return metrics.mean_loss(
        _load_labelled_predictions(spark, data_dir, ["digits"], "scores"), MODEL, loss
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged spam classifier's true and false positives at every threshold, and its ROC AUC."""
    scored = _load_labelled_predictions(spark, data_dir, ["mail"], "scores")
    return metrics.compute_roc_curve(
        scored.withColumn("score", F.get("scores", 0)), MODEL
    )


def algorithm_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's classifiers by mean test accuracy and count the folds where they beat the baseline."""
    return metrics.rank_algorithms(
        prediction_accuracy(spark, data_dir), ["run_id", "data_set"]
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged classifier's confusion matrix across all folds, with recall and precision."""
    n_classes = F.create_map(
        *(
            F.lit(x)
            for name in CLASSIFICATION_SOURCES
            for x in (name, SOURCES[name].task.n_classes)
        )
    )
    scored = _load_labelled_predictions(
        spark, data_dir, CLASSIFICATION_SOURCES, "prediction"
    )
    return contrasts.compute_confusion_matrix(
        scored, ["run_id", "data_set", "algorithm"], n_classes[F.col("data_set")]
    )


def paired_algorithm_tests(
    spark: SparkSession,
    data_dir: str,
    standard_errors: float = contrasts.STANDARD_ERRORS,
) -> DataFrame:
    """Run paired significance tests between logged algorithms, using their errors on the same rows.

    The error is 0/1 loss for classification and squared error for regression. If an algorithm scored a row more than
    once in a fold, its latest valid record is used.
    """
    group_keys = ["run_id", "data_set"]
    row_keys = ["fold", "row_id"]
    records = filter_valid_records(
        read_table(spark, data_dir, "prediction_log"), list(SOURCES)
    ).drop("scores")
    latest = last_row_per_key(
        records, [*group_keys, *row_keys, "algorithm"], ["logged_at", "log_id"]
    )
    diff = F.col("label") - F.col("prediction")
    error = F.when(F.col("data_set").isin(*REGRESSION_SOURCES), diff * diff).otherwise(
        (diff != 0).cast("double")
    )
    errors = with_labels(latest, load_labels(spark, data_dir, SOURCES)).withColumn(
        "error", error
    )
    return contrasts.run_paired_tests(errors, group_keys, row_keys, standard_errors)


def _compute_mean_curves(log_df: DataFrame) -> DataFrame:
    return curves.compute_mean_curves(curves.latest_losses(log_df))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one loss curve per candidate and split, averaged over inner folds, with the best epoch flagged."""
    mean_curves = curves.mark_best_points(
        checkpoint(_compute_mean_curves(read_table(spark, data_dir, "loss_log")))
    )
    candidates = read_table(spark, data_dir, "search_candidates")
    return mean_curves.join(candidates, "candidate_id", "left").select(
        "candidate_id",
        "set_name",
        "epoch",
        "data_set",
        "fold",
        "n_folds",
        "mean_loss",
        "is_best",
    )


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged fit's epoch with the lowest validation loss, and the resulting epoch count for a refit."""
    return curves.select_best_epochs(
        curves.latest_losses(read_table(spark, data_dir, "loss_log"))
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters and epoch with the lowest mean validation loss for each logged search."""
    validation = _compute_mean_curves(
        read_table(spark, data_dir, "loss_log").filter(curves.is_validation())
    )
    return curves.select_best_candidates(
        validation, read_table(spark, data_dir, "search_candidates")
    )


def loss_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum subtrain and validation loss of each logged network, with its number of hidden layers."""
    mean_curves = _compute_mean_curves(read_table(spark, data_dir, "loss_log"))
    return curves.min_loss_by_depth(
        mean_curves, read_table(spark, data_dir, "search_candidates")
    )


def explode_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode loss curves from parallel arrays into long format, keyed by an optimizer configuration string.

    Bundles whose arrays are null or differ in length are written unexploded to ``quarantine``.
    """
    bundles = read_table(spark, data_dir, "curve_bundles")
    invalid_df = bundles.withColumn(
        "reason", parallel_arrays_error(*BUNDLE_ENTRIES)
    ).filter(F.col("reason").isNotNull())
    Outputs.of_job(spark, "explode_curves", output_dir).table("quarantine").replace(
        invalid_df
    )
    return _explode_curve_points(bundles)


def optimizer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each data set's optimizer configurations by the mean of their curves' minimum validation losses.

    Each curve contributes its best point, with ties broken by earliest epoch. Tied configurations share a rank.
    """
    points = _explode_curve_points(read_table(spark, data_dir, "curve_bundles"))
    return curves.rank_settings(
        points, curve="bundle_id", task="data_set", setting="opt_facet"
    )


def _explode_curve_points(bundles: DataFrame) -> DataFrame:
    valid_df = bundles.filter(parallel_arrays_error(*BUNDLE_ENTRIES).isNull())
    return explode_parallel_arrays(valid_df, BUNDLE_ENTRIES, "entry_no").select(
        "bundle_id",
        "entry_no",
        "data_set",
        F.concat_ws("", "opt_name", "opt_params").alias("opt_facet"),
        "set_name",
        "epoch",
        finite_or_null(F.col("loss")).alias("loss"),
    )
