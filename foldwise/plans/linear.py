"""Jobs that fit linear models with full-batch updates: gradient descent, L2 regularization and the lasso."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import constant_array
from foldwise.functions.scores import logistic_slope
from foldwise.learners import Fitted, Lasso, LogisticDescent, PenalisedLogistic
from foldwise.learners.models import NetworkModel
from foldwise.operators.folds import NO_FOLD, Stratified, without_folds
from foldwise.operators.reshape import union_with_tag
from foldwise.operators.scaling import SAMPLE
from foldwise.plans.steps import fit_and_store
from foldwise.session import small_frame
from foldwise.sources.catalog import load_data_set, load_regression_sets
from foldwise.sources.models import read_classifier, save_models
from foldwise.sources.store import Outputs
from foldwise.sources.tables import read_table
from foldwise.training.descent import descend, path_losses
from foldwise.training.progress import CheckpointConfig
from foldwise.training.shards import ShardedTable, Split

__all__ = [
    "early_stop_logistic",
    "lasso_cv",
    "logistic_cv",
    "logistic_gd",
    "logistic_gradient",
    "multinomial_logistic_cv",
]


def logistic_gradient(
    spark: SparkSession, data_dir: str, model_name: str = "mail_linear"
) -> DataFrame:
    """Compute a saved linear model's logistic loss gradient per feature, summed over all valid mail rows."""
    mail = load_data_set(spark, data_dir, "mail")
    scored = read_classifier(
        read_table(spark, data_dir, "model_layers"), model_name, mail.width
    ).transform(mail.rows)
    derivatives = scored.select(
        "features", logistic_slope(F.col("score"), F.col("label")).alias("slope")
    )
    return (
        derivatives.select(
            "slope", F.posexplode("features").alias("feature_no", "value")
        )
        .groupBy("feature_no")
        .agg(
            F.sum(F.col("slope") * F.col("value")).alias("gradient"),
            F.count("*").alias("n_rows"),
        )
    )


def logistic_gd(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_steps: int = 2000,
) -> DataFrame:
    """Fit a spam classifier by full-batch gradient descent on scaled features; return the loss and weights per step.

    Saves the final weights and their scaling as the model ``mail``. An interrupted run resumes from the
    checkpointed weights.
    """
    outputs = Outputs.of_job(spark, "logistic_gd", output_dir)
    with ShardedTable(
        without_folds(load_data_set(spark, data_dir, "mail")), [NO_FOLD], scale=SAMPLE
    ) as table:
        path = LogisticDescent(n_steps).path(table, Split(NO_FOLD))
        descend(table, [path], CheckpointConfig(outputs.within("training")))
        (losses,) = path_losses(table, [path])
    save_models(
        outputs,
        {
            "mail": NetworkModel.linear(
                path.points[-1:], np.zeros(1), 2, table.scalings[NO_FOLD]
            )
        },
    )
    history = zip(range(n_steps), losses[:, 0], path.points)
    return small_frame(
        spark, history, "iteration int, loss double, weights array<double>"
    )


def early_stop_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_steps: int = 2000,
) -> DataFrame:
    """Select the number of gradient descent steps on a 50% holdout of the mail data and return the refitted weights.

    Writes the model ``mail`` and ``loss_curves``, whose ``epoch`` column counts steps.
    """
    outputs = Outputs.of_job(spark, "early_stop_logistic", output_dir)
    fitted = fit_and_store(
        outputs, LogisticDescent(n_steps), load_data_set(spark, data_dir, "mail")
    ).fits["mail"]
    ((weights, _),), best = fitted.model.layers, fitted.chosen[NO_FOLD]
    rows = [
        (*feature, best["best_iteration"], best["validation_loss"])
        for feature in enumerate(weights)
    ]
    return small_frame(
        spark,
        rows,
        "feature_no int, weight double, best_iteration int, validation_loss double",
    )


def _build_regularization_path(
    fitted: Fitted, penalty_col: str, score: str
) -> DataFrame:
    scores = fitted.reports["inner_scores"].filter("inner_fold = 0")
    path = scores.select("candidate_no", "setting", "mean_score", "is_best")
    return path.toDF(f"{penalty_col}_no", penalty_col, score, "is_best")


def _with_refit(path: DataFrame, model: NetworkModel) -> DataFrame:
    """Add the refitted intercept and weights to the best candidate's row."""
    ((weights, bias),) = model.layers
    is_best = F.col("is_best")
    return path.withColumns(
        {
            "intercept": F.when(is_best, float(bias[0])),
            "weights": F.when(is_best, constant_array(weights)),
        }
    )


def logistic_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_folds: int = 5
) -> DataFrame:
    """Tune the L2 penalty of a spam classifier by stratified cross-validation, then refit on all mail rows.

    Writes the model ``mail`` with its scaling, and ``inner_scores``.
    """
    outputs = Outputs.of_job(spark, "logistic_cv", output_dir)
    learner = PenalisedLogistic(Stratified(n_folds))
    fitted = fit_and_store(
        outputs, learner, load_data_set(spark, data_dir, "mail")
    ).fits["mail"]
    return _with_refit(
        _build_regularization_path(fitted, "c", "mean_accuracy"), fitted.model
    )


def multinomial_logistic_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_folds: int = 2
) -> DataFrame:
    """Tune the L2 penalty of a ten-class digit classifier by stratified cross-validation, then refit.

    Writes the model ``digits`` with its scaling, and ``inner_scores``.
    """
    outputs = Outputs.of_job(spark, "multinomial_logistic_cv", output_dir)
    learner = PenalisedLogistic(Stratified(n_folds))
    fitted = fit_and_store(
        outputs, learner, load_data_set(spark, data_dir, "digits")
    ).fits["digits"]
    return _build_regularization_path(fitted, "c", "mean_accuracy")


def lasso_cv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_alphas: int = 100,
) -> DataFrame:
    """Tune the lasso penalty for each regression data set by MSE on two contiguous folds, then refit.

    Writes each model under the name of its data set, and ``inner_scores``.
    """
    data_sets = load_regression_sets(spark, data_dir)
    fits = fit_and_store(
        Outputs.of_job(spark, "lasso_cv", output_dir),
        Lasso(n_alphas=n_alphas),
        *data_sets,
    ).fits
    paths = {
        name: _with_refit(
            _build_regularization_path(fit, "alpha", "mean_mse"), fit.model
        )
        for name, fit in fits.items()
    }
    return union_with_tag(paths, "data_set")
