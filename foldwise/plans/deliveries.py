"""Fit models on source tables and run batch inference on files delivered later.

Delivered rows are never used for scaling, tuning or fitting, so their test scores are free of data leakage. A rerun
reuses the saved model unless its training table has changed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.dataset import DataSet, config_digest
from foldwise.experiments import Trial, compare
from foldwise.functions.numeric import SCORE_DECIMALS, finite_or_null
from foldwise.learners import NearestNeighbors, PenalisedLogistic
from foldwise.learners.models import NeighborModel, StandardizedModel
from foldwise.operators.drift import CRITICAL_VALUE, compute_feature_drift
from foldwise.operators.folds import NO_FOLD, RoundRobin
from foldwise.operators.reshape import union_with_tag
from foldwise.operators.scaling import fit_joint_scaling, standardized
from foldwise.plans.comparisons import Learners, regression_learners
from foldwise.plans.neighbors import NEIGHBOR_COUNTS
from foldwise.plans.prepare import row_accounts
from foldwise.plans.steps import load_or_fit_model
from foldwise.session import checkpoint, run_concurrently, small_frame
from foldwise.sources.catalog import REGRESSION_SOURCES, SOURCES, load_data_set
from foldwise.sources.lines import (
    LINE_KEY,
    filter_invalid_lines,
    filter_valid_lines,
    parse_labelled_lines,
)
from foldwise.sources.models import is_current, load_model, save_models
from foldwise.sources.store import Outputs
from foldwise.sources.tables import read_table
from foldwise.training.progress import CheckpointConfig

__all__ = [
    "check_delivery_drift",
    "classify_delivered_digits",
    "classify_delivered_mail",
    "predict_delivered_targets",
    "rank_delivered_mail",
]

WINNER = "algorithm string, cv_mse double, chosen map<string, double>"


def check_delivery_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    critical_value: float = CRITICAL_VALUE,
) -> DataFrame:
    """Detect per-feature drift between the delivered files and the training tables.

    Compares all valid delivered lines of each data set with all of its valid training rows, unscaled. A feature has
    ``drifted`` if the Kolmogorov-Smirnov ``distance`` exceeds ``critical_value`` * sqrt(1 / n_train + 1 / n_delivered).
    Writes the result to ``drift``, invalid lines to ``quarantine``, and ``row_accounts`` for the training rows.
    """
    outputs = Outputs.of_job(spark, "check_delivery_drift", output_dir)

    def check_drift(name: str) -> tuple[DataFrame, DataFrame]:
        train_data = load_data_set(spark, data_dir, name)
        lines = _load_delivered_rows(spark, data_dir, name)
        drift = compute_feature_drift(
            train_data.rows, filter_valid_lines(lines), train_data.width, critical_value
        )
        return drift, filter_invalid_lines(lines).drop("data_set")

    results = run_concurrently(spark, [partial(check_drift, name) for name in SOURCES])
    drift, invalid_lines = (
        union_with_tag(dict(zip(SOURCES, dfs)), "data_set") for dfs in zip(*results)
    )
    writes = [
        partial(outputs.table("drift").replace, drift),
        partial(outputs.table("quarantine").replace, invalid_lines),
        partial(
            outputs.report, {"row_accounts": row_accounts(spark, data_dir, SOURCES)}
        ),
    ]
    return run_concurrently(spark, writes)[0]


def classify_delivered_mail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every valid line of the delivered mail files with a logistic regression tuned on the mail table.

    Saves the model as ``mail``.
    """
    outputs = Outputs.of_job(spark, "classify_delivered_mail", output_dir)
    model = load_or_fit_model(
        outputs, PenalisedLogistic(), load_data_set(spark, data_dir, "mail")
    )
    scored = model.transform(
        filter_valid_lines(_load_delivered_rows(spark, data_dir, "mail"))
    )
    return scored.select(*LINE_KEY, "label", "score", "prediction")


def classify_delivered_digits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    recall: float | None = None,
) -> DataFrame:
    """Classify every valid line of the delivered digit files by majority vote of its ``k`` nearest valid scans.

    Saves the training scans and ``k`` as the model ``digits``. The neighbour search is exact unless ``recall`` is set.
    """
    outputs = Outputs.of_job(spark, "classify_delivered_digits", output_dir)
    save_models(
        outputs,
        {
            "digits": NeighborModel(
                load_data_set(spark, data_dir, "digits"), k, recall=recall
            )
        },
    )
    classified = load_model(outputs, "digits").transform(
        filter_valid_lines(_load_delivered_rows(spark, data_dir, "digits"))
    )
    return classified.select(*LINE_KEY, "label", "prediction")


def rank_delivered_mail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ks: Sequence[int] = NEIGHBOR_COUNTS,
    n_folds: int = 5,
    recall: float | None = None,
) -> DataFrame:
    """Rank delivered emails for review by the fraction of spam among their nearest neighbours in the training set.

    The number of neighbours ``k`` is tuned as in ``grid_search_knn``. Tied scores get the same rank in ``place``.
    If the training set is empty, all results are null. Saves the model as ``mail``, and writes the result to
    ``ranked`` and invalid lines to ``quarantine``.
    """
    outputs = Outputs.of_job(spark, "rank_delivered_mail", output_dir)
    train_data = load_data_set(spark, data_dir, "mail")
    lines = _load_delivered_rows(spark, data_dir, "mail")
    outputs.table("quarantine").replace(filter_invalid_lines(lines))
    if not train_data.n_rows:
        save_models(outputs, {})
        null_exprs = (
            "int(NULL) AS k",
            "double(NULL) AS score",
            "int(NULL) AS prediction",
            "bigint(NULL) AS place",
        )
        return outputs.table("ranked").replace(
            filter_valid_lines(lines).selectExpr(*LINE_KEY, *null_exprs)
        )

    model = load_or_fit_model(
        outputs,
        NearestNeighbors(tuple(ks), RoundRobin(n_folds), recall=recall),
        train_data,
    )
    scored = checkpoint(
        model.transform(filter_valid_lines(lines)).select(
            *LINE_KEY, "score", "prediction"
        )
    )
    # k votes give at most k + 1 distinct scores, which bounds the size of the unpartitioned window and the broadcast.
    n_ranked_higher = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col(
        "count"
    )
    score_ranks = (
        scored.groupBy("score")
        .count()
        .select("score", (n_ranked_higher + 1).alias("place"))
    )
    ranked = scored.join(F.broadcast(score_ranks), "score", "left").withColumn(
        "k", F.lit(model.k)
    )
    return outputs.table("ranked").replace(
        ranked.select(*LINE_KEY, "k", "score", "prediction", "place")
    )


def _store_best_regressor(
    outputs: Outputs, raw_data: DataSet, learners: Learners
) -> None:
    """Compare the learners, refit the best on all rows and save it. No-op if the saved model is up to date."""
    training_digest = config_digest(raw_data.fingerprint, learners)
    if is_current(outputs, training_digest):
        return
    scaled_data = standardized(raw_data, with_label=True)
    errors = compare(
        outputs.within("comparison"),
        {raw_data.name: Trial(lambda: scaled_data, learners)},
        run="kept",
    )
    mean_errors = (
        errors.groupBy("algorithm")
        .agg(F.avg(F.coalesce("mse", F.lit(math.nan))))
        .collect()
    )
    ranking = sorted(
        (round(mse, SCORE_DECIMALS), name, mse)
        for name, mse in mean_errors
        if math.isfinite(mse)
    )
    models, winners = {}, []
    for _, algorithm, mse in ranking[:1]:
        fitted = learners[algorithm].fit(
            scaled_data, CheckpointConfig(outputs.within("training"))
        )
        models[raw_data.name] = StandardizedModel(
            fitted.model, fit_joint_scaling(raw_data)
        )
        winners.append((algorithm, mse, fitted.chosen.get(NO_FOLD, {})))
    is_winner = (
        F.col("algorithm").isin([winner[0] for winner in winners]).alias("is_winner")
    )
    reports = {
        "errors": errors.select("data_set", "fold", "algorithm", "mse", is_winner),
        "winner": small_frame(outputs.spark, winners, WINNER),
    }
    save_models(outputs, models, reports, training_digest)


def predict_delivered_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Predict burnt area and noise level for the delivered files, using the best regressor for each data set.

    Selects the learner from ``compare_regression_learners`` with the lowest mean cross-validation error, ``cv_mse``,
    breaking ties alphabetically. Predictions are in the target's original units, and are null if non-finite or if no
    model could be fitted. Writes ``predictions``, ``quarantine`` and ``row_accounts``, plus a subdirectory per data
    set with the refitted model, the ``winner`` and its hyperparameters, and all learners' ``errors``.
    """
    outputs = Outputs.of_job(spark, "predict_delivered_targets", output_dir)

    def predict(name: str) -> tuple[DataFrame, DataFrame]:
        model_outputs = outputs.within(name)
        lines = _load_delivered_rows(spark, data_dir, name)
        _store_best_regressor(
            model_outputs,
            load_data_set(spark, data_dir, name),
            regression_learners(recall),
        )
        algorithm, cv_mse, _ = model_outputs.table("winner").read(WINNER).first() or (
            None,
            None,
            None,
        )
        df = filter_valid_lines(lines)
        prediction = F.lit(None).cast("double")
        if algorithm:
            df = load_model(model_outputs, name).transform(df)
            prediction = F.col("prediction")
        result_cols = {
            "target": F.col("label"),
            "algorithm": F.lit(algorithm).cast("string"),
            "cv_mse": F.lit(cv_mse).cast("double"),
            "prediction": finite_or_null(
                F.expm1(prediction) if SOURCES[name].task.log_target else prediction
            ),
        }
        return df.withColumns(result_cols).select(
            *LINE_KEY, *result_cols
        ), filter_invalid_lines(lines).drop("data_set")

    results = run_concurrently(
        spark, [partial(predict, name) for name in REGRESSION_SOURCES]
    )
    predictions, invalid_lines = (
        union_with_tag(dict(zip(REGRESSION_SOURCES, dfs)), "data_set")
        for dfs in zip(*results)
    )
    columns = [*LINE_KEY, "data_set", "target", "algorithm", "cv_mse", "prediction"]
    writes = [
        partial(outputs.table("predictions").replace, predictions.select(columns)),
        partial(outputs.table("quarantine").replace, invalid_lines),
        partial(
            outputs.report,
            {"row_accounts": row_accounts(spark, data_dir, REGRESSION_SOURCES)},
        ),
    ]
    return run_concurrently(spark, writes)[0]


def _load_delivered_rows(
    spark: SparkSession, data_dir: str, data_set: str
) -> DataFrame:
    """Parse the delivered lines and add a ``row_id``. Checkpointing keeps the ids stable across task retries."""
    parsed = parse_labelled_lines(read_table(spark, data_dir, "file_lines"), data_set)
    return checkpoint(parsed.withColumn("row_id", F.monotonically_increasing_id()))
