"""Loss curves computed from a training log with one record per fit, epoch and set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numeric import SCORE_DECIMALS, finite_or_null
from foldwise.operators.selection import last_row_per_key, first_row_per_key

FIT = ["candidate_id", "inner_fold"]


def is_validation() -> Column:
    return F.col("set_name") == "validation"


def latest_losses(log: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per fit, epoch and set, since a restarted fit logs its epochs again.

    Non-finite losses become null but still supersede earlier records.
    """
    cleaned = log.withColumn("loss", finite_or_null(F.col("loss")))
    return last_row_per_key(
        cleaned, [*FIT, "epoch", "set_name"], ["logged_at", "log_id"]
    )


def compute_mean_curves(losses: DataFrame) -> DataFrame:
    """Average the loss over inner folds per candidate, set and epoch. The mean is null if any fold's loss is null."""
    return losses.groupBy("candidate_id", "set_name", "epoch").agg(
        F.count("*").cast("int").alias("n_folds"),
        F.when(F.count("loss") == F.count("*"), F.avg("loss")).alias("mean_loss"),
    )


def select_best_points(curves: DataFrame) -> DataFrame:
    """Return the minimum of each candidate's validation curve, breaking ties by earliest epoch."""
    points = curves.filter(is_validation() & F.col("mean_loss").isNotNull()).select(
        "candidate_id",
        F.col("epoch").alias("best_epoch"),
        F.col("mean_loss").alias("validation_loss"),
    )
    return first_row_per_key(
        points,
        ["candidate_id"],
        [F.round("validation_loss", SCORE_DECIMALS), "best_epoch"],
    )


def mark_best_points(curves: DataFrame) -> DataFrame:
    """Add an ``is_best`` flag that is true for the rows chosen by :func:`select_best_points`."""
    joined = curves.join(select_best_points(curves), "candidate_id", "left")
    is_best = is_validation() & F.col("epoch").eqNullSafe(F.col("best_epoch"))
    return joined.select(*curves.columns, is_best.alias("is_best"))


def select_best_epochs(losses: DataFrame) -> DataFrame:
    """Return each fit's epoch with the lowest validation loss, along with its validation and subtrain losses."""
    by_epoch = losses.groupBy(*FIT, F.col("epoch").alias("best_epoch")).agg(
        F.max(F.when(is_validation(), F.col("loss"))).alias("validation_loss"),
        F.max(F.when(F.col("set_name") == "subtrain", F.col("loss"))).alias(
            "subtrain_loss"
        ),
    )
    best = first_row_per_key(
        by_epoch.filter(F.col("validation_loss").isNotNull()),
        FIT,
        ["validation_loss", "best_epoch"],
    )
    refit_epochs = F.try_add("best_epoch", F.lit(1)).alias("refit_epochs")
    return best.select(
        *FIT, "best_epoch", refit_epochs, "validation_loss", "subtrain_loss"
    )


def select_best_candidates(curves: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate and epoch with the lowest validation loss per search, breaking ties by grid order."""
    configs = candidates.select(
        "candidate_id", "search_id", "layers", "optimizer.opt_name"
    )
    loss = F.col("validation_loss")
    sort_key = F.when(
        loss.isNotNull(), F.struct(F.round(loss, SCORE_DECIMALS), "candidate_id")
    )
    searches = (
        configs.join(select_best_points(curves), "candidate_id", "left")
        .groupBy("search_id")
        .agg(
            F.min_by(
                F.struct("candidate_id", "best_epoch", loss, "layers", "opt_name"),
                sort_key,
            ).alias("winner"),
            F.count("*").cast("int").alias("n_candidates"),
        )
    )
    return searches.filter(F.col("winner").isNotNull()).select(
        "search_id", "winner.*", "n_candidates"
    )


def min_loss_by_depth(curves: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the minimum loss of each curve with the number of hidden layers in its network."""
    min_losses = curves.groupBy("candidate_id", "set_name").agg(
        F.min("mean_loss").alias("loss")
    )
    depths = candidates.select(
        "candidate_id",
        "search_id",
        "data_set",
        "fold",
        (F.array_size("layers") - 2).alias("hidden_layers"),
    )
    joined = min_losses.filter(F.col("loss").isNotNull()).join(
        depths.filter("hidden_layers >= 0"), "candidate_id"
    )
    return joined.select(
        "candidate_id",
        "set_name",
        "search_id",
        "data_set",
        "fold",
        "hidden_layers",
        "loss",
    )


def rank_settings(points: DataFrame, curve: str, task: str, setting: str) -> DataFrame:
    """Average the best validation point of each curve by setting, and rank the settings within each task."""
    validation = points.filter(
        is_validation() & F.col("loss").isNotNull() & F.col("epoch").isNotNull()
    )
    best = first_row_per_key(
        validation.select(curve, task, setting, "loss", "epoch"),
        [curve],
        ["loss", "epoch"],
    )
    summary = best.groupBy(task, setting).agg(
        F.count("*").alias("n_curves"),
        F.avg("loss").alias("mean_best_loss"),
        F.avg("epoch").alias("mean_best_epoch"),
    )
    rank_window = Window.partitionBy(task).orderBy(
        F.round("mean_best_loss", SCORE_DECIMALS)
    )
    return summary.withColumn("place", F.rank().over(rank_window))


def summarize_fit_progress(validation_losses: DataFrame) -> DataFrame:
    """Summarize each fit's progress, including the number of epochs since its validation loss last improved."""
    loss = F.col("loss")
    progress = validation_losses.groupBy(*FIT).agg(
        F.count("*").cast("int").alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        F.max_by(loss, "epoch").alias("last_loss"),
        F.min_by("epoch", F.when(loss.isNotNull(), F.struct(loss, "epoch"))).alias(
            "best_epoch"
        ),
        F.min(loss).alias("best_loss"),
    )
    return progress.withColumn(
        "epochs_since_best", F.try_subtract("last_epoch", "best_epoch")
    )
