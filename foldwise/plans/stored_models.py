"""Jobs that load a network from ``model_layers`` for scoring or continued training.

A model whose layer shapes are incompatible with each other or the input is rejected before any input row is read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.dataset import DataSet
from foldwise.functions.numeric import double_array
from foldwise.learners import presets
from foldwise.learners.models import NetworkModel
from foldwise.learners.search import SET_NAMES, finite_or_none
from foldwise.operators.folds import TEST, Holdout
from foldwise.operators.scaling import SAMPLE
from foldwise.session import small_frame
from foldwise.sources.catalog import load_data_set
from foldwise.sources.models import read_classifier, save_models
from foldwise.sources.store import Outputs
from foldwise.sources.tables import DIGIT_PIXELS, MAIL_FEATURES, read_table
from foldwise.training.full_batch import train_full_batch
from foldwise.training.losses import select_loss
from foldwise.training.progress import CheckpointConfig
from foldwise.training.shards import ShardedTable, Split
from foldwise.training.updates import Adam, MomentumSGD, Optimizer, StepSize

__all__ = [
    "score_conv_network",
    "score_dense_network",
    "score_linear_model",
    "train_adam",
    "train_momentum",
    "train_step_decay",
]


def load_classifier(
    spark: SparkSession, data_dir: str, model_name: str, width: int
) -> NetworkModel:
    return read_classifier(
        read_table(spark, data_dir, "model_layers"), model_name, width
    )


def _score_scans(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    scans_df = read_table(spark, data_dir, "digit_scans").selectExpr(
        "row_id", "pixels AS features"
    )
    return (
        load_classifier(spark, data_dir, model_name, DIGIT_PIXELS)
        .transform(scans_df)
        .drop("features")
    )


def score_linear_model(
    spark: SparkSession, data_dir: str, model_name: str = "mail_linear"
) -> DataFrame:
    """Score every mail row, labelled or not, with a saved linear model. Rows with missing features get nulls."""
    mail_df = read_table(spark, data_dir, "mail_features").select(
        "row_id", double_array(MAIL_FEATURES).alias("features")
    )
    return (
        load_classifier(spark, data_dir, model_name, len(MAIL_FEATURES))
        .transform(mail_df)
        .drop("features")
    )


def score_dense_network(
    spark: SparkSession, data_dir: str, model_name: str = "digit_dense"
) -> DataFrame:
    """Classify every scan, labelled or not, with a saved dense network. Malformed scans get nulls."""
    return _score_scans(spark, data_dir, model_name)


def score_conv_network(
    spark: SparkSession, data_dir: str, model_name: str = "digit_conv"
) -> DataFrame:
    """Score every scan, labelled or not, with a saved convolutional network. Malformed scans get nulls."""
    return _score_scans(spark, data_dir, model_name)


def _continue_training(
    outputs: Outputs,
    data_dir: str,
    data_set: DataSet,
    model_name: str,
    optimizer: Optimizer,
    step: StepSize,
    epochs: int,
    scale: int | None = None,
) -> DataFrame:
    """Train with a 50/50 holdout split, save the model, and return the per-epoch loss for both sets."""
    initial_model = load_classifier(outputs.spark, data_dir, model_name, data_set.width)
    if initial_model.n_classes != data_set.n_classes:
        raise ValueError(
            f"model '{model_name}' has {initial_model.n_classes} classes but '{data_set.name}' has {data_set.n_classes}"
        )
    loss, _ = select_loss(
        data_set.n_classes, logit_per_class=initial_model.network.n_outputs > 1
    )
    holdout = Holdout()
    checkpoint_config = CheckpointConfig(outputs.within("training"))
    (held_out_fold,) = holdout.validation_folds
    with ShardedTable(holdout.folded(data_set), [held_out_fold], scale=scale) as table:
        split = Split(held_out_fold, validation_fold=TEST)
        result = train_full_batch(
            table,
            split,
            initial_model.network,
            initial_model.weights,
            loss,
            optimizer,
            step,
            epochs,
            checkpoint_config,
        )

    rows = [
        (epoch, SET_NAMES[set_index], step.at(epoch), finite_or_none(loss_value))
        for (epoch, set_index), loss_value in np.ndenumerate(result.losses)
    ]
    history_df = small_frame(
        outputs.spark, rows, "epoch int, set_name string, step_size double, loss double"
    )
    model = NetworkModel(
        initial_model.network,
        result.weights,
        data_set.n_classes,
        table.scalings[held_out_fold],
    )
    save_models(outputs, {model_name: model}, {"losses": history_df})
    return history_df


def train_momentum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = 100
) -> DataFrame:
    """Continue training the saved digit network with momentum, using one full-batch update per epoch.

    Losses are reproducible across clusters and after resuming an interrupted run.
    """
    outputs = Outputs.of_job(spark, "train_momentum", output_dir)
    digits = load_data_set(spark, data_dir, "digits")
    step = presets.OPTIMIZER_SEARCH_STEPS["digits"]
    return _continue_training(
        outputs, data_dir, digits, "digit_dense", MomentumSGD(0.3), step, epochs
    )


def train_adam(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = 100
) -> DataFrame:
    """Continue training the saved mail network with Adam, using one full-batch update per epoch.

    Feature scaling is fitted on the subtrain set. Losses are reproducible across clusters and restarts.
    """
    outputs = Outputs.of_job(spark, "train_adam", output_dir)
    mail = load_data_set(spark, data_dir, "mail")
    step = presets.OPTIMIZER_SEARCH_STEPS["mail"]
    return _continue_training(
        outputs, data_dir, mail, "mail_dense", Adam(0.9, 0.99), step, epochs, SAMPLE
    )


def train_step_decay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = 300
) -> DataFrame:
    """Continue training the saved convolutional network on digits 7 and 1, with learning rate decay.

    Each epoch is one full-batch update, so losses are reproducible across clusters and restarts.
    """
    outputs = Outputs.of_job(spark, "train_step_decay", output_dir)
    digit_pair = load_data_set(spark, data_dir, "digits71")
    return _continue_training(
        outputs,
        data_dir,
        digit_pair,
        "digit_conv",
        MomentumSGD(),
        presets.PAIR_CONV.step,
        epochs,
    )
