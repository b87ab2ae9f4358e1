"""Tests for the neural network jobs: validation loss, loss curves and saved models."""

import numpy as np
import pytest
from foldwise.plans import shared_sql, stored_models
from foldwise.session import small_frame
from foldwise.sources.catalog import load_data_set
from foldwise.sources.models import load_model, read_network
from foldwise.sources.store import Outputs
from foldwise.sources.tables import SCHEMAS, read_table
from foldwise.training import minibatch
from tests import brute_force
from tests.helpers import (
    NAN,
    add_rows,
    copy_tables_with_changes,
    run_sql,
    read_job_output,
    collect_sorted_tuples,
)


def make_tables_with_candidates(tiny_dir, target_dir, name, shapes, **changes):
    """Copy the tables with one search candidate per network shape, each with a distinct momentum."""
    target_dir = copy_tables_with_changes(
        tiny_dir, target_dir, search_candidates=None, **changes
    )
    rows = [
        (3 * i, 0, name, 0, layers, ("SGD", i / 1000, None, None))
        for i, layers in enumerate(shapes)
    ]
    return add_rows(target_dir, "search_candidates", rows)


@pytest.fixture
def wave_sizes(monkeypatch):
    """Record the number of weights and optimizer state values sent for each group of fits trained together."""
    sizes = []
    train_together = minibatch._train_together

    def spy_train_together(table, fits, progress):
        sizes.append(sum(fit.latest.size + fit.memory.size for fit in fits))
        train_together(table, fits, progress)

    monkeypatch.setattr(minibatch, "_train_together", spy_train_together)
    return sizes


def reference_dense_losses(
    data_dir, model_name, features, labels, is_validation, learning_rates, direction_fn
):
    """Return the training and validation losses after each full-batch update of a saved dense network."""
    stored_layers = run_sql(
        f"FROM model_layers WHERE model_name = '{model_name}' ORDER BY layer_no",
        data_dir,
    ).to_pylist()
    layers = [
        np.vstack([np.reshape(row["weights"], (row["n_out"], -1)).T, row["bias"]])
        for row in stored_layers
    ]

    def forward(x):
        inputs = []
        for layer in layers:
            inputs.append(
                np.column_stack([np.maximum(x, 0) if inputs else x, np.ones(len(x))])
            )
            x = inputs[-1] @ layer
        return inputs, x - np.logaddexp.reduce(x, axis=1, keepdims=True)

    losses, gradients = [], [[] for _ in layers]
    for learning_rate in learning_rates:
        inputs, log_probs = forward(features[~is_validation])
        delta = (
            np.exp(log_probs) - np.eye(log_probs.shape[1])[labels[~is_validation]]
        ) / len(log_probs)
        for layer, layer_input, history in reversed([*zip(layers, inputs, gradients)]):
            history.insert(0, layer_input.T @ delta)
            delta = (delta @ layer.T * (layer_input > 0))[:, :-1]
            layer -= learning_rate * direction_fn(history)
        row_losses = -forward(features)[1][range(len(labels)), labels]
        losses += [row_losses[~is_validation].mean(), row_losses[is_validation].mean()]
    return losses


def exponentially_weighted_sum(values_newest_first, decay):
    return sum(decay**lag * value for lag, value in enumerate(values_newest_first))


def test_momentum_training_matches_reference(spark, small_dir, tmp_path):
    ids, features, labels = brute_force.load(shared_sql.DIGITS, small_dir)
    is_validation = brute_force.shuffled_folds(ids, 2) == 1
    learning_rates = 0.02 - 0.01 * np.arange(12) / 50
    expected = reference_dense_losses(
        small_dir,
        "digit_dense",
        features,
        labels,
        is_validation,
        learning_rates,
        lambda grads: exponentially_weighted_sum(grads, 0.3),
    )
    result = collect_sorted_tuples(
        stored_models.train_momentum(spark, small_dir, str(tmp_path), epochs=12)
    )
    np.testing.assert_allclose(
        [row[2:] for row in result],
        np.column_stack([learning_rates.repeat(2), expected]),
        rtol=1e-10,
    )
    saved_layers_df = read_job_output(spark, tmp_path, "train_momentum", "model_layers")
    assert saved_layers_df.dtypes == read_table(spark, small_dir, "model_layers").dtypes


def test_adam_training_matches_reference(spark, small_dir):
    def compute_adam_direction(grads):
        first_moment = (
            0.1 * exponentially_weighted_sum(grads, 0.9) / (1 - 0.9 ** len(grads))
        )
        return first_moment / (
            np.sqrt(
                0.01
                * exponentially_weighted_sum(np.square(grads), 0.99)
                / (1 - 0.99 ** len(grads))
            )
            + 1e-8
        )

    ids, features, labels = brute_force.load(shared_sql.MAIL, small_dir)
    is_validation = brute_force.shuffled_folds(ids, 2) == 1
    learning_rates = 0.03 - 0.02 * np.minimum(np.arange(100) / 50, 1)
    scaled_features = brute_force.standardize(features, features[~is_validation], 1)
    expected = reference_dense_losses(
        small_dir,
        "mail_dense",
        scaled_features,
        labels,
        is_validation,
        learning_rates,
        compute_adam_direction,
    )
    np.testing.assert_allclose(
        [
            row[3]
            for row in collect_sorted_tuples(stored_models.train_adam(spark, small_dir))
        ],
        expected,
        1e-7,
    )


def test_final_conv_loss_matches_saved_model(spark, small_dir, tmp_path):
    losses = [
        row[3]
        for row in collect_sorted_tuples(
            stored_models.train_step_decay(spark, small_dir, str(tmp_path), epochs=10)
        )
    ]
    assert (np.diff(losses[::2]) < 0).all()

    model = load_model(
        Outputs.of_job(spark, "train_step_decay", str(tmp_path)), "digit_conv"
    )
    scored_pdf = (
        model.transform(load_data_set(spark, small_dir, "digits71").rows)
        .orderBy("row_id")
        .toPandas()
    )
    row_losses = np.logaddexp(0, (1 - 2 * scored_pdf.label) * scored_pdf.score)
    np.testing.assert_allclose(
        losses[-2:],
        row_losses.groupby(brute_force.shuffled_folds(scored_pdf.row_id, 2)).mean(),
    )


@pytest.mark.parametrize(
    ("layers", "complaint"),
    [
        ([], "no stored model"),
        ([("dense", 3, 1, [0.0] * 3, [0.0])], "takes 3 values but is given 2"),
        (
            [("dense", 2, 2, [0.0] * 4, [0.0] * 2), ("dense", 1, 1, [0.0], [0.0])],
            "layer 1",
        ),
        ([("dense", 2, 1, [0.0] * 3, [0.0])], "wrong number of weights"),
        ([("conv", 1, 1, [0.0] * 9, [0.0])], "square"),
        ([("pool", 2, 1, [], [])], "not a dense or conv layer"),
        ([("dense", 2, 1, [0.0, NAN], [0.0])], "not finite"),
    ],
)
def test_read_network_rejects_invalid_models(spark, layers, complaint):
    layers_df = small_frame(
        spark,
        [("m", i, *layer) for i, layer in enumerate(layers)],
        SCHEMAS["model_layers"],
    )
    with pytest.raises(ValueError, match=complaint):
        read_network(layers_df, "m", width=2)
