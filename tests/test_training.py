"""Tests for sharded tables and training loops, using synthetic data."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from foldwise.learners import (
    EarlyStoppedNetwork,
    Lasso,
    LogisticDescent,
    NearestNeighbors,
    PenalisedLogistic,
)
from foldwise.learners.networks import PlainNetwork
from foldwise.operators.folds import (
    INNER_FOLDS,
    NO_FOLD,
    OUTER_FOLDS,
    TEST,
    Stratified,
    without_folds,
)
from foldwise.operators.scaling import POPULATION, standardized
from foldwise.sources.store import Outputs
from foldwise.training import minibatch, shards
from foldwise.training.full_batch import train_full_batch
from foldwise.training.losses import LogisticLoss
from foldwise.training.minibatch import Fit, TrainingConfig, train
from foldwise.training.network import Network
from foldwise.training.progress import NO_CHECKPOINT, CheckpointConfig
from foldwise.training.shards import Shard, ShardedTable, Split
from foldwise.training.updates import Adam, StepSize
from tests import brute_force
from tests.helpers import data_set, collect_sorted_tuples

RNG = np.random.default_rng(0)
FEATURES = RNG.normal(size=(300, 4))
LABELS = (FEATURES @ [2, -1, 1, 0] + RNG.normal(size=300) / 2 > 0).astype(int)

SMALL_CONFIG = TrainingConfig(
    hidden=(6,), step=StepSize(0.02, 0.01), batch_size=7, epochs=12, optimizer=Adam()
)
ALL_ROWS_SPLIT = Split(NO_FOLD)


class SimulatedInterruption(Exception):
    """Simulates a job being killed between two training passes."""


@pytest.fixture(scope="module")
def data(spark):
    return data_set(spark, FEATURES, LABELS, n_classes=2)


@pytest.fixture(scope="module")
def table(data):
    with ShardedTable(without_folds(data), [NO_FOLD], shard_rows=100) as sharded_table:
        yield sharded_table


@pytest.fixture
def passes(monkeypatch):
    """Count table passes in ``made`` and interrupt the job once the count reaches ``allowed``."""
    state = {"made": 0, "allowed": None}
    original_sum = ShardedTable.sum

    def counting_sum(self, summarize):
        if state["made"] == state["allowed"]:
            raise SimulatedInterruption
        state["made"] += 1
        return original_sum(self, summarize)

    monkeypatch.setattr(ShardedTable, "sum", counting_sum)
    return state


def small_batches(table, progress, recipe=SMALL_CONFIG):
    fit = Fit(table, recipe, ALL_ROWS_SPLIT)
    train(table, [fit], progress)
    return np.append(fit.weights, fit.losses[:, 0])


def whole_table_updates(table, progress):
    network = Network.of_shape(4, [3, 1])
    initial_weights = network.random_weights(np.random.default_rng(0))
    trained = train_full_batch(
        table,
        ALL_ROWS_SPLIT,
        network,
        initial_weights,
        LogisticLoss(),
        Adam(),
        StepSize(0.1),
        4,
        progress,
    )
    return np.append(trained.weights, trained.losses[:, 0])


def test_split_sizes(data):
    with ShardedTable(OUTER_FOLDS.folded(data), [0, 2], INNER_FOLDS) as nested_cv_table:
        sizes = [
            nested_cv_table.sizes(Split(2, inner_fold))
            for inner_fold in (None, TEST, 0, 2)
        ]
    assert sizes == [(200, 0), (200, 100), (133, 67), (134, 66)]


def test_tree_aggregation_over_many_shards_gives_same_result(data, table, monkeypatch):
    expected = whole_table_updates(table, NO_CHECKPOINT)
    monkeypatch.setattr(shards, "FAN_IN", 2)
    with ShardedTable(without_folds(data), [NO_FOLD], shard_rows=3) as sharded_table:
        assert sharded_table.n_shards > 90
        np.testing.assert_allclose(
            whole_table_updates(sharded_table, NO_CHECKPOINT), expected, rtol=1e-9
        )
        assert np.isfinite(small_batches(sharded_table, NO_CHECKPOINT)).all()


@pytest.mark.parametrize(
    "loop",
    [
        whole_table_updates,
        partial(small_batches, recipe=replace(SMALL_CONFIG, epochs=2)),
    ],
)
def test_small_aggregations_skip_shuffle_and_give_same_result(data, monkeypatch, loop):
    monkeypatch.setattr(shards, "core_count", lambda spark: 3)
    with ShardedTable(without_folds(data), [NO_FOLD], shard_rows=3) as sharded_table:
        df_class = type(sharded_table._shards.rows)
        shuffle_calls = []
        original_repartition = df_class.repartitionById
        monkeypatch.setattr(
            df_class,
            "repartitionById",
            lambda *args: shuffle_calls.append(1) or original_repartition(*args),
        )
        expected = loop(sharded_table, NO_CHECKPOINT)
        assert not shuffle_calls
        monkeypatch.setattr(shards, "MAX_COLLECTED_BYTES", 0)
        np.testing.assert_array_equal(loop(sharded_table, NO_CHECKPOINT), expected)
        assert shuffle_calls


def test_tasks_are_balanced_across_cores(data, monkeypatch):
    monkeypatch.setattr(shards, "core_count", lambda spark: 3)
    with ShardedTable(without_folds(data), [NO_FOLD], shard_rows=3) as sharded_table:
        assert sharded_table._shards.rows.rdd.getNumPartitions() == 3
        assert sharded_table.sizes(ALL_ROWS_SPLIT) == (300, 0)
    for n_shards in range(200, 20_000, 97):
        shards_per_task = shards._shards_per_task(n_shards, 12, 256)
        assert (
            -(-n_shards // (12 * shards_per_task)) * shards_per_task
            < 1.15 * n_shards / 12
        )


def make_uneven_shards():
    shard_indices = np.split(np.arange(len(LABELS)), [0, 30, 100, 150, 220])
    folds = [{NO_FOLD: np.zeros(len(rows), int)} for rows in shard_indices]
    return [
        Shard(i, FEATURES[rows], 1.0 * LABELS[rows], folds[i], {NO_FOLD: None})
        for i, rows in enumerate(shard_indices)
    ]


def test_vectorized_shard_steps_match_per_shard_results(table, monkeypatch):
    fits = [Fit(table, SMALL_CONFIG, ALL_ROWS_SPLIT)]
    backward_calls = []
    original_backward = Network.backward
    expected = [
        next(minibatch._visit(fits, iter([shard]))) for shard in make_uneven_shards()
    ]
    monkeypatch.setattr(
        Network,
        "backward",
        lambda *args: backward_calls.append(1) or original_backward(*args),
    )
    np.testing.assert_equal(
        list(minibatch._visit(fits, iter(make_uneven_shards()))), expected
    )
    assert len(backward_calls) == -(-80 // SMALL_CONFIG.batch_size)


def test_empty_table_is_rejected(data):
    with pytest.raises(ValueError, match="no rows"):
        ShardedTable(
            without_folds(data.with_rows(data.rows.filter("row_id < 0"))), [NO_FOLD]
        )


@pytest.mark.parametrize("loop", [small_batches, whole_table_updates])
def test_resumed_training_matches_uninterrupted_run(
    spark, table, passes, tmp_path, loop
):
    expected = loop(table, NO_CHECKPOINT)
    expected_passes = passes["made"]
    progress = CheckpointConfig(Outputs(spark, str(tmp_path)), save_every_seconds=0)
    passes.update(made=0, allowed=2)
    with pytest.raises(SimulatedInterruption):
        loop(table, progress)
    passes["allowed"] = None
    for _ in range(2):
        np.testing.assert_array_equal(
            loop(table, replace(progress, save_every_seconds=60)), expected
        )
        assert passes["made"] == expected_passes


def test_training_resumes_with_different_cluster_size(
    spark, data, table, passes, tmp_path
):
    expected = whole_table_updates(table, NO_CHECKPOINT)
    expected_passes = passes["made"]
    progress = CheckpointConfig(Outputs(spark, str(tmp_path)), save_every_seconds=0)
    with ShardedTable(without_folds(data), [NO_FOLD], shard_rows=43) as resharded_table:
        passes.update(made=0, allowed=3)
        with pytest.raises(SimulatedInterruption):
            whole_table_updates(table, progress)
        passes["allowed"] = expected_passes
        np.testing.assert_allclose(
            whole_table_updates(resharded_table, progress), expected, rtol=1e-9
        )


def test_checkpoint_is_not_reused_for_different_config_or_rows(
    spark, data, table, tmp_path
):
    progress = CheckpointConfig(Outputs(spark, str(tmp_path)))
    baseline = small_batches(table, progress)
    assert not np.array_equal(
        small_batches(table, progress, replace(SMALL_CONFIG, seed=2)), baseline
    )
    with ShardedTable(
        without_folds(data.with_rows(data.rows.filter("row_id > 0"))), [NO_FOLD]
    ) as filtered_table:
        assert not np.array_equal(small_batches(filtered_table, progress), baseline)


@pytest.mark.parametrize(
    ("features", "labels"),
    [
        (FEATURES[:, [1, 0, 2, 3]], FEATURES[:, 0]),
        (FEATURES, -FEATURES[:, 0]),
        (FEATURES[::-1], FEATURES[:, 0]),
    ],
    ids=["swapped columns", "negated target", "values moved between rows"],
)
def test_rerun_on_changed_values_matches_fresh_run(spark, tmp_path, features, labels):
    learner = PlainNetwork(TrainingConfig(epochs=2))
    progress = CheckpointConfig(Outputs(spark, str(tmp_path)))
    baseline = learner.fit(
        data_set(spark, FEATURES, FEATURES[:, 0]), progress
    ).model.weights
    rerun, fresh = (
        learner.fit(data_set(spark, features, labels), config).model.weights
        for config in (progress, NO_CHECKPOINT)
    )
    assert rerun.tolist() == fresh.tolist() != baseline.tolist()


def test_fingerprint_ignores_partitioning_and_rounding_in_scaling(spark):
    dataset = data_set(spark, FEATURES, FEATURES[:, 0])
    repartitioned = dataset.with_rows(dataset.rows.repartition(7))
    assert (
        standardized(dataset, True).fingerprint
        == standardized(repartitioned, True).fingerprint
        != dataset.fingerprint
    )


def test_runs_all_epochs_with_one_pass_each_unless_patience_is_set(table, passes):
    plateau_config = TrainingConfig(step=StepSize(1e-9), epochs=8)
    fits = [
        Fit(table, config, ALL_ROWS_SPLIT)
        for config in (plateau_config, replace(plateau_config, patience=3))
    ]
    train(table, fits)
    assert [fit.epochs_run for fit in fits] == [8, 4]
    assert passes["made"] == 8 + 1


def test_keeps_best_attempt_when_all_attempts_fail(table):
    fit = Fit(table, TrainingConfig(epochs=1, retries=2), ALL_ROWS_SPLIT)
    weight_history = []
    for loss in (0.9, 0.7, 0.8):
        for metrics in ([0, 0, 0, 0], [300 * loss, 0, 150, 150]):
            weight_history.append(fit.latest)
            fit.absorb(np.array(metrics, float), np.ones_like(fit.latest), fit.memory)
    assert fit.is_done
    assert fit.losses[:, 0].tolist() == [0.7]
    assert fit.weights is weight_history[3]


def test_shard_cache_eviction_does_not_change_result(spark, table):
    expected = small_batches(table, NO_CHECKPOINT)
    spark.catalog.clearCache()
    np.testing.assert_array_equal(small_batches(table, NO_CHECKPOINT), expected)


@pytest.mark.parametrize("summed", [False, True])
def test_single_shard_matches_standard_minibatch_sgd(data, summed):
    config = TrainingConfig(
        step=StepSize(0.05, 0.01, decay_epochs=4), batch_size=7, epochs=7, summed=summed
    )
    with ShardedTable(
        without_folds(data), [NO_FOLD], shard_rows=300
    ) as single_shard_table:
        fit = Fit(single_shard_table, config, ALL_ROWS_SPLIT)
        weights, design_matrix, losses = (
            fit.weights.astype(float),
            np.column_stack([FEATURES, np.ones(300)]),
            [],
        )
        train(single_shard_table, [fit])
    for epoch in range(config.epochs):
        for batch in np.split(
            fit.random(epoch + 1, 0).permutation(300), range(7, 300, 7)
        ):
            errors = 1 / (1 + np.exp(-design_matrix[batch] @ weights)) - LABELS[batch]
            weights -= (
                config.step.at(epoch)
                * errors
                @ design_matrix[batch]
                / (1 if summed else len(batch))
            )
        losses.append(
            brute_force.logistic_losses(weights[None], design_matrix, LABELS)[0]
        )
    np.testing.assert_allclose(fit.weights, weights, atol=1e-5)
    np.testing.assert_allclose(fit.losses[:, 0], losses, atol=1e-5)


def test_fits_that_share_passes_are_independent(data):
    with ShardedTable(
        OUTER_FOLDS.folded(data), range(3), INNER_FOLDS, POPULATION, shard_rows=150
    ) as nested_cv_table:
        batched_fits = [
            Fit(nested_cv_table, SMALL_CONFIG, Split(fold, inner))
            for fold in range(3)
            for inner in (0, None)
        ]
        standalone_fit = Fit(nested_cv_table, SMALL_CONFIG, Split(1, 0))
        train(nested_cv_table, batched_fits)
        train(nested_cv_table, [standalone_fit])
    np.testing.assert_allclose(
        batched_fits[2].weights, standalone_fit.weights, atol=1e-6
    )


def test_failed_fit_retries_with_smaller_step_size(data):
    unstable_config = TrainingConfig(
        (5, 5),
        StepSize(8.0),
        batch_size=10,
        epochs=8,
        bias=False,
        summed=True,
        retries=12,
    )
    fitted = PlainNetwork(unstable_config).fit(data)
    ((_, attempts, step_size, _),) = collect_sorted_tuples(fitted.reports["fits"])
    assert attempts > 1
    assert step_size == 8.0 / 2 ** (attempts - 1)
    assert fitted.model.transform(data.rows).filter(
        "prediction = label"
    ).count() > 0.75 * len(LABELS)


def test_undertrained_fit_retries_with_same_step_size(data):
    one_epoch_config = TrainingConfig(
        (5, 5), StepSize(1e-9), epochs=1, bias=False, retries=1
    )
    assert collect_sorted_tuples(
        PlainNetwork(one_epoch_config).fit(data).reports["fits"],
        "attempts",
        "first_step_size",
    ) == [(2, 1e-9)]


def test_undertrained_fit_reduces_step_size_after_two_failures(table):
    fit = Fit(table, TrainingConfig(epochs=1, retries=2), ALL_ROWS_SPLIT)
    while not fit.is_done:
        fit.absorb(
            np.array([200.0, 0, 150, 150]), np.zeros_like(fit.latest), fit.memory
        )
    assert (fit.attempt, fit.step_factor) == (2, 0.5)


def test_diverging_candidate_is_not_selected(spark):
    stable_config = TrainingConfig(step=StepSize(0.01), batch_size=1, epochs=3)
    search = EarlyStoppedNetwork(
        [replace(stable_config, step=StepSize(1e6)), stable_config]
    )
    fitted = search.fit(data_set(spark, FEATURES, FEATURES[:, 0]))
    diverged, best = collect_sorted_tuples(
        fitted.reports["candidates"],
        "candidate_no",
        "validation_loss",
        "best_epoch",
        "is_best",
    )
    assert diverged == (0, None, None, False)
    assert best[3]


def test_refit_during_search_matches_refit_after_search(data):
    overfitting_config = replace(SMALL_CONFIG, hidden=(40,), step=StepSize(0.05))
    concurrent, sequential = (
        EarlyStoppedNetwork([overfitting_config] * n_candidates).fit(data)
        for n_candidates in (1, 2)
    )
    assert concurrent.chosen == sequential.chosen
    assert concurrent.chosen[NO_FOLD]["epochs"] < overfitting_config.epochs
    np.testing.assert_allclose(
        concurrent.model.weights, sequential.model.weights, atol=1e-6
    )


def test_search_with_sequential_fits_gives_same_model(data, monkeypatch):
    search = EarlyStoppedNetwork(
        [replace(SMALL_CONFIG, hidden=(40,), step=StepSize(0.05))]
    )
    concurrent = search.fit(data)
    monkeypatch.setattr(
        "foldwise.learners.networks.train", lambda *args: train(*args, wave_values=1)
    )
    sequential = search.fit(data)
    assert sequential.chosen == concurrent.chosen
    np.testing.assert_allclose(
        sequential.model.weights, concurrent.model.weights, atol=1e-6
    )


@pytest.mark.parametrize(
    "learner",
    [
        PlainNetwork(SMALL_CONFIG, POPULATION),
        EarlyStoppedNetwork([SMALL_CONFIG]),
        PenalisedLogistic(Stratified(2), cs=[0.01, 1]),
        LogisticDescent(n_steps=50),
        Lasso(n_alphas=5),
        NearestNeighbors(ks=[1, 4, 9], scale=POPULATION),
    ],
    ids=lambda learner: type(learner).__name__,
)
def test_fold_labels_do_not_leak_into_own_predictions(spark, learner):
    flipped_labels = np.where(
        brute_force.shuffled_folds(range(300)) == 0, 1 - LABELS, LABELS
    )

    def predict_by_fold(labels):
        folded_data = OUTER_FOLDS.folded(data_set(spark, FEATURES, labels, n_classes=2))
        rows = collect_sorted_tuples(
            learner.fit_folds(folded_data, [0, 1]).predictions.drop("label")
        )
        return [[row for row in rows if row[1] == fold] for fold in (0, 1)]

    before, after = map(predict_by_fold, (LABELS, flipped_labels))
    assert before[0] == after[0]
    assert before[1] != after[1]
