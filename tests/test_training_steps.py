"""Tests that optimized training steps produce the same weights as the reference implementation on synthetic data."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from foldwise.arrays import to_list_array, deserialize_table
from foldwise.operators.folds import NO_FOLD, TEST
from foldwise.operators.scaling import Scaling
from foldwise.training import dense_steps, losses, minibatch, shards
from foldwise.training.minibatch import Fit, TrainingConfig
from foldwise.training.network import Network, column_sums
from foldwise.training.shards import Shard, Split

SHARD_SIZES = (45, 0, 70, 1)


def make_fits(recipe, width, n_classes, step_factors=(1.0,)):
    table = SimpleNamespace(
        width=width, n_classes=n_classes, sizes=lambda split: (sum(SHARD_SIZES), 0)
    )
    return [Fit(table, recipe, Split(NO_FOLD), factor) for factor in step_factors]


def run_training_pass(fits):
    rng, input_shards = np.random.default_rng(0), []
    for shard_id, size in enumerate(SHARD_SIZES):
        features = rng.normal(size=(size, fits[0].network.width))
        labels = 1.0 * rng.integers(2, size=size)
        input_shards.append(
            Shard(
                shard_id,
                features,
                labels,
                {NO_FOLD: np.zeros(size, int)},
                {NO_FOLD: None},
            )
        )
    return np.concatenate(
        [
            np.ravel(entry)
            for sums in minibatch._visit(fits, iter(input_shards))
            for entry in sums
        ]
    )


@pytest.mark.parametrize("step_factors", [(1.0, 1.0), (1.0, 0.5)])
@pytest.mark.parametrize(
    ("hidden", "bias", "n_classes"),
    [((10, 50, 100), True, 2), ((1, 7), False, 3), ((), True, None)],
)
def test_single_row_steps_match_reference_without_materializing_gradient(
    monkeypatch, hidden, bias, n_classes, step_factors
):
    fits = make_fits(
        TrainingConfig(hidden, batch_size=1, bias=bias), 12, n_classes, step_factors
    )
    with monkeypatch.context() as patch:
        patch.setattr(TrainingConfig, "is_plain", False)
        expected = run_training_pass(fits)
    monkeypatch.delattr(Network, "backward")
    monkeypatch.setattr(dense_steps, "_VALUES_PER_PIECE", 400)
    np.testing.assert_array_equal(run_training_pass(fits), expected)
    assert np.isfinite(expected).all() and expected.any()


@pytest.mark.parametrize("step_factors", [(1.0, 1.0), (1.0, 0.5)])
@pytest.mark.parametrize(
    ("width", "recipe", "n_classes"),
    [
        (256, TrainingConfig((100, 10, 10)), 10),
        (784, TrainingConfig((100, 50)), 10),
        (1, TrainingConfig((70, 1)), 2),
        (9, TrainingConfig(batch_size=200), 10),
        (9, TrainingConfig(batch_size=2000), None),
        (57, TrainingConfig((10, 5, 5), batch_size=10, bias=False, summed=True), 2),
    ],
)
def test_batch_steps_match_reference_without_materializing_gradient(
    monkeypatch, width, recipe, n_classes, step_factors
):
    fits = make_fits(recipe, width, n_classes, step_factors)
    with monkeypatch.context() as patch:
        patch.setattr(TrainingConfig, "is_plain", False)
        expected = run_training_pass(fits)
    monkeypatch.delattr(Network, "backward")
    np.testing.assert_allclose(run_training_pass(fits), expected, rtol=0, atol=1e-7)
    assert np.abs(expected).max() > 1e-4


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_binary_loss_matches_multiclass_without_reducing_over_classes(
    monkeypatch, precision
):
    rng = np.random.default_rng(0)
    loss = losses.CrossEntropyLoss()
    logits = (rng.normal(size=(3, 20, 2)) * [[[1]], [[30]], [[1000]]]).astype(precision)
    labels = rng.integers(2, size=(3, 20)).astype(precision)
    padded_logits = np.insert(logits, 2, -np.inf, axis=-1)
    expected_loss = loss.value(padded_logits, labels)
    expected_gradient = loss.slope(padded_logits, labels)
    monkeypatch.delattr(losses, "_less_greatest")
    np.testing.assert_array_equal(
        loss.value(logits, labels), expected_loss, strict=True
    )
    np.testing.assert_array_equal(
        loss.slope(logits, labels), expected_gradient[..., :2], strict=True
    )


@pytest.mark.parametrize(
    "shape", [(4, 20, 10), (4, 20, 2), (4, 20, 1), (4, 1, 3), (512, 50)]
)
def test_column_sums_match_numpy_sum_exactly(shape):
    values = np.random.default_rng(0).normal(size=shape).astype(np.float32)
    np.testing.assert_array_equal(
        column_sums(values), values.sum(axis=-2, keepdims=True), strict=True
    )


@pytest.mark.parametrize(
    ("n_shades", "bytes_per_value"), [(200, 1), (2000, 2), (60_000, 8), (1_000_000, 8)]
)
def test_low_cardinality_shard_is_compressed_losslessly(n_shades, bytes_per_value):
    rng = np.random.default_rng(0)
    features = rng.choice(np.append(rng.normal(size=n_shades), [0.0, -0.0]), (100, 784))
    columns = {
        "features": to_list_array(features),
        "label": np.ones(100),
        "nesting": to_list_array(np.zeros((100, 1), int)),
    }
    (packed,) = shards._pack_shard(
        pa.table({"shard": [0] * 100, "row_id": np.arange(100), **columns})
    ).to_batches()
    (shard,) = shards._unpack(packed, slice(1), {NO_FOLD: None})
    assert shard.raw_features.tobytes() == features.tobytes()
    assert (
        deserialize_table(packed["content"][0].as_buffer()).nbytes // features.size
        == bytes_per_value
    )


@pytest.mark.parametrize("validation_fold", [None, 1])
def test_training_pass_scales_only_rows_used_by_fits(validation_fold):
    rng, ids = np.random.default_rng(0), np.arange(30)
    scalings = {
        fold: Scaling(rng.normal(size=4), rng.uniform(1, 2, 4)) for fold in range(3)
    }
    inner_folds = {fold: np.where(ids % 3 == fold, TEST, ids % 2) for fold in scalings}
    shard = Shard(0, rng.normal(size=(30, 4)), 1.0 * ids, inner_folds, scalings)
    features, labels, (positions_by_split,) = minibatch._stack_split_rows(
        {Split(f, validation_fold) for f in scalings}, [shard]
    )
    assert (
        len(features) == 3 * 20 + 1
        and not features[-1].any()
        and len(positions_by_split) == 3
    )
    for split, train_val_positions in positions_by_split.items():
        for positions, rows in zip(train_val_positions, shard.rows(split), strict=True):
            np.testing.assert_array_equal(
                features[positions], shard.features(split.fold)[rows].astype(np.float32)
            )
            np.testing.assert_array_equal(labels[positions], rows)


@pytest.mark.parametrize("channels", [(32, 64), (3,)])
def test_convolutions_match_reference_without_per_batch_patch_extraction(
    monkeypatch, channels
):
    fits = make_fits(TrainingConfig((16,), channels=channels), 256, 2, (1.0, 0.5))
    for fit in fits:
        fit.epochs_run = 1
    with monkeypatch.context() as patch:
        patch.setattr(minibatch, "_on_shared_patches", lambda fits: (fits, None))
        expected = run_training_pass(fits)
    extract_patches = Network._patches
    extracted_layers = set()
    monkeypatch.setattr(
        Network,
        "_patches",
        lambda *args: extracted_layers.add(args[1]) or extract_patches(*args),
    )
    np.testing.assert_array_equal(run_training_pass(fits), expected)
    assert 0 not in extracted_layers and expected.any()
