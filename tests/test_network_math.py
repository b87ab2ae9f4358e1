"""The arithmetic that runs inside tasks."""

import numpy as np
import pytest

from foldwise.training.losses import CrossEntropyLoss, LogisticLoss, SquaredLoss
from foldwise.training.network import Conv, Dense, Network
from foldwise.training.updates import Adam, MomentumSGD, StepSize

OVERLAPPING_CONV_NETWORK = Network(
    (Conv(2, 3, side=7, stride=2), Conv(3, 2, side=3, kernel=2, stride=1), Dense(8, 1))
)
STRIDED_CONV_NETWORK = Network(
    (
        Dense(2, 81),
        Conv(1, 2, 9, kernel=1, stride=2),
        Conv(2, 3, 5, kernel=2, stride=3),
        Dense(12, 1),
    )
)


def compute_gradient(network, loss, weights, rows, labels):
    gradient = np.zeros_like(weights)
    network.backward(
        network.parts(weights),
        rows,
        lambda outputs: loss.slope(outputs, labels),
        network.parts(gradient),
    )
    return gradient


@pytest.mark.parametrize("n_rows", [1, 5])
@pytest.mark.parametrize(
    ("network", "loss"),
    [
        (Network.of_shape(4, [1]), SquaredLoss()),
        (Network.of_shape(4, [6, 5, 3]), CrossEntropyLoss()),
        (Network.of_shape(4, [6, 1], bias=False), LogisticLoss()),
        (Network.of_shape(256, [3, 1], channels=[2, 4]), LogisticLoss()),
        (OVERLAPPING_CONV_NETWORK, SquaredLoss()),
        (STRIDED_CONV_NETWORK, SquaredLoss()),
    ],
)
def test_gradients_match_finite_differences(network, loss, n_rows):
    random = np.random.default_rng(0)
    weights = random.normal(size=(2, network.n_weights)) / 2
    rows = random.normal(size=(2, n_rows, network.width))
    labels = random.integers(2, size=(2, n_rows)).astype(float)
    side_by_side = compute_gradient(network, loss, weights, rows, labels)
    for fit in range(2):
        above, below = (
            np.array(
                [
                    loss.value(network.outputs(point, rows[fit]), labels[fit]).sum()
                    for point in points
                ]
            )
            for points in (
                weights[fit] + nudge * np.eye(network.n_weights)
                for nudge in (1e-6, -1e-6)
            )
        )
        alone = compute_gradient(network, loss, weights[fit], rows[fit], labels[fit])
        np.testing.assert_allclose(alone, (above - below) / 2e-6, rtol=1e-5, atol=1e-6)
        np.testing.assert_allclose(side_by_side[fit], alone, atol=1e-12)


def test_batches_of_one_row_get_their_exact_gradient_from_a_matrix_product(monkeypatch):
    network = Network.of_shape(57, [100], bias=False)
    random = np.random.default_rng(0)
    weights = random.normal(size=(4, network.n_weights))
    rows = random.normal(size=(4, 1, 57))
    slope = random.normal(size=(4, 1, 100))
    gradient = np.zeros_like(weights)
    terms = []
    matmul = np.matmul
    monkeypatch.setattr(
        np,
        "matmul",
        lambda left, *rest, out: terms.append(left.shape[-1])
        or matmul(left, *rest, out),
    )
    network.backward(
        network.parts(weights), rows, lambda _: slope, network.parts(gradient)
    )
    np.testing.assert_array_equal(network.parts(gradient)[0][0], slope.mT * rows)
    assert terms == [2]


def test_the_picture_network_shrinks_to_one_position():
    network = Network.of_shape(256, [128, 1], channels=[32, 64])
    assert [layer.sizes[1] for layer in network.layers] == [32 * 4 * 4, 64, 128, 1]
    assert network.n_weights == 27_265


def test_a_convolution_computes_only_the_positions_that_the_next_one_sees():
    network = Network.of_shape(32 * 32, [1], channels=[2, 3])
    random = np.random.default_rng(0)
    weights = random.normal(size=network.n_weights)
    rows = random.normal(size=(5, network.width))
    outputs, inputs = network.forward(network.parts(weights), rows)
    assert len(inputs[0]) == 5 * 36 < 5 * len(network.layers[0].patches)
    for layer, part in zip(network.layers, network.parts(weights)):
        by_layer, _ = Network((layer,)).forward([part], rows)
        rows = np.maximum(by_layer, 0)
    np.testing.assert_allclose(outputs, by_layer, rtol=1e-12)


def test_layers_must_fit():
    with pytest.raises(ValueError, match="the next takes 4"):
        Network((Dense(2, 3), Dense(4, 1)))
    with pytest.raises(ValueError, match="square"):
        Network.of_shape(57, [1], channels=[4])


def test_the_step_falls_and_then_stays():
    assert [
        StepSize(0.03, 0.01).at(epoch) for epoch in (0, 25, 50, 51)
    ] == pytest.approx([0.03, 0.02, 0.01, 0.01])
    assert StepSize(0.5).at(99) == 0.5


def test_update_rules_remember_earlier_gradients():
    velocity = mean = square = 0
    memories = {MomentumSGD(0.3): np.zeros((1, 3)), Adam(0.9, 0.99): np.zeros((2, 3))}
    for number, gradient in enumerate(
        np.random.default_rng(0).normal(size=(4, 3)) * [1, 1e-8, 0], 1
    ):
        velocity = 0.3 * velocity + gradient
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + gradient**2 / 100
        corrected = (
            mean / (1 - 0.9**number) / (np.sqrt(square / (1 - 0.99**number)) + 1e-8)
        )
        for (optimizer, memory), expected in zip(
            memories.items(), (velocity, corrected)
        ):
            direction = gradient.copy()
            optimizer.direction(direction, memory, number)
            np.testing.assert_allclose(direction, expected, rtol=1e-12)
