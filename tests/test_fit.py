"""Tests for training numerics and distributed aggregation across shards."""

import tracemalloc

import numpy as np
import pytest

from speciesmill.imaging.network import forward
from speciesmill.plans import training
from speciesmill.training import shards
from speciesmill.training.fit import Settings
from speciesmill.training.head import Adam, Head, compute_score
from tests.helpers import assert_rows_equal, rows

random = np.random.default_rng(3)
FEATURES = random.normal(size=(9, 4))
LABELS = random.integers(0, 3, 9)


def make_head(sizes, dropout):
    head = Head(sizes, dropout, random.normal(size=4), random.normal(size=(4, 4)) / 2)
    return head, random.normal(size=head.parameter_count) / 3


@pytest.mark.parametrize(
    ("sizes", "dropout"),
    [((4, 3), (0.0,)), ((4, 3), (0.5,)), ((4, 6, 5, 3), (0.1, 0.5, 0.0))],
)
def test_gradient_matches_finite_differences(sizes, dropout):
    head, parameters = make_head(sizes, dropout)

    def compute_gradient_and_loss(weights):
        gradient, probabilities = head.gradient(
            weights, FEATURES, LABELS, np.random.default_rng(0)
        )
        return gradient, compute_score(probabilities, LABELS)[1] / len(LABELS)

    deltas = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (
            compute_gradient_and_loss(parameters + delta)[1]
            - compute_gradient_and_loss(parameters - delta)[1]
        )
        / 2e-6
        for delta in deltas
    ]
    assert compute_gradient_and_loss(parameters)[0] == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_exported_layers_need_no_whitening():
    head, parameters = make_head((4, 6, 3), (0.2, 0.2))
    assert forward(head.layers(parameters), FEATURES) == pytest.approx(
        head.probabilities(parameters, FEATURES)
    )


def test_adam_first_steps_by_learning_rate_then_converges():
    optimiser = Adam(Adam.first_state(np.array([3.0, -2.0])), 0.1)
    optimiser.step(2 * optimiser.parameters)
    assert optimiser.parameters == pytest.approx([2.9, -1.9])
    for _ in range(500):
        optimiser.step(2 * optimiser.parameters)
    assert optimiser.parameters == pytest.approx([0, 0], abs=1e-6)


def test_adam_update_is_bit_exact_and_in_place():
    initial_parameters, *gradients = (
        np.random.default_rng(1).normal(size=(4, 100_003)).astype(np.float32)
    )
    optimiser, (parameters, mean, mean_square) = Adam(
        Adam.first_state(initial_parameters), 0.01
    ), Adam.first_state(initial_parameters)
    for step, gradient in enumerate(gradients, start=1):
        mean += 0.1 * (gradient - mean)
        mean_square += 0.001 * (gradient**2 - mean_square)
        parameters -= (
            0.01
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
            * mean
            / (np.sqrt(mean_square) + 1e-8)
        )
        tracemalloc.start()
        optimiser.step(gradient)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert (
            np.array_equal(optimiser.state, [parameters, mean, mean_square])
            and peak_bytes < gradient.nbytes / 10
        )


def test_adam_avoids_subnormal_momentum_for_dead_units():
    optimiser = Adam(Adam.first_state(np.ones(2)), 0.001)
    for step in range(1200):
        optimiser.step(np.array([step == 0, 1], np.float32))
    assert optimiser.mean.tolist() == [0, pytest.approx(1)]


def test_tree_aggregation_matches_flat_aggregation(spark, awkward_tables, monkeypatch):
    def run_training():
        return rows(
            training.train_best_checkpoint(
                spark, awkward_tables, settings=Settings(epochs=2)
            )
        )

    flat_history = run_training()
    monkeypatch.setattr(shards, "FAN_IN", 3)
    assert_rows_equal(run_training(), flat_history)
