"""Test the neural network math run in Spark tasks, and model serialization to and from tables."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationcast.learning import network as network_module
from stationcast.learning.arrays import labelled_windows
from stationcast.learning.epochs import TrainingRun, train_networks
from stationcast.learning.models import (
    SharedModel,
    as_network,
    to_layer_columns,
    load_shared_model,
)
from stationcast.learning.network import Adam, Network
from stationcast.settings import TRAINING_CONFIG
from stationcast.sources.tables import read_table
from tests.brute_force import Model

FAST_CONFIG = replace(TRAINING_CONFIG, epochs=3)


def make_training_run(segments, recipe, until, state=None) -> TrainingRun:
    keys = np.arange(sum(len(segment) // 2 - recipe.window for segment in segments))
    return TrainingRun(segments, keys, recipe, until, state)


@pytest.fixture
def stored(spark, awkward_dir):
    return read_table(spark, awkward_dir, "shared_models")


def test_small_network_matches_hand_computed_values():
    parameters = np.array([1, -1, 0, 0.5, 0.5, -0.25, 2, -1, 0.5])
    network = Network([2, 2, 1], parameters)
    inputs = np.eye(2)
    labels = np.array([2.0, 1.0])
    assert list(network.output(inputs)) == [2.25, 0.25]
    loss, gradient = network.squared_error(inputs, labels, shares=0.5)
    expected_gradient = [0.5, 0, 0.5, -0.25, 0.75, 0.5, 0.25, -0.125, -0.5]
    assert (loss, list(gradient)) == (0.3125, expected_gradient)
    Adam(network, 0.001).learn(inputs, labels)
    np.testing.assert_allclose(
        network.parameters, parameters - 0.001 * np.sign(expected_gradient), atol=1e-9
    )


def test_each_epoch_reshuffles_and_uses_every_window_once():
    schedule = make_training_run(
        [np.zeros(2 * 64), np.zeros(2 * 54)], FAST_CONFIG, until=3
    ).schedule()
    epochs = np.reshape(list(schedule), (3, 3 * 32))
    for epoch in epochs:
        assert sorted(epoch[:70]) == list(range(70)) and set(epoch[70:]) == {-1}
    assert len({tuple(epoch) for epoch in epochs}) == 3


def test_training_matches_reference_adam_on_same_batches(spark):
    values = np.random.default_rng(0).random(2 * 94)
    run = make_training_run([values], FAST_CONFIG, until=3)
    bounds = {"temp_lo": 0.0, "temp_hi": 1.0, "rad_lo": 0.0, "rad_hi": 1.0}
    initial_model = SharedModel(
        "start", bounds, FAST_CONFIG.sizes, run.state["parameters"]
    )
    reference = Model(
        to_layer_columns(initial_model.as_row(spark), FAST_CONFIG.sizes)
        .first()
        .asDict()
    )
    inputs, labels = labelled_windows(values, 2, 48)
    batches = [indices[indices >= 0] for indices in run.schedule()]
    losses = [
        reference.learn(inputs[b].reshape(-1, 24, 2), pd.Series(labels[b]), 0.001)
        for b in batches
    ]
    (state,) = train_networks([run])
    np.testing.assert_allclose(
        state["losses"], np.reshape(losses, (3, 3)).mean(axis=1), rtol=1e-4
    )
    network = Network(FAST_CONFIG.sizes, state["parameters"])
    np.testing.assert_allclose(
        network.output(inputs), reference.layers(inputs)[2], atol=1e-4
    )


def test_stacked_and_resumed_training_are_bitwise_identical():
    rng = np.random.default_rng(1)
    series = [rng.random(2 * n) for n in (25, 56, 56, 57, 90, 120, 300, 301, 700, 1500)]
    configs = [replace(FAST_CONFIG, seed=seed % 3) for seed in range(len(series))]
    stacked_states = train_networks(
        [
            make_training_run([values], config, 3)
            for values, config in zip(series, configs)
        ]
    )
    for values, config, expected in zip(series, configs, stacked_states):
        (checkpoint,) = train_networks([make_training_run([values], config, 1)])
        (resumed_state,) = train_networks(
            [make_training_run([values], config, 3, checkpoint)]
        )
        np.testing.assert_equal(resumed_state, expected)


def test_stacked_training_reuses_buffers_as_runs_finish(monkeypatch):
    def count_allocations(lengths) -> int:
        runs = [make_training_run([np.zeros(2 * n)], FAST_CONFIG, 1) for n in lengths]
        allocations.clear()
        train_networks(runs)
        return len(allocations)

    allocations, allocate = [], network_module._buffer
    monkeypatch.setattr(
        network_module,
        "_buffer",
        lambda *args: allocations.append(args) or allocate(*args),
    )
    assert count_allocations(range(100, 900, 100)) == count_allocations([100])


def test_model_flattening_round_trips(stored):
    restored_df = to_layer_columns(as_network(stored), TRAINING_CONFIG.sizes)
    assert sorted(restored_df.collect()) == sorted(stored.collect())


@pytest.mark.parametrize(
    ("column", "damaged"),
    [
        ("w1", "transform(w1, unit -> slice(unit, 1, 47))"),
        ("b2", "slice(b2, 1, 31)"),
        ("w3", "w3 || w3"),
        ("b3", "array(double('NaN'))"),
        ("b3", "array(double(NULL))"),
    ],
)
def test_rejects_malformed_model(stored, column, damaged):
    with pytest.raises(
        (PySparkException, ValueError), match="layers of a model|not finite"
    ):
        load_shared_model(stored.withColumn(column, F.expr(damaged)), "current")


def test_rejects_unknown_model_name(stored):
    with pytest.raises(LookupError, match="'nightly'"):
        load_shared_model(stored, "nightly")
