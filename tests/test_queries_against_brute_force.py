"""Test exact queries that cannot be expressed in SQL against NumPy reference implementations."""

from datetime import timedelta

import numpy as np
import pandas as pd

from stationcast.plans import scoring, streams, training
from tests.brute_force import (
    CHANNELS,
    TEST,
    TRAIN,
    Model,
    Scaler,
    load,
    mae,
    series,
    windows,
)
from tests.comparing import assert_same_rows, to_sorted_pandas

LABEL_COLUMNS = ["station_id", "ts", "actual"]


def pooled_windows(data_dir, years):
    inputs, labels = zip(*[windows(rows, years) for _, rows in series(load(data_dir))])
    return np.concatenate(inputs), pd.concat(labels).actual


def test_input_importance(spark, data_dir):
    model, (inputs, targets) = Model.shared(data_dir), pooled_windows(data_dir, TEST)
    original_mae = np.abs(model.forecast(inputs) - targets).mean()
    expected = []
    for step, channel_idx in np.ndindex(24, 2):
        ablated_inputs = inputs.copy()
        mean = inputs[:, step, channel_idx].mean()
        ablated_inputs[:, step, channel_idx] = mean
        ablated_mae = np.abs(model.forecast(ablated_inputs) - targets).mean()
        expected.append(
            (
                CHANNELS[channel_idx],
                24 - step,
                mean,
                original_mae,
                ablated_mae,
                ablated_mae - original_mae,
            )
        )
    result = scoring.input_importance(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_recursive_day_forecast(spark, data_dir):
    model, expected = Model.shared(data_dir), []
    for station, rows in series(load(data_dir)):
        inputs, labels = windows(rows, TEST)
        for lead_hours in range(1, 25):
            forecast = model.forecast(inputs)
            next_step = np.stack([forecast, inputs[:, 0, 1]], axis=1)
            inputs = np.concatenate([inputs[:, 1:], next_step[:, None]], axis=1)
            forecast_pdf = labels.assign(
                ts=labels.issued + timedelta(hours=lead_hours), forecast=forecast
            )
            pairs = forecast_pdf.drop(columns="actual").merge(
                rows.assign(actual=rows.air_temp), on="ts"
            )
            if len(pairs):
                rmse = np.sqrt(((pairs.forecast - pairs.actual) ** 2).mean())
                metrics = (mae(pairs, "forecast"), rmse, mae(pairs, "persistence"))
                expected.append((station, lead_hours, len(pairs), *metrics))
    result = scoring.recursive_day_forecast(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_resumed_training_matches_uninterrupted_run(spark, data_dir):
    model, (inputs, targets) = Model.shared(data_dir, "initial"), pooled_windows(
        data_dir, TRAIN
    )
    losses = [model.learn(inputs, targets, rate=0.001) for _ in range(51)]
    expected = pd.DataFrame(
        {"step": range(51), "windows": len(targets), "loss": losses}
    )
    assert_same_rows(training.resume_training(spark, data_dir), expected)


def test_finetune_station_models(spark, data_dir):
    expected = []
    for _, rows in series(load(data_dir)):
        model = Model.shared(data_dir)
        (train_inputs, train_labels), (test_inputs, test_labels) = windows(
            rows, TRAIN
        ), windows(rows, TEST)
        shared_prediction = model.forecast(test_inputs)
        for start in range(0, len(train_inputs), 32):
            model.learn(
                train_inputs[start : start + 32],
                train_labels.actual[start : start + 32],
                rate=0.0001,
            )
        forecasts = {
            "shared_prediction": shared_prediction,
            "tuned_prediction": model.forecast(test_inputs),
        }
        expected.append(test_labels[LABEL_COLUMNS].assign(**forecasts))
    assert_same_rows(
        training.finetune_station_models(spark, data_dir), pd.concat(expected)
    )


def test_fit_linear_baseline(spark, data_dir):
    expected = []
    for _, rows in series(load(data_dir)):
        scaler = Scaler.fitted(rows)
        (train_inputs, train_labels), (test_inputs, test_labels) = windows(
            rows, TRAIN
        ), windows(rows, TEST)
        if len(train_inputs):
            design_matrix = np.c_[
                scaler.inputs(train_inputs), np.ones(len(train_inputs))
            ]
            ridge_matrix = np.r_[design_matrix, np.sqrt(0.001) * np.eye(48, 49)]
            coefs = np.linalg.lstsq(
                ridge_matrix, np.r_[scaler.label(train_labels.actual), np.zeros(48)]
            )[0]
            prediction = scaler.degrees(
                scaler.inputs(test_inputs) @ coefs[:48] + coefs[48]
            )
            expected.append(test_labels[LABEL_COLUMNS].assign(prediction=prediction))
    result = training.fit_linear_baseline(spark, data_dir)
    assert_same_rows(result, pd.concat(expected), tolerance=1e-7)


def test_online_learning_forecasts_each_hour_before_training_on_it(spark, data_dir):
    frozen_model = Model.shared(data_dir)
    expected = []
    for _, rows in series(load(data_dir)):
        model, (inputs, labels) = Model.shared(data_dir), windows(rows, rows.ts.dt.year)
        for start in range(0, len(labels), 24):
            batch_inputs = inputs[start : start + 24]
            batch_labels = labels[start : start + 24]
            forecasts = {
                "prediction": model.forecast(batch_inputs),
                "shared_prediction": frozen_model.forecast(batch_inputs),
            }
            expected.append(batch_labels.assign(**forecasts, updates=model.updates))
            model.learn(batch_inputs, batch_labels.actual, rate=0.0001)
    result = to_sorted_pandas(streams.stream_online_learning(spark, data_dir))
    assert_same_rows(result, pd.concat(expected)[result.columns])
    assert mae(result, "prediction") < mae(result, "shared_prediction")
