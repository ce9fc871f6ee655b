"""Trained models forecast the expected rows and beat persistence on test data without leakage."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stationcast.jobs.drift import retrain_drifted
from stationcast.jobs.training import build_test_segments, train_fleet, train_shared
from stationcast.learning.forecasting import predict
from stationcast.learning.models import read_serving_model
from stationcast.plans import logger_files, scoring, training
from stationcast.plans.logger_files_sql import PREPROCESS_LOGGER_FILES
from stationcast.plans.scoring_sql import RANK_SHARED_MODELS
from stationcast.settings import TRAINING_CONFIG
from stationcast.sources.tables import REQUIRED_COLUMNS, read_table, require_columns
from tests.awkward_fleet import (
    HOUR,
    make_hours_df,
    model,
    make_weather_rows,
    write_tables,
)
from tests.brute_force import (
    TEST,
    TRAIN,
    Model,
    held_out_labels,
    load,
    mae,
    series,
    windows,
)
from tests.comparing import assert_same_rows, to_sorted_pandas, run_sql

LABEL_COLUMNS = ["station_id", "ts", "actual"]
FAST_CONFIG = replace(TRAINING_CONFIG, epochs=2)


@pytest.fixture
def hours(spark, awkward_dir):
    return read_table(spark, awkward_dir, "station_hours")


def check_and_join_labels(result, labels: pd.DataFrame) -> pd.DataFrame:
    """Assert that the result has exactly the labeled rows, then join the other label columns."""
    rows = to_sorted_pandas(result)
    assert_same_rows(rows[LABEL_COLUMNS], labels[LABEL_COLUMNS])
    return rows.merge(
        labels.drop(columns="actual"), on=["station_id", "ts"], suffixes=("", "_label")
    )


def assert_beats_persistence(
    rows: pd.DataFrame, column: str = "prediction", windows_needed: int = 1000
) -> None:
    assert np.isfinite(rows[column]).all()
    eligible = rows[rows.train_windows >= windows_needed]
    assert mae(eligible, column) < mae(eligible, "persistence")


def labels_for_trained_stations(hours: pd.DataFrame) -> pd.DataFrame:
    return held_out_labels(hours).query("train_windows > 0")


def shift_values(hours, condition, **offsets):
    shifted_columns = {
        name: F.when(condition, F.col(name) + offset).otherwise(F.col(name))
        for name, offset in offsets.items()
    }
    return hours.withColumns(shifted_columns)


def test_station_models_beat_persistence(spark, fleet_dir):
    result = training.train_station_models(spark, fleet_dir)
    assert_beats_persistence(
        check_and_join_labels(result, labels_for_trained_stations(load(fleet_dir)))
    )


def test_loss_curves_cover_every_trained_station_and_decrease(spark, fleet_dir):
    curves = to_sorted_pandas(training.station_loss_curves(spark, fleet_dir))
    losses = curves.pivot(index="station_id", columns="epoch", values="mean_loss")
    trainable_ids = [
        station
        for station, rows in series(load(fleet_dir))
        if len(windows(rows, TRAIN)[1])
    ]
    assert list(losses.index) == trainable_ids and list(losses.columns) == [
        10,
        20,
        30,
        40,
        50,
    ]
    assert (losses[50] < losses[10]).mean() > 0.8


def test_shared_model_beats_persistence_in_aggregate(spark, fleet_dir):
    result = training.train_shared_model(spark, fleet_dir)
    assert_beats_persistence(
        check_and_join_labels(result, held_out_labels(load(fleet_dir))),
        windows_needed=0,
    )


def test_models_trained_from_raw_files_beat_persistence(spark, fleet_dir):
    labels = labels_for_trained_stations(
        run_sql(PREPROCESS_LOGGER_FILES, fleet_dir).to_pandas()
    )
    rows = check_and_join_labels(
        logger_files.logger_files_to_forecasts(spark, fleet_dir), labels
    )
    np.testing.assert_allclose(rows.persistence, rows.persistence_label, atol=1e-9)
    assert_beats_persistence(rows, windows_needed=500)


def test_published_forecasts_and_errors_match_the_new_models(spark, fleet_dir):
    result = to_sorted_pandas(logger_files.train_evaluate_publish(spark, fleet_dir))
    stations = dict(series(run_sql(PREPROCESS_LOGGER_FILES, fleet_dir).to_pandas()))
    window_counts = {
        station: len(windows(rows, TRAIN)[1]) for station, rows in stations.items()
    }
    expected_counts = {
        station: count for station, count in window_counts.items() if count
    }
    assert dict(zip(result.station_id, result.train_windows)) == expected_counts
    shapes = {
        "w1": (64, 48),
        "b1": 64,
        "w2": (32, 64),
        "b2": 32,
        "w3": (1, 32),
        "b3": 1,
    }
    for row in result.to_dict("records"):
        parts = np.split(
            row["weights"], np.cumsum([np.prod(s) for s in shapes.values()])[:-1]
        )
        saved_model = Model(
            row
            | {name: part.reshape(shapes[name]) for name, part in zip(shapes, parts)}
        )
        rows = stations[row["station_id"]]
        inputs, labels = windows(rows, TEST)
        labels["prediction"] = saved_model.forecast(inputs)
        last_window = rows[["air_temp", "radiation"]].to_numpy()[None, -24:]
        expected = [len(labels), mae(labels, "prediction"), mae(labels, "persistence")]
        expected += [
            *saved_model.forecast(last_window),
            rows.air_temp.min(),
            rows.radiation.max(),
        ]
        columns = (
            "test_windows",
            "mae",
            "persistence_mae",
            "prediction",
            "temp_lo",
            "rad_hi",
        )
        np.testing.assert_allclose([row[name] for name in columns], expected, atol=1e-9)
        assert row["ts"] == rows.ts.max() + HOUR
    scored = result.query("train_windows >= 500 and test_windows > 0")
    assert scored.eval("(persistence_mae - mae) * test_windows").sum() > 0


def test_study_with_custom_site_settings_beats_persistence(spark, fleet_dir):
    fallback_expr = "list_position(names, 'AirTC_2_Avg')"
    sql = PREPROCESS_LOGGER_FILES.replace("data/[^/]*/[^/]*/[^/]*msgg10m", ".*")
    sql = sql.replace(
        fallback_expr, f"coalesce(list_position(names, 'AirTC_1_Avg'), {fallback_expr})"
    )
    sql = sql.replace(
        "_all(names,", "_all([replace(n, 'TC_1', 'TC_2') FOR n IN names],"
    )
    station_labels = []
    for _, rows in series(run_sql(sql, fleet_dir).to_pandas()):
        is_test = rows.ts >= "2025-05-01"
        is_contiguous = rows.ts.groupby(is_test).diff(12) == 12 * HOUR
        labels = rows.assign(actual=rows.air_temp, persistence=rows.air_temp.shift())
        station_labels.append(
            labels[is_contiguous & is_test].assign(
                train_windows=(is_contiguous & ~is_test).sum()
            )
        )
    result = logger_files.run_study_from_settings(spark, fleet_dir)
    rows = check_and_join_labels(
        result, pd.concat(station_labels).query("train_windows > 0")
    )
    assert (rows.train_windows == rows.train_windows_label).all()
    assert ((rows.period == "day") == rows.ts.dt.hour.between(6, 17)).all()
    assert (rows.good == ((rows.prediction - rows.actual).abs() < 1)).all()
    assert_beats_persistence(rows, windows_needed=500)


def test_study_model_beats_ablation_and_persistence(spark, fleet_dir):
    result = to_sorted_pandas(training.run_forecast_study(spark, fleet_dir)).set_index(
        ["metric", "station_id"]
    )
    labels = labels_for_trained_stations(load(fleet_dir))
    stations = labels.assign(error=(labels.persistence - labels.actual).abs()).groupby(
        "station_id"
    )
    errors = result.loc["mae"]
    score_cols = ["model", "ablated", "persistence"]
    assert errors.windows.to_dict() == stations.size().to_dict()
    np.testing.assert_allclose(errors.persistence, stations.error.mean())
    np.testing.assert_allclose(
        result.loc["rmse"][score_cols] ** 2, result.loc["mse"][score_cols]
    )
    np.testing.assert_allclose(
        result.ablation_difference, result.ablated - result.model
    )
    np.testing.assert_allclose(
        result.baseline_difference, result.model - result.persistence
    )
    eligible = errors[stations.train_windows.first() >= 1000]
    model_mae, *baseline_maes = np.average(
        eligible[score_cols], axis=0, weights=eligible.windows
    )
    assert model_mae < min(baseline_maes)


def test_models_with_and_without_radiation_beat_persistence(spark, fleet_dir):
    result = training.retrain_without_radiation(spark, fleet_dir)
    rows = check_and_join_labels(result, labels_for_trained_stations(load(fleet_dir)))
    assert_beats_persistence(rows, "with_radiation")
    assert_beats_persistence(rows, "without_radiation")


def test_ensemble_averages_distinct_members(spark, fleet_dir):
    rows = check_and_join_labels(
        training.seed_ensemble(spark, fleet_dir),
        labels_for_trained_stations(load(fleet_dir)),
    )
    members = np.stack(rows.members)
    assert members.shape[1] == 3 and rows.spread.median() > 0
    np.testing.assert_allclose(rows.prediction, members.mean(axis=1))
    np.testing.assert_allclose(rows.spread, members.std(axis=1))
    assert_beats_persistence(rows)


def test_tuning_scores_all_candidates_on_the_same_rows(spark, fleet_dir):
    result = to_sorted_pandas(training.tune_window_and_rate(spark, fleet_dir))
    stations = [rows for _, rows in series(load(fleet_dir))]
    validation = pd.concat(windows(rows, [2025], 48)[1] for rows in stations)
    grid = {(size, rate) for size in (12, 24, 48) for rate in (0.001, 0.003)}
    assert (
        len(result) == 6 and set(zip(result.window_size, result.learning_rate)) == grid
    )
    for row in result.itertuples():
        window_counts = [
            len(windows(rows, [2024], row.window_size)[1]) for rows in stations
        ]
        assert row.train_windows == sum(window_counts)
        assert row.validation_windows == len(validation)
        assert row.persistence_mae == pytest.approx(mae(validation, "persistence"))
    (chosen,) = result[result.chosen].itertuples()
    assert chosen.validation_mae == result.validation_mae.min() < chosen.persistence_mae


def backtest_labels(data_dir: str) -> pd.DataFrame:
    folds = [
        windows(rows, [year])[1].assign(
            train_windows=(rows.ts.dt.year < year).sum() - 24
        )
        for _, rows in series(load(data_dir))
        for year in rows.ts.dt.year.unique()
    ]
    return pd.concat(folds).query("train_windows > 0")


def test_backtest_beats_persistence(spark, fleet_dir):
    rows = check_and_join_labels(
        training.backtest_by_year(spark, fleet_dir), backtest_labels(fleet_dir)
    )
    assert (rows.train_windows == rows.train_windows_label).all()
    assert_beats_persistence(rows)


def test_shared_models_beat_persistence_at_unseen_stations(spark, fleet_dir):
    result = training.unseen_station_validation(spark, fleet_dir)
    rows = check_and_join_labels(result, held_out_labels(load(fleet_dir)))
    assert (
        set(rows.fold) == {0, 1, 2}
        and rows.groupby("station_id").fold.nunique().max() == 1
    )
    assert_beats_persistence(rows, windows_needed=0)


def test_weights_are_independent_of_other_stations_test_rows_and_partitioning(
    hours, tmp_path
):
    fleet_model = train_fleet(hours, str(tmp_path / "fleet"), recipe=FAST_CONFIG).where(
        "station_id = 1"
    )
    reversed_ts = F.expr(
        "TIMESTAMP_NTZ '2026-07-01' - (ts - TIMESTAMP_NTZ '2026-01-01')"
    )
    station_df = hours.where("station_id = 1").repartition(5)
    station_df = station_df.withColumn(
        "ts", F.when(F.year("ts") == 2026, reversed_ts).otherwise(F.col("ts"))
    )
    isolated_model = train_fleet(
        station_df, str(tmp_path / "alone"), recipe=FAST_CONFIG
    )
    metadata_cols = ("fingerprint", "model_id", "saved_at")
    assert (
        isolated_model.drop(*metadata_cols).collect()
        == fleet_model.drop(*metadata_cols).collect()
    )


def test_held_out_rows_do_not_affect_weights_when_scaler_is_fit_on_train(
    hours, tmp_path
):
    def train_and_collect(df, name: str) -> list:
        config = replace(FAST_CONFIG, fit_on="train", contiguous=True)
        station_models = train_fleet(df, str(tmp_path / name), recipe=config).sort(
            "station_id"
        )
        train_shared(df, str(tmp_path / f"{name}-shared"), recipe=config)
        shared_model = hours.sparkSession.read.parquet(
            str(tmp_path / f"{name}-shared/model")
        )
        return [
            models.drop("saved_at").collect()
            for models in (station_models, shared_model)
        ]

    perturbed_hours = shift_values(
        hours, F.year("ts") == 2026, air_temp=50, radiation=900
    )
    assert train_and_collect(hours, "a") == train_and_collect(perturbed_hours, "b")
    total_windows = pd.read_parquet(tmp_path / "a/models").train_windows.sum()
    assert (
        total_windows
        == pd.read_parquet(tmp_path / "a-shared/checkpoints/networks").train_windows[0]
    )


def test_ranks_hundreds_of_shared_models(spark, tmp_path):
    models = [(f"model-{seed}", *model(seed)) for seed in range(300)]
    rows = [
        row
        for station in (1, 2)
        for row in make_weather_rows(station, datetime(2026, 3, 1), 30)
    ]
    tables = write_tables(tmp_path, shared_models=models, station_hours=rows)
    assert_same_rows(
        scoring.rank_shared_models(spark, tables), run_sql(RANK_SHARED_MODELS, tables)
    )


def test_saved_station_models_reproduce_their_forecasts(hours, awkward_dir, tmp_path):
    models = train_fleet(hours, str(tmp_path))
    result = check_and_join_labels(
        predict(build_test_segments(hours, models)),
        labels_for_trained_stations(load(awkward_dir)),
    )
    stations = dict(series(load(awkward_dir)))
    for model_row in models.toArrow().to_pylist():
        inputs, _ = windows(stations[model_row["station_id"]], TEST)
        station_rows = result[result.station_id == model_row["station_id"]]
        np.testing.assert_allclose(
            station_rows.prediction, Model(model_row).forecast(inputs), atol=1e-9
        )
    assert set(pd.read_parquet(tmp_path / "skipped_stations").station_id) == {
        5,
        8,
        -9,
        11,
        2**62,
    }
    losses = (
        pd.read_parquet(tmp_path / "losses")
        .query("station_id == 1")
        .sort_values("epoch")
    )
    assert list(zip(losses.epoch, losses.progress)) == [
        (10 * n, n / 5) for n in range(1, 6)
    ]
    assert losses.mean_loss.iloc[-1] < losses.mean_loss.iloc[0]


def test_drift_decisions_are_consistent_with_reported_metrics(spark, data_dir):
    result = to_sorted_pandas(training.retrain_on_drift(spark, data_dir))
    first_episodes = result[result.episode == 1]
    is_later_episode = result.episode > 1
    assert list(first_episodes.station_id) == sorted(
        set(held_out_labels(load(data_dir)).station_id)
    )
    prev_episodes = result.astype({"model_id": str}).shift()[is_later_episode]
    assert (result.first_date[is_later_episode] > prev_episodes.trial_end).all()
    model_changed = (
        result.model_id.astype(str)[is_later_episode] != prev_episodes.model_id
    )
    assert (model_changed == (prev_episodes.decision == "promoted")).all()
    last_episodes = result.groupby("station_id").tail(1).dropna(subset="trial_end")
    assert (last_episodes.last_date <= last_episodes.trial_end).all()
    assert (result.drift_date.isna() == (result.decision == "steady")).all()
    drifted = result[result.drift_date.notna()]
    assert len(drifted) > 0
    assert drifted.eval(
        "drift_accuracy < 50 or best_accuracy - drift_accuracy >= 10"
    ).all()
    should_promote = drifted.eval("trial_windows >= 24 and retrained_mae < serving_mae")
    assert (should_promote == (drifted.decision == "promoted")).all()


def test_serviced_stations_are_monitored_through_their_last_day(spark, fleet_dir):
    result = to_sorted_pandas(training.retrain_serviced_stations(spark, fleet_dir))
    labels = held_out_labels(load(fleet_dir, "serviced_hours"))
    last_episodes = result.groupby("station_id").tail(1)
    assert list(last_episodes.last_date) == list(
        labels.groupby("station_id").ts.max().dt.date
    )
    assert "promoted" in set(result[result.episode > 1].decision)


def test_retrained_model_is_promoted_after_temperature_shift(
    spark, fleet_dir, tmp_path
):
    held_out = load(fleet_dir).query("ts.dt.year == 2026").sort_values("ts")
    longest_series = held_out[held_out.station_id == held_out.station_id.mode()[0]]
    shift_ts = longest_series.ts.iloc[24 * 8]
    shifted_rows = [
        (1, r.ts, r.air_temp + 60 * (r.ts >= shift_ts), r.radiation)
        for r in longest_series.itertuples()
    ]
    train_rows = [
        (1, ts.replace(year=2025), *values) for _, ts, *values in shifted_rows
    ]
    hours = make_hours_df(
        spark,
        shifted_rows + train_rows + make_weather_rows(2, datetime(2026, 3, 1), 100),
    )
    station_models = read_table(spark, fleet_dir, "station_models")
    shared_model = read_serving_model(spark, fleet_dir)
    episodes = retrain_drifted(hours, station_models, shared_model, str(tmp_path))
    drifted, steady = episodes.where("episode = 1").sort("station_id").collect()
    assert (drifted.decision, steady.decision) == ("promoted", "steady")
    assert 0 <= (drifted.drift_date - shift_ts.date()).days <= 2
    available_count = sum(
        ts.date() <= drifted.drift_date for _, ts, _, _ in shifted_rows + train_rows
    )
    assert drifted.train_windows == available_count - 24
    promoted = spark.read.parquet(str(tmp_path / "promoted_models"))
    require_columns(promoted, REQUIRED_COLUMNS["station_models"], "promoted_models")
    promotion_count = episodes.where("decision = 'promoted'").count()
    assert [row.station_id for row in promoted.collect()] == [1] * promotion_count


def test_drift_monitoring_continues_after_a_false_alarm(spark, tmp_path):
    def inject_noise_and_drift(station, ts, temperature, radiation):
        is_noisy = datetime(2026, 3, 10) <= ts < datetime(2026, 3, 10, 20)
        offset = 300 * is_noisy * (-1) ** ts.hour + 60 * (ts >= shift_ts)
        return station, ts, temperature + offset, radiation

    shift_ts = datetime(2026, 3, 28)
    train_rows = make_weather_rows(1, datetime(2025, 3, 1), 24 * 40)
    station_models = train_fleet(
        make_hours_df(spark, train_rows), str(tmp_path / "trained")
    )
    test_rows = [
        inject_noise_and_drift(*row)
        for row in make_weather_rows(1, datetime(2026, 3, 1), 24 * 35)
    ]
    hours = make_hours_df(spark, train_rows + test_rows)
    false_alarm, true_alarm = (
        retrain_drifted(hours, station_models, None, str(tmp_path))
        .sort("episode")
        .collect()
    )
    assert (
        false_alarm.decision == "rejected" and false_alarm.trial_end < shift_ts.date()
    )
    assert (
        true_alarm.model_id == false_alarm.model_id
        and true_alarm.drift_date == shift_ts.date()
    )
    assert (
        true_alarm.train_windows > false_alarm.train_windows
        and true_alarm.retrained_mae is not None
    )
