"""A reference Adam optimizer reproduces the stored weights from Spark's batch assignments."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from stationcast.jobs.datasets import store_windows, train_with_batch_log
from stationcast.jobs.training import train_fleet, init_shared_model
from stationcast.learning.models import to_layer_columns, flatten_weights
from stationcast.learning.training import fit_stored_windows
from stationcast.operators.partitioning import task_count
from stationcast.operators.splits import deal_batches
from stationcast.plans import training
from stationcast.plans import windows as window_queries
from stationcast.settings import TRAINING_CONFIG
from stationcast.sources.tables import read_table
from tests.awkward_fleet import make_hours_df, make_weather_rows
from tests.brute_force import TRAIN, Model, Scaler, load, series, windows
from tests.comparing import assert_same_rows, to_sorted_pandas


def replay(
    model: Model, rows: pd.DataFrame, epoch_batches: list[pd.Series]
) -> tuple[list, np.ndarray]:
    """Train on timestamp-indexed batch numbers and return per-epoch losses and final weights."""
    (inputs, labels), scaler = windows(rows, TRAIN), Scaler.fitted(rows)
    features = (
        scaler.inputs(inputs).astype(np.float32).astype(float).reshape(inputs.shape)
    )
    targets = pd.Series(
        scaler.label(labels.actual).astype(np.float32), labels.ts, dtype=float
    )
    model.scaler, losses = Scaler(np.zeros(2), np.ones(2)), []
    for batch_nos in epoch_batches:
        indices = targets.index.get_indexer(batch_nos.index)
        batches = [
            indices[batch_nos.to_numpy() == batch_no]
            for batch_no in range(batch_nos.max() + 1)
        ]
        losses.append(
            np.mean([model.learn(features[b], targets.iloc[b], 0.001) for b in batches])
        )
    return losses, np.concatenate([param.ravel() for param in model.weights.values()])


def test_replaying_logged_batches_reproduces_losses_and_weights(spark, data_dir):
    result = to_sorted_pandas(training.train_on_listed_batches(spark, data_dir))
    assignments = to_sorted_pandas(
        window_queries.assign_batches(spark, data_dir)
    ).groupby(["station_id", "epoch"])
    assert list(result) == [
        "station_id",
        "epoch",
        "windows",
        "batch_nos",
        "loss",
        "weights",
    ]
    for station, rows in series(load(data_dir)):
        batch_log, timestamps = (
            result[result.station_id == station],
            windows(rows, TRAIN)[1].ts,
        )
        assert list(batch_log.epoch) == (list(range(1, 51)) if len(timestamps) else [])
        if batch_log.empty:
            continue
        assert (
            set(batch_log.windows) == {len(timestamps)}
            and batch_log.weights.iloc[:-1].isna().all()
        )
        for epoch, batch_nos in enumerate(batch_log.batch_nos[:3], 1):
            assert list(batch_nos) == list(
                assignments.get_group((station, epoch)).batch_no
            )
        epoch_batches = [
            pd.Series(batch_nos, timestamps) for batch_nos in batch_log.batch_nos
        ]
        losses, weights = replay(Model.shared(data_dir, "initial"), rows, epoch_batches)
        np.testing.assert_allclose(batch_log.loss, losses, rtol=0, atol=1e-7)
        np.testing.assert_allclose(
            batch_log.weights.iloc[-1], weights, rtol=0, atol=1e-7
        )


@pytest.mark.parametrize("contiguous", [False, True])
def test_train_fleet_matches_spark_batch_assignments(
    spark, awkward_dir, tmp_path, contiguous
):
    config = replace(TRAINING_CONFIG, epochs=2, contiguous=contiguous)
    hours = read_table(spark, awkward_dir, "station_hours").where("station_id = 1")
    assignments = to_sorted_pandas(
        deal_batches(hours, recipe=config).where("epoch > 0")
    ).set_index("ts")
    initial_model = to_layer_columns(
        init_shared_model("start", hours, config).as_row(spark), config.sizes
    ).first()
    epoch_batches = [
        batch_nos for _, batch_nos in assignments.groupby("epoch").batch_no
    ]
    _, weights = replay(
        Model(initial_model.asDict()), dict(series(load(awkward_dir)))[1], epoch_batches
    )
    (stored_weights,) = (
        train_fleet(hours, str(tmp_path), recipe=config)
        .select(flatten_weights(3))
        .first()
    )
    np.testing.assert_allclose(stored_weights, weights, atol=1e-5)


def test_single_precision_windows_equal_downcast_double_precision(
    spark, awkward_dir, tmp_path
):
    hours = read_table(spark, awkward_dir, "station_hours")
    float_df = store_windows(hours, str(tmp_path / "single"), single_precision=True)
    assert float_df.dtypes[-2:] == [("features", "array<float>"), ("y", "float")]
    assert_same_rows(
        float_df, store_windows(hours, str(tmp_path / "double")).to(float_df.schema), 0
    )


def test_partition_size_stays_bounded_as_stored_windows_grow(spark):
    total_windows = 100_000 * task_count(spark)
    windows_df = spark.range(total_windows).selectExpr(
        "id DIV 2000 AS station_id", "id AS ts", "array(0F, 1F) AS features", "1F AS y"
    )
    config = replace(TRAINING_CONFIG, window=1, hidden=(2,), epochs=1, batch_size=2000)
    runs = fit_stored_windows(windows_df, config)
    task_sizes = to_sorted_pandas(
        runs.selectExpr("spark_partition_id() AS task", "train_windows")
    )
    task_sizes = task_sizes.groupby("task").train_windows.sum()
    assert task_sizes.sum() == total_windows and task_sizes.max() < 80_000


def test_batch_log_uses_small_row_groups_to_limit_reader_memory(spark, tmp_path):
    num_stations = 6 * task_count(spark)
    start = datetime(2025, 3, 1)
    rows = [
        row
        for station in range(num_stations)
        for row in make_weather_rows(station, start, 26)
    ]
    assert (
        train_with_batch_log(make_hours_df(spark, rows), str(tmp_path)).count()
        == 50 * num_stations
    )
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "epochs").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert max(group.num_rows for group in row_groups) <= 256
