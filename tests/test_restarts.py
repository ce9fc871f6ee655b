"""Batch and streaming jobs recover correctly when restarted after a mid-write failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stationcast.jobs.incremental import (
    select_feed_columns,
    feed_store,
    file_store,
    load_new_files,
    quarantine_table,
)
from stationcast.jobs.study import forecast_from_logger_folders
from stationcast.jobs.training import train_fleet, train_on_exact_gradient, train_shared
from stationcast.learning.models import read_serving_model
from stationcast.plans import logger_files_sql, streams_sql
from stationcast.settings import TRAINING_CONFIG
from stationcast.sources.logger_folders import write_logger_files
from stationcast.sources.tables import read_table
from stationcast.streaming import forecasts, ingest, live_service, online_learning
from stationcast.streaming.replay import (
    split_by_arrival,
    run_available_now,
    read_table_stream,
)
from tests.awkward_fleet import (
    make_df,
    make_hours_df,
    shared_models,
    make_weather_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql

FAST_CONFIG = replace(TRAINING_CONFIG, epochs=4)


@contextmanager
def stopped_while_writing(folder: str) -> Iterator[None]:
    """Fail the Parquet write to `folder`, leaving no _SUCCESS marker, and expect the error."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        if path.endswith(folder):
            (Path(path) / "_SUCCESS").unlink()
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        yield


def list_files_recursively(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


def assert_all_damaged_files_are_quarantined(
    spark, output_dir: str, data_dir: str
) -> None:
    sql = f"""SELECT station_id, path, status, first_bad_line, content
        FROM ({logger_files_sql.VALIDATE_LOGGER_FILES}) JOIN logger_files USING (station_id, path)
        WHERE status <> 'ok'"""
    assert_same_rows(
        quarantine_table(spark, output_dir).read_all_versions(), run_sql(sql, data_dir)
    )


@pytest.fixture
def hours(spark, awkward_dir):
    return read_table(spark, awkward_dir, "station_hours")


@pytest.fixture
def archive(spark, awkward_dir):
    return read_table(spark, awkward_dir, "logger_files")


@pytest.mark.parametrize(
    "table", ["loaded_files", "quarantine", "first_readings", "hourly"]
)
def test_file_loader_resumes_interrupted_run(
    spark, archive, awkward_dir, tmp_path, table
):
    output_dir = str(tmp_path)
    with stopped_while_writing(f"{table}/updates/era=0/version=0"):
        load_new_files(
            archive.where("delivered_at < TIMESTAMP_NTZ '2026-06-02'"), output_dir
        )
    expected = run_sql(logger_files_sql.UPSERT_HOURLY_FROM_FILES, awkward_dir)
    assert_same_rows(load_new_files(archive, output_dir), expected)
    assert_all_damaged_files_are_quarantined(spark, output_dir, awkward_dir)
    written_files = list_files_recursively(tmp_path)
    load_new_files(archive, output_dir)
    assert list_files_recursively(tmp_path) == written_files


def test_corrected_file_rewrites_only_affected_hours(archive, tmp_path):
    load_new_files(archive.where("path <> 'data/03/31/B_msgg10m.dat'"), str(tmp_path))
    load_new_files(archive, str(tmp_path))
    update = pd.read_parquet(tmp_path / "hourly/updates/era=0/version=1").sort_values(
        "ts"
    )
    assert list(zip(update.ts.dt.hour, update.deleted)) == [(2, False), (5, True)]


def test_feed_merge_is_idempotent(spark, awkward_dir, tmp_path):
    messages = select_feed_columns(read_table(spark, awkward_dir, "readings"))
    store = feed_store(spark, str(tmp_path))
    store.merge(messages, version=0)
    store.merge(messages, version=1)
    assert (
        store.hours.read_update(1).isEmpty() and store.firsts.read_update(1).isEmpty()
    )


def test_logger_stream_replays_uncommitted_batch(spark, archive, awkward_dir, tmp_path):
    input_dir = str(tmp_path / "watched")
    output_dir = str(tmp_path / "out")
    early_df, late_df = split_by_arrival(archive, "delivered_at", parts=2)
    write_logger_files(early_df, input_dir)
    ingest.publish_new_file_manifest(spark, input_dir, output_dir)
    with stopped_while_writing("hourly/updates/era=0/version=0"):
        run_available_now(ingest.ingest_logger_folders(spark, input_dir, output_dir))
    write_logger_files(late_df, input_dir)
    for _ in range(2):
        ingest.publish_new_file_manifest(spark, input_dir, output_dir)
    run_available_now(ingest.ingest_logger_folders(spark, input_dir, output_dir))
    expected = run_sql(streams_sql.STREAM_LOGGER_FILES, awkward_dir)
    assert_same_rows(
        file_store(spark, output_dir).hours.read().select(expected.column_names),
        expected,
    )
    assert_all_damaged_files_are_quarantined(spark, output_dir, awkward_dir)


@pytest.mark.parametrize(
    ("stream", "half_written"),
    [
        ("feed", "hourly"),
        ("feed", "first_readings"),
        ("scalers", "scalers"),
        ("forecasts", "forecasts"),
        ("forecasts", "latest_rows"),
        ("scorecard", "daily_scorecards"),
        ("scorecard", "values"),
    ],
)
def test_table_streams_replay_uncommitted_batch(
    spark, awkward_dir, tmp_path, stream, half_written
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    forecast_job = partial(
        forecasts.issue_forecasts, model=read_serving_model(spark, awkward_dir)
    )
    hourly_arrival_cols = {"station_hours": "ts"}
    job, arrival_cols, table, sql = {
        "feed": (
            ingest.ingest_feed,
            {"readings": "received_at"},
            feed_store(spark, output_dir).hours,
            streams_sql.STREAM_HOURLY_MEANS,
        ),
        "scalers": (
            ingest.track_scalers,
            hourly_arrival_cols,
            ingest.scaler_table(spark, output_dir),
            streams_sql.STREAM_SCALER_RANGES,
        ),
        "forecasts": (
            forecast_job,
            hourly_arrival_cols,
            forecasts.forecast_table(spark, output_dir),
            streams_sql.STREAM_NEXT_HOUR_FORECASTS,
        ),
        "scorecard": (
            forecasts.monitor_forecasts,
            {"forecasts": "logged_at"} | hourly_arrival_cols,
            forecasts.scorecard_table(spark, output_dir),
            streams_sql.STREAM_DAILY_SCORECARD,
        ),
    }[stream]
    writer = job(
        *[read_table_stream(spark, input_dir, name) for name in arrival_cols],
        output_dir=output_dir,
    )

    def write_input_batch(batch_index: int) -> None:
        for name, arrival_col in arrival_cols.items():
            batch_df = split_by_arrival(
                read_table(spark, awkward_dir, name), arrival_col, parts=2
            )[batch_index]
            batch_df.write.parquet(f"{input_dir}/{name}", mode="append")

    write_input_batch(0)
    with stopped_while_writing(f"{half_written}/updates/era=0/version=0"):
        run_available_now(writer)
    write_input_batch(1)
    run_available_now(writer)
    assert_same_rows(table.read(), run_sql(sql, awkward_dir))


def test_forecast_stream_rejects_rows_older_than_issued_forecasts(
    spark, awkward_dir, tmp_path
):
    stream = read_table_stream(spark, str(tmp_path), "station_hours")
    writer = forecasts.issue_forecasts(
        stream, read_serving_model(spark, awkward_dir), str(tmp_path)
    )
    oldest_row, *newer_rows = make_weather_rows(1, datetime(2026, 3, 1), 30)
    make_hours_df(spark, newer_rows).write.parquet(
        str(tmp_path / "station_hours"), mode="append"
    )
    run_available_now(writer)
    make_hours_df(spark, [oldest_row]).write.parquet(
        str(tmp_path / "station_hours"), mode="append"
    )
    with pytest.raises(StreamingQueryException, match="out of time order"):
        run_available_now(writer)


def test_fleet_training_resumes_with_unsaved_stations(hours, tmp_path):
    output_dir = str(tmp_path / "stopped")
    with stopped_while_writing("models/updates/era=0/version=1"):
        train_fleet(hours, output_dir, recipe=FAST_CONFIG, stations_per_wave=3)
    first_batch_dir = tmp_path / "stopped/models/updates/era=0/version=0"
    saved_files = list_files_recursively(first_batch_dir)
    resumed = (
        train_fleet(hours, output_dir, recipe=FAST_CONFIG)
        .drop("saved_at")
        .sort("station_id")
        .collect()
    )
    assert list_files_recursively(first_batch_dir) == saved_files and 0 < len(
        pd.read_parquet(first_batch_dir)
    ) < len(resumed)
    uninterrupted = train_fleet(hours, str(tmp_path / "unbroken"), recipe=FAST_CONFIG)
    assert resumed == uninterrupted.drop("saved_at").sort("station_id").collect()


def test_fleet_training_retrains_only_stations_with_changed_data(hours, tmp_path):
    train_fleet(
        hours.where("station_id <> 4 OR year(ts) > 2024"),
        str(tmp_path),
        recipe=FAST_CONFIG,
    )
    models = train_fleet(hours, str(tmp_path), recipe=FAST_CONFIG)
    assert list(
        pd.read_parquet(tmp_path / "models/updates/era=0/version=1").station_id
    ) == [4]
    assert [row.train_windows for row in models.where("station_id = 4").collect()] == [
        116
    ]


def test_shared_training_rejects_checkpoints_from_different_data(hours, tmp_path):
    train_shared(hours, str(tmp_path), recipe=FAST_CONFIG)
    with pytest.raises(ValueError, match="other data"):
        train_shared(hours.where("station_id <> 7"), str(tmp_path), recipe=FAST_CONFIG)


def test_restart_with_different_config_is_rejected(hours, tmp_path):
    train_fleet(hours, str(tmp_path), recipe=FAST_CONFIG)
    with pytest.raises(ValueError, match="use a new folder"):
        train_fleet(hours, str(tmp_path), recipe=replace(FAST_CONFIG, seed=1))


def test_exact_gradient_training_resumes_from_last_complete_checkpoint(
    spark, hours, awkward_dir, tmp_path
):
    initial_model = read_serving_model(spark, awkward_dir)
    with stopped_while_writing("checkpoints/update-12"):
        train_on_exact_gradient(hours, str(tmp_path / "stopped"), 12, initial_model)
    resumed = train_on_exact_gradient(hours, str(tmp_path / "stopped"), 12)
    assert_same_rows(
        resumed,
        train_on_exact_gradient(hours, str(tmp_path / "whole"), 12, initial_model),
        0,
    )
    models = [
        spark.read.parquet(str(tmp_path / name / "model"))
        for name in ("stopped", "whole")
    ]
    assert models[0].drop("saved_at").collect() == models[1].drop("saved_at").collect()
    with pytest.raises(ValueError, match="no checkpoint"):
        train_on_exact_gradient(hours, str(tmp_path / "new"), 12)
    with pytest.raises(ValueError, match="use a new folder"):
        train_on_exact_gradient(
            hours.where("station_id <> 7"), str(tmp_path / "whole"), 14
        )


def test_end_to_end_job_reruns_only_incomplete_stages(spark, archive, tmp_path):
    input_dir = str(tmp_path / "stations")
    output_dir = tmp_path / "stopped"
    write_logger_files(archive, input_dir)
    run_job = partial(
        forecast_from_logger_folders, spark, input_dir, recipe=FAST_CONFIG
    )
    with stopped_while_writing("/quarantine"):
        run_job(str(output_dir))
    with stopped_while_writing("/forecasts"):
        run_job(str(output_dir))
    committed_files = list_files_recursively(
        output_dir / "hourly"
    ) | list_files_recursively(output_dir / "models")
    resumed = run_job(str(output_dir))
    assert (
        list_files_recursively(output_dir / "hourly")
        | list_files_recursively(output_dir / "models")
        == committed_files
    )
    assert_same_rows(resumed, run_job(str(tmp_path / "unbroken")), tolerance=0)
    daily_scores = spark.read.parquet(str(output_dir / "daily_scorecards"))
    assert daily_scores.agg(F.sum("number_pred")).first()[0] == resumed.count() == 16
    assert (output_dir / "quarantine/_SUCCESS").exists()


def test_end_to_end_job_detects_changed_input_dir_and_new_files(
    spark, archive, tmp_path
):
    def run_and_collect_station_ids(input_name: str) -> set[int]:
        job_dirs = (str(tmp_path / input_name), str(tmp_path / "out"))
        result = forecast_from_logger_folders(spark, *job_dirs, recipe=FAST_CONFIG)
        return {row.station_id for row in result.collect()}

    def write_station_files(station_id: int, input_name: str) -> None:
        files = archive.where("station_id = 3").withColumn(
            "station_id", F.lit(station_id)
        )
        write_logger_files(files, str(tmp_path / input_name))

    write_station_files(3, "first")
    write_station_files(30, "second")
    assert (
        run_and_collect_station_ids("first"),
        run_and_collect_station_ids("second"),
    ) == ({3}, {30})
    write_station_files(31, "second")
    assert run_and_collect_station_ids("second") == {30, 31}


def test_split_by_arrival_returns_three_batches_for_skewed_arrivals(spark):
    arrival_times = [datetime(2026, 6, day) for day in [1, *[2] * 98, 3]]
    files = make_df(
        spark,
        "logger_files",
        [(1, str(i), ts, "") for i, ts in enumerate(arrival_times)],
    )
    assert [
        batch_df.count() for batch_df in split_by_arrival(files, "delivered_at")
    ] == [1, 98, 1]


def test_online_learning_quarantines_late_and_duplicate_rows(
    spark, awkward_dir, tmp_path
):
    def run_online_learning(run_name: str, *batches: list[tuple]) -> str:
        run_dir = str(tmp_path / run_name)
        stream = read_table_stream(spark, run_dir, "station_hours")
        model = read_serving_model(spark, awkward_dir)
        writer = online_learning.learn_online(stream, model, run_dir)
        for rows in batches:
            make_hours_df(spark, rows).write.parquet(
                f"{run_dir}/station_hours", mode="append"
            )
            run_available_now(writer)
        return run_dir

    rows = make_weather_rows(1, datetime(2026, 3, 1), 120)
    late_row = rows.pop(5)
    clean_dir = run_online_learning("tidy", rows)
    dirty_dir = run_online_learning(
        "untidy", rows[:60], [late_row, rows[59]], [*rows[60:], rows[80], rows[20]]
    )
    read_forecasts = partial(online_learning.read_online_forecasts, spark)
    assert_same_rows(read_forecasts(dirty_dir), read_forecasts(clean_dir))
    expected_late_df = make_hours_df(spark, [late_row, rows[59], rows[80], rows[20]])
    assert_same_rows(online_learning.read_late_rows(spark, dirty_dir), expected_late_df)


def test_live_service_updates_only_forecasts_affected_by_late_messages(
    spark, awkward_dir, tmp_path
):
    rng, output_dir = Random(0), str(tmp_path / "out")
    dense = make_weather_rows(1, datetime(2025, 12, 28), 200)
    sparse = make_weather_rows(2, datetime(2024, 1, 1), 90, step=timedelta(days=6))
    short = make_weather_rows(3, datetime(2026, 3, 31), 26)

    def make_messages(
        message_id: int, rows: list[tuple], temp_offset: float | None = 0.0
    ) -> list[tuple]:
        is_temp_missing = temp_offset is None
        adjusted_rows = [
            (s, ts, None if is_temp_missing else t + temp_offset, r)
            for s, ts, t, r in rows
        ]
        return [
            (message_id, station_id, ts, ts, *values)
            for station_id, ts, *values in adjusted_rows
        ]

    # Later batches have lower message IDs, so they replace stored readings during deduplication.
    batches = [
        make_messages(9, rng.sample(dense + sparse, 270) + short),
        make_messages(8, [dense[95], sparse[40], short[0]], None)
        + make_messages(8, dense[150:152], 1.0),
        make_messages(7, [sparse[2]], None) + make_messages(7, [dense[10], sparse[88]]),
        make_messages(6, dense + sparse),
    ]
    feed = read_table_stream(spark, str(tmp_path), "readings")
    writer = live_service.serve_feed(
        feed, read_serving_model(spark, awkward_dir), output_dir
    )
    table, sent_messages, previous_rows = (
        live_service.live_forecast_table(spark, output_dir),
        [],
        set(),
    )
    for version, batch in enumerate(batches):
        make_df(spark, "readings", batch).write.parquet(
            str(tmp_path / "readings"), mode="append"
        )
        if version == 1:
            with stopped_while_writing("forecasts/updates/era=0/version=1"):
                run_available_now(writer)
        run_available_now(writer)
        sent_messages += batch
        inputs = {"readings": sent_messages, "shared_models": shared_models()}
        data_dir = write_tables(tmp_path / str(version), **inputs)
        expected = run_sql(streams_sql.STREAM_FEED_TO_FORECASTS, data_dir)
        assert_same_rows(table.read(), expected)
        current_rows = {tuple(row.values()) for row in expected.to_pylist()}
        written_keys = {row[:2] for row in table.read_update(version).collect()}
        assert written_keys == {row[:2] for row in current_rows - previous_rows}
        previous_rows = current_rows
