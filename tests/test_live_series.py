"""Live serving and shared models support custom keys and channels. Test feeds are synthetic."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from stationcast.cli import main
from stationcast.jobs.incremental import feed_store, file_store, load_new_files
from stationcast.jobs.training import train_fleet
from stationcast.learning.models import load_shared_model, read_serving_model
from stationcast.plans import streams, streams_sql, training
from stationcast.settings import LoggerFormat, TrainingConfig
from stationcast.sources.hourly_csv import write_fleet_csv
from stationcast.sources.logger_folders import write_logger_files
from stationcast.streaming import forecasts, ingest, live_service
from stationcast.streaming.replay import run_available_now, read_table_stream
from tests.awkward_fleet import (
    HOUR,
    LOGGER_HEADER,
    make_df,
    make_logger_text,
    model,
    make_weather_rows,
)
from tests.comparing import assert_same_rows, to_sorted_pandas, run_sql

MAST_CONFIG = TrainingConfig(
    ("site", "height"), ("wind", "air_temp", "radiation"), 4, (8,), epochs=2
)
KEYS = list(MAST_CONFIG.keys)
CHANNELS = list(MAST_CONFIG.channels)
KEY_SCHEMA = "site string, height string"
CLI_OPTIONS = f"--keys {' '.join(KEYS)} --channels {' '.join(CHANNELS)}"


@pytest.fixture(scope="module")
def messages() -> pd.DataFrame:
    """Build three series for one station, spanning a year boundary.

    Late messages insert, update and delete hourly rows.
    """
    start_offsets = {("a", "2"): 30, ("a", "10"): 30, ("b/'c", "2"): 2}
    readings = pd.DataFrame(
        [
            (*key, ts, air_temp, radiation, radiation**0.5 + series_index)
            for series_index, (key, offset_hours) in enumerate(start_offsets.items())
            for _, ts, air_temp, radiation in make_weather_rows(
                series_index, datetime(2026, 1, 1) - offset_hours * HOUR, 60
            )
        ],
        columns=[*KEYS, "ts", "air_temp", "radiation", "wind"],
    ).assign(station_id=1, reading_id=9, late=lambda rows: rows.index % 23 == 11)
    corrections = pd.concat(
        [readings[5::31].assign(wind=3.0), readings[1::37].assign(wind=np.nan)]
    )
    rows = pd.concat(
        [readings, corrections.assign(reading_id=1, late=True)], ignore_index=True
    )
    return rows.assign(received_at=rows.ts)


def write_to_inbox(
    rows: pd.DataFrame, inbox, name: str, table: str = "readings"
) -> None:
    (inbox / table).mkdir(exist_ok=True)
    rows.to_parquet(
        inbox / table / f"{name}.parquet", coerce_timestamps="us", index=False
    )


def reference_hours(messages: pd.DataFrame) -> pd.DataFrame:
    deduplicated = messages.sort_values("reading_id").drop_duplicates([*KEYS, "ts"])
    return deduplicated[list(MAST_CONFIG.columns)].dropna().sort_values("ts")


def make_hours_table(spark, messages: pd.DataFrame, folder):
    write_to_inbox(reference_hours(messages), folder, "all", "station_hours")
    return spark.read.parquet(str(folder / "station_hours"))


def reference_forecasts(hours: pd.DataFrame, models: dict) -> pd.DataFrame:
    rows = []
    for key, model_row in models.items():
        series = hours.groupby(KEYS).get_group(key)
        prefixes = ("wind", "temp", "rad")
        lo, hi = (
            np.array([model_row[f"{prefix}_{bound}"] for prefix in prefixes])
            for bound in ("lo", "hi")
        )
        for end in range(MAST_CONFIG.window, len(series) + 1):
            window = series.iloc[end - MAST_CONFIG.window : end]
            inputs = ((window[CHANNELS].to_numpy() - lo) / (hi - lo)).ravel()
            hidden = np.maximum(np.dot(model_row.w1, inputs) + model_row.b1, 0)
            prediction = (np.dot(model_row.w2, hidden) + model_row.b2)[0] * (
                hi[0] - lo[0]
            ) + lo[0]
            last_row = window.iloc[-1]
            rows.append(
                (*key, last_row.ts + HOUR, window.ts.iloc[0], prediction, last_row.wind)
            )
    return pd.DataFrame(
        rows, columns=[*KEYS, "ts", "first_ts", "prediction", "persistence"]
    )


@pytest.mark.parametrize("contiguous", [False, True])
def test_per_series_models_update_forecasts_on_late_messages(
    spark, messages, tmp_path, contiguous
):
    hours = make_hours_table(spark, messages, tmp_path)
    config = replace(MAST_CONFIG, contiguous=contiguous)
    model_rows = train_fleet(hours, f"{tmp_path}/own", recipe=config).collect()
    models = {(row.site, row.height): row for row in model_rows}
    assert len(models) == 2
    for is_late, batch in messages.groupby("late"):
        write_to_inbox(batch, tmp_path, f"late-{is_late}")
        main(f"stream live {tmp_path} {tmp_path}/live --models {tmp_path}/own".split())
        expected = reference_forecasts(
            reference_hours(messages[messages.late <= is_late]), models
        )
        expected["model_id"] = [
            models[key].model_id for key in zip(expected.site, expected.height)
        ]
        if contiguous:
            expected = expected[
                expected.ts - expected.first_ts == MAST_CONFIG.window * HOUR
            ]
        table = live_service.fleet_forecast_table(spark, f"{tmp_path}/live", KEY_SCHEMA)
        assert_same_rows(table.read(), expected)


def test_trains_evaluates_and_serves_shared_model_on_custom_series(
    spark, messages, tmp_path
):
    write_fleet_csv(
        make_hours_table(spark, messages, tmp_path), f"{tmp_path}/csv", MAST_CONFIG
    )
    train_options = "--window 4 --hidden 8 --epochs 2"
    main(
        f"train-shared {tmp_path}/csv {tmp_path}/shared {CLI_OPTIONS} {train_options}".split()
    )
    model_df = spark.read.parquet(f"{tmp_path}/shared/model")
    models = dict.fromkeys(zip(messages.site, messages.height), model_df.first())
    expected = reference_forecasts(reference_hours(messages), models)

    model_options = f"--shared-models {tmp_path}/shared/model --keys site height"
    write_to_inbox(messages, tmp_path, "all")
    main(f"stream live {tmp_path} {tmp_path}/live {model_options}".split())
    table = live_service.live_forecast_table(spark, f"{tmp_path}/live", KEY_SCHEMA)
    assert_same_rows(table.read(), expected)

    hours = reference_hours(messages)
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for year, batch in hours.groupby(hours.ts.dt.year):
        write_to_inbox(batch, upload_dir, str(year), "station_hours")
        main(f"stream forecasts {upload_dir} {tmp_path}/issued {model_options}".split())
    table = forecasts.forecast_table(spark, f"{tmp_path}/issued", KEY_SCHEMA)
    assert_same_rows(table.read(), expected.drop(columns="first_ts"))

    main(f"evaluate {tmp_path}/csv {tmp_path}/reports {model_options}".split())
    # A window followed by a gap is scored against the next available row.
    residuals = pd.read_parquet(tmp_path / "reports/residuals").astype(
        {"ts": expected.ts.dtype}
    )
    scored = pd.merge_asof(
        residuals.sort_values("ts"), expected.sort_values("ts"), "ts", by=KEYS
    )
    assert len(scored) > 90
    np.testing.assert_allclose(scored.prediction_x, scored.prediction_y)
    with pytest.raises(ValueError, match="needs a model of"):
        load_shared_model(model_df, "current")


def test_hours_and_scalers_support_custom_series_and_reject_schema_mismatch(
    spark, messages, tmp_path
):
    for is_late, batch in messages.groupby("late"):
        write_to_inbox(batch, tmp_path, f"late-{is_late}")
        main(f"stream feed {tmp_path} {tmp_path}/out {CLI_OPTIONS}".split())
    store = feed_store(
        spark, f"{tmp_path}/out", key_schema=KEY_SCHEMA, channels=CHANNELS
    )
    hours = make_hours_table(spark, messages, tmp_path)
    assert_same_rows(store.hours.read().select(*MAST_CONFIG.columns), hours)
    with pytest.raises(ValueError, match="use a new folder"):
        main(f"stream feed {tmp_path} {tmp_path}/out".split())

    main(f"stream scalers {tmp_path} {tmp_path}/ranges {CLI_OPTIONS}".split())
    ranges = ingest.scaler_table(spark, f"{tmp_path}/ranges", KEY_SCHEMA).read()
    by_channel = (
        reference_hours(messages)
        .melt(KEYS, CHANNELS, "channel")
        .groupby([*KEYS, "channel"])
    )
    expected = by_channel.value.agg(lo="min", hi="max").reset_index()
    assert_same_rows(ranges.select(*expected.columns), expected)
    with pytest.raises(Exception, match="has no mast"):
        main(f"stream scalers {tmp_path} {tmp_path}/other --keys mast".split())


def test_extra_channel_in_late_file_inserts_updates_and_deletes_hours(spark, tmp_path):
    def make_logger_file(name: str, humidities: dict[str, object]) -> tuple:
        lines = [
            f'"2026-04-01 {time}:00",1,2,{value}' for time, value in humidities.items()
        ]
        text = make_logger_text(*lines, names=f"{LOGGER_HEADER},RH")
        return (1, f"data/04/01/{name}_msgg10m.dat", datetime(2026, 5, 1), text)

    first_file = make_logger_file(
        "b", {"00:00": 40, "00:10": 50, "01:00": 60, "02:00": "wet"}
    )
    late_file = make_logger_file("a", {"00:10": 70, "01:00": "NAN", "02:10": 80})
    logger_format = LoggerFormat(further_channels=(("humidity", "RH"),))
    input_dir = f"{tmp_path}/stations"
    output_dir = f"{tmp_path}/streamed"
    for files, expected in (
        ([first_file], {0: 45, 1: 60}),
        ([first_file, late_file], {0: 55, 2: 80}),
    ):
        batch_hours = load_new_files(
            make_df(spark, "logger_files", files), f"{tmp_path}/loaded", logger_format
        )
        write_logger_files(make_df(spark, "logger_files", files[-1:]), input_dir)
        main(
            f"stream logger-files {input_dir} {output_dir} --further-channels humidity=RH".split()
        )
        for hours in (
            batch_hours,
            file_store(spark, output_dir, logger_format.channels).hours.read(),
        ):
            assert {row.ts.hour: row.humidity for row in hours.collect()} == expected
    with pytest.raises(ValueError, match="use a new folder"):
        load_new_files(
            make_df(spark, "logger_files", [late_file]), f"{tmp_path}/loaded"
        )


def test_switching_models_does_not_rewrite_issued_forecasts(
    spark, awkward_dir, tmp_path
):
    start = datetime(2026, 3, 1)
    output_dir = str(tmp_path / "out")
    rows = [
        (9, s, ts, ts, *values)
        for n in (1, 2)
        for s, ts, *values in make_weather_rows(n, start, 40)
    ]
    feed = read_table_stream(spark, str(tmp_path), "readings")
    shared_model = read_serving_model(spark, awkward_dir)
    station_models = make_df(
        spark, "station_models", [(7, 1, *model(7)), (8, 1, *model(8))]
    )
    readings = make_df(spark, "readings", rows)
    before_cutoff = "ts < TIMESTAMP_NTZ '2026-03-02 06:00:00'"

    readings.where(before_cutoff).write.parquet(f"{tmp_path}/readings", mode="append")
    run_available_now(live_service.serve_feed(feed, shared_model, output_dir))
    before = to_sorted_pandas(
        live_service.live_forecast_table(spark, output_dir).read()
    )
    readings.where(f"NOT {before_cutoff}").write.parquet(
        f"{tmp_path}/readings", mode="append"
    )
    run_available_now(
        live_service.serve_fleet(feed, station_models, shared_model, output_dir)
    )

    after = to_sorted_pandas(
        live_service.fleet_forecast_table(spark, output_dir).read()
    )
    is_new = after.ts > before.ts.max()
    assert_same_rows(after[~is_new].drop(columns="model_id"), before, tolerance=0)
    assert len(after) == 2 * 17 and is_new.sum() == 20
    assert (after.model_id.fillna(0) == 8 * (is_new & (after.station_id == 1))).all()


def test_station_models_serve_all_stations_with_enough_training_data(spark, fleet_dir):
    result = to_sorted_pandas(streams.stream_own_model_forecasts(spark, fleet_dir))
    shared_forecasts = run_sql(
        streams_sql.STREAM_FEED_TO_FORECASTS, fleet_dir
    ).to_pandas()
    hours = run_sql(streams_sql.STREAM_HOURLY_MEANS, fleet_dir).to_pandas()
    train_counts = hours[hours.ts.dt.year.isin([2024, 2025])].station_id.value_counts()
    trained_ids = train_counts.index[train_counts > 24]
    inputs = shared_forecasts.drop(columns="prediction")
    assert_same_rows(result[inputs.columns], inputs)
    assert (result.model_id.notna() == result.station_id.isin(trained_ids)).all()
    fallback_rows = result[result.model_id.isna()].drop(columns="model_id")
    assert_same_rows(
        fallback_rows, shared_forecasts[~shared_forecasts.station_id.isin(trained_ids)]
    )
    in_sample = result.dropna().merge(hours[hours.ts.dt.year.isin([2024, 2025])])
    errors = (
        in_sample[["prediction", "persistence"]]
        .sub(in_sample.air_temp, axis=0)
        .abs()
        .mean()
    )
    assert errors.prediction < errors.persistence


def test_shared_humidity_model_beats_persistence_on_the_test_year(
    spark, large_fleet_dir
):
    result = to_sorted_pandas(
        training.train_shared_humidity_model(spark, large_fleet_dir)
    )
    labels_sql = f"""
        SELECT station_id, ts, humidity AS actual, lag(humidity) OVER series AS persistence
        FROM ({streams_sql.STREAM_HOURS_WITH_HUMIDITY}) WHERE year(ts) = 2026
        WINDOW series AS (PARTITION BY station_id ORDER BY ts)
        QUALIFY row_number() OVER series > 24"""
    assert_same_rows(
        result.drop(columns="prediction"), run_sql(labels_sql, large_fleet_dir)
    )
    errors = (
        result[["prediction", "persistence"]].sub(result.actual, axis=0).abs().mean()
    )
    assert errors.prediction < errors.persistence
