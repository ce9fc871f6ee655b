"""Tests for studies with custom key columns and channels. Files and series here are synthetic."""

from dataclasses import replace
from datetime import datetime
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationcast.cli import main
from stationcast.jobs.study import study_hours
from stationcast.jobs.training import build_test_segments, train_fleet
from stationcast.operators.cleaning import fixed_point_mean
from stationcast.operators.logger_parsing import parse_files, explode_valid_lines
from stationcast.plans import logger_files, logger_files_sql
from stationcast.settings import LoggerFormat, TrainingConfig, Series
from stationcast.sources.hourly_csv import (
    read_series_csv,
    write_fleet_csv,
    write_series_csv,
)
from tests.awkward_fleet import (
    LOGGER_HEADER,
    make_df,
    make_hours_df,
    make_logger_text,
    make_weather_rows,
)
from tests.brute_force import TEST, TRAIN
from tests.comparing import assert_same_rows, to_sorted_pandas, run_sql

MAST_CONFIG = TrainingConfig(
    ("site", "height"), ("wind", "air_temp", "radiation", "damp"), 6, (8,), epochs=2
)


@pytest.fixture
def masts(spark):
    """Return four series with two string key columns, four channels and no station_id."""
    years = (2025, 2026)
    rows = [
        row
        for n in range(4)
        for year in years
        for row in make_weather_rows(n, datetime(year, 4, 1), 50)
    ]
    return make_hours_df(spark, rows).selectExpr(
        "array('007', ' a/b, \"c\"')[int(station_id DIV 2)] AS site",
        "string(station_id % 2) AS height",
        "ts",
        "sqrt(radiation) + station_id AS wind",
        "air_temp",
        "radiation",
        "55D AS damp",
    )


def compute_test_errors(
    weights, layer_sizes, series_pdf: pd.DataFrame, channels
) -> tuple[np.ndarray, np.ndarray]:
    """Return absolute model and persistence test errors, with min-max scaling fit on all rows."""
    lo, hi = series_pdf[list(channels)].agg(["min", "max"]).to_numpy()
    span = np.where(hi - lo < 1e-9, 1, hi - lo)
    window = layer_sizes[0] // len(channels)
    values = (
        series_pdf[series_pdf.ts.dt.year.isin(TEST)]
        .sort_values("ts")[list(channels)]
        .to_numpy()
    )
    scaled = [
        (values[end - window : end] - lo) / span for end in range(window, len(values))
    ]
    activations = np.reshape(scaled, (-1, layer_sizes[0]))
    for n_in, n_out in pairwise(layer_sizes):
        matrix, bias, weights = np.split(weights, [n_out * n_in, n_out * (n_in + 1)])
        output = activations @ matrix.reshape(n_out, n_in).T + bias
        activations = np.maximum(output, 0)
    actual = values[window:, 0]
    return abs(output[:, 0] * span[0] + lo[0] - actual), abs(
        values[window - 1 : -1, 0] - actual
    )


def test_study_keyed_by_source_and_station_with_humidity_channel(
    spark, large_fleet_dir
):
    result = to_sorted_pandas(
        logger_files.study_with_extra_channels(spark, large_fleet_dir)
    )
    hourly_pdf = run_sql(
        logger_files_sql.HOURS_WITH_HUMIDITY, large_fleet_dir
    ).to_pandas()
    groups = hourly_pdf.groupby(["source", "station_id"])
    channels = ["air_temp", "radiation", "humidity"]
    counts = {
        key: series_pdf.ts.dt.year.isin(TRAIN).sum() - 24 for key, series_pdf in groups
    }
    actual = result.set_index(["source", "station_id"]).train_windows.to_dict()
    assert actual == {key: count for key, count in counts.items() if count > 0}
    assert set(result.source) == {"file", "feed"}
    for row in result.itertuples():
        series_pdf = groups.get_group((row.source, row.station_id))
        np.testing.assert_allclose(
            [row.lo, row.hi], series_pdf[channels].agg(["min", "max"]), atol=1e-9
        )
        errors = compute_test_errors(row.weights, (72, 64, 32, 1), series_pdf, channels)
        assert len(row.weights) == 6785 and row.test_windows == len(errors[0])
        expected_maes = [pd.Series(abs_errors).mean() for abs_errors in errors]
        np.testing.assert_allclose(
            [row.mae, row.persistence_mae], expected_maes, atol=1e-9
        )
    scored = result.query("train_windows >= 500 and test_windows > 0")
    assert scored.eval("(persistence_mae - mae) * test_windows").sum() > 0


def test_forecasts_custom_target_for_series_without_station_id(masts, tmp_path):
    tables = study_hours(masts, str(tmp_path / "all"), recipe=MAST_CONFIG)
    assert all(table.columns[:2] == ["site", "height"] for table in tables.values())
    models = to_sorted_pandas(
        tables["models"].join(
            tables["baseline"].where("metric = 'mae'"), [*MAST_CONFIG.keys]
        )
    )
    assert len(models) == 4 and tuple(models.channels[0]) == MAST_CONFIG.channels
    for row in models.itertuples():
        series_pdf = to_sorted_pandas(masts).query(
            "site == @row.site and height == @row.height"
        )
        weights = np.concatenate([*row.w1, row.b1, *row.w2, row.b2])
        errors = compute_test_errors(
            weights, MAST_CONFIG.sizes, series_pdf, MAST_CONFIG.channels
        )
        np.testing.assert_allclose(
            [row.model, row.persistence], np.mean(errors, axis=1)
        )

    series_filter = "site = '007' AND height = '1'"
    single_model_df = train_fleet(
        masts.where(series_filter).repartition(3),
        str(tmp_path / "one"),
        recipe=MAST_CONFIG,
    )
    assert (
        single_model_df.drop("saved_at").first()
        == tables["models"].where(series_filter).drop("saved_at").first()
    )
    reordered_config = replace(MAST_CONFIG, channels=MAST_CONFIG.channels[::-1])
    with pytest.raises(Exception, match="not trained on the channels"):
        build_test_segments(masts, single_model_df, recipe=reordered_config).collect()


@pytest.mark.parametrize("write", [write_series_csv, write_fleet_csv])
def test_csv_round_trip_preserves_string_keys_and_extra_channels(
    spark, masts, tmp_path, write
):
    write(masts, str(tmp_path), MAST_CONFIG)
    assert_same_rows(
        read_series_csv(spark, str(tmp_path), MAST_CONFIG), masts, tolerance=0
    )


def test_evaluate_and_publish_infer_keys_and_channels_from_trained_models(
    masts, tmp_path
):
    hourly_dir = f"{tmp_path}/hourly"
    model_dir = f"{tmp_path}/trained"
    write_fleet_csv(masts, hourly_dir, MAST_CONFIG)
    series_args = f"--keys site height --channels {' '.join(MAST_CONFIG.channels)}"
    main(f"train {hourly_dir} {model_dir} {series_args} --window 6 --epochs 1".split())
    main(
        f"evaluate {hourly_dir} {tmp_path}/reports --models {model_dir} --noised-channel damp".split()
    )
    main(f"publish {hourly_dir} {tmp_path}/live --models {model_dir}".split())
    assert (
        pd.read_parquet(tmp_path / "reports/ablation")["difference"].abs().max() < 1e-9
    )
    assert (
        len(pd.read_parquet(tmp_path / "live/forecasts").groupby(["site", "height"]))
        == 4
    )


def test_missing_or_non_numeric_extra_channel_parses_as_null(spark):
    raw_values = ["41.5", '" -2e1 "', "wet", "1e999", "NAN", '"1,5"', ""]
    lines = [f'{value},"2024-04-01 00:00:00",1,2' for value in raw_values]
    texts = [
        make_logger_text(*lines, names=f"RH,{LOGGER_HEADER}"),
        make_logger_text(*lines, names=f"Other,{LOGGER_HEADER}"),
    ]
    files = make_df(
        spark, "logger_files", [(n, "file", None, text) for n, text in enumerate(texts)]
    )
    logger_format = LoggerFormat(further_channels=(("humidity", "RH_Avg", "RH"),))
    parsed_df = explode_valid_lines(
        parse_files(files, logger_format), logger_format.channels
    ).sort("station_id", "line_no")
    assert [row[-3:] for row in parsed_df.collect()] == [
        (1, 2, v) for v in [41.5, -20, *[None] * 12]
    ]


def test_fixed_point_mean_is_bit_identical_across_partitionings(spark):
    rng = Random(0)
    rows = [
        (n % 7, rng.uniform(-1, 1) * 10.0 ** rng.randint(-6, 4)) for n in range(5000)
    ]
    df = spark.createDataFrame([*rows, *[(7, 21.3)] * 3, *[(8, 21.3)] * 77, (9, None)])
    first, second = (
        df.repartition(num_partitions)
        .groupBy("_1")
        .agg(fixed_point_mean("_2").alias("mean"))
        for num_partitions in (1, 13)
    )
    assert_same_rows(first, second, tolerance=0)
    assert_same_rows(
        first, df.groupBy("_1").agg(F.avg("_2").alias("mean")), tolerance=1e-12
    )
    assert first.where("_1 IN (7, 8)").select("mean").distinct().count() == 1


@pytest.mark.parametrize(
    "fields",
    [{"keys": ()}, {"channels": ("a", "a")}, {"keys": ("ts",)}, {"channels": ("a b",)}],
)
def test_rejects_invalid_series_config(fields):
    with pytest.raises(ValueError, match="distinct, plain names"):
        Series(**fields)
