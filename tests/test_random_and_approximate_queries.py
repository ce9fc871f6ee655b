"""Test that randomized and sketch-based queries meet their error bounds and are reproducible."""

import struct
from collections.abc import Mapping
from math import ceil, floor
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
import xxhash

from stationcast.functions.clock import month_start
from stationcast.functions.draws import window_keys
from stationcast.learning.ablation import (
    draw_noise,
    generate_noise_windows,
    predict_with_noise,
    with_noise_stats,
    with_pooled_noise_stats,
)
from stationcast.learning.models import read_serving_model
from stationcast.operators.segments import (
    segment_series,
    limit_segment_length,
    split_segments,
)
from stationcast.operators.windows import explode_window_values
from stationcast.plans import accuracy, comparisons, feed, scoring
from stationcast.plans import windows as window_queries
from stationcast.plans.accuracy_sql import WITH_PAIRS
from stationcast.settings import FEED_CHANNELS, STATION_KEYS, TimeRange
from stationcast.sources.tables import read_table
from tests.brute_force import TEST, TRAIN, Model, Scaler, load, series, windows
from tests.comparing import assert_same_rows, configured, to_sorted_pandas, run_sql


def assert_approx_quantiles(
    row: pd.Series, values: pd.Series, quantiles: Mapping[str, float]
) -> None:
    sorted_values = np.sort(values)
    count = len(values)
    for name, quantile in quantiles.items():
        ranks = np.clip(
            [floor((quantile - 0.001) * count), ceil((quantile + 0.001) * count) + 1],
            1,
            count,
        )
        assert sorted_values[ranks[0] - 1] <= row[name] <= sorted_values[ranks[1] - 1]
    assert row[list(quantiles)].is_monotonic_increasing


def all_pairs(data_dir: str) -> pd.DataFrame:
    return run_sql(f"{WITH_PAIRS} FROM pairs", data_dir).to_pandas()


def test_approx_channel_quartiles(spark, data_dir):
    result = to_sorted_pandas(feed.approx_channel_quartiles(spark, data_dir)).set_index(
        ["station_id", "channel"]
    )
    measurements = (
        load(data_dir, "readings").melt("station_id", FEED_CHANNELS, "channel").dropna()
    )
    groups = measurements.groupby(["station_id", "channel"]).value
    assert len(result) == len(groups)
    for key, values in groups:
        exact_stats = result.loc[key, ["n", "mean", "std", "min_value", "max_value"]]
        np.testing.assert_allclose(
            exact_stats, values.agg(["count", "mean", "std", "min", "max"]), atol=1e-9
        )
        assert_approx_quantiles(
            result.loc[key], values, {"p25": 0.25, "p50": 0.5, "p75": 0.75}
        )


def test_approx_error_quantiles(spark, data_dir):
    result = to_sorted_pandas(accuracy.approx_error_quantiles(spark, data_dir))
    result = result.set_index(["forecaster", "month_start"])
    pairs = all_pairs(data_dir)
    groups = pairs.groupby(
        ["forecaster", pairs.date.map(lambda day: day.replace(day=1))]
    ).abs_error
    assert len(result) == len(groups)
    for key, errors in groups:
        assert list(result.loc[key, ["n", "max_error"]]) == [len(errors), errors.max()]
        assert_approx_quantiles(
            result.loc[key], errors, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
        )


def test_bootstrap_interval_matches_reference_with_more_resamples(spark, data_dir):
    result = to_sorted_pandas(
        comparisons.bootstrap_baseline_difference(spark, data_dir)
    )
    result = result.set_index(["station_id", "forecaster"])
    pairs = all_pairs(data_dir).dropna()
    pairs["excess"] = pairs.abs_error - (pairs.persistence - pairs.actual).abs()
    groups = pairs.groupby(["station_id", "forecaster"])
    rng = np.random.default_rng(0)
    assert len(result) == len(groups)
    for key, group in groups:
        totals, counts = group.groupby("date").excess.agg(["sum", "count"]).to_numpy().T
        sample_indices = rng.integers(len(totals), size=(20000, len(totals)))
        bootstrap_means = totals[sample_indices].sum(1) / counts[sample_indices].sum(1)
        bounds = np.quantile(bootstrap_means, [0.005, 0.06, 0.94, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        row = result.loc[key]
        assert (row["days"], row["difference"]) == pytest.approx(
            (len(totals), group.excess.mean())
        )
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def test_batches_are_full_ordered_for_testing_and_reshuffled_for_training(
    spark, data_dir
):
    result = to_sorted_pandas(window_queries.assign_batches(spark, data_dir))
    assert set(zip(result.epoch, result.split)) == {
        (0, "test"),
        *((n, "train") for n in (1, 2, 3)),
    }
    for station, rows in series(load(data_dir)):
        batches_by_epoch = []
        for epoch in range(4):
            epoch_pdf = result[(result.station_id == station) & (result.epoch == epoch)]
            assert list(epoch_pdf.ts) == list(
                windows(rows, TRAIN if epoch else TEST)[1].ts
            )
            sequential_batches = np.arange(len(epoch_pdf)) // 32
            assert list(
                np.sort(epoch_pdf.batch_no) if epoch else epoch_pdf.batch_no
            ) == list(sequential_batches)
            batches_by_epoch.append(epoch_pdf.batch_no)
        if len(sequential_batches) > 100:
            correlations = np.corrcoef(
                [sequential_batches, *batches_by_epoch[1:]]
            ) - np.eye(4)
            assert np.abs(correlations).max() < 5 / np.sqrt(len(sequential_batches))


def test_noise_follows_clipped_normal_distribution(spark, data_dir):
    result = to_sorted_pandas(window_queries.noise_radiation_windows(spark, data_dir))
    for station, rows in series(load(data_dir)):
        (inputs, labels), station_pdf = (
            windows(rows, TEST),
            result[result.station_id == station],
        )
        assert list(station_pdf.ts) == list(labels.ts)
        if station_pdf.empty:
            continue
        scaled = Scaler.fitted(rows).inputs(inputs)
        mean = scaled[:, 1::2].mean()
        std = scaled[:, 1::2].std()
        noise = np.stack(station_pdf.noise)
        np.testing.assert_allclose(
            np.stack(station_pdf.temps), scaled[:, 0::2], atol=1e-12
        )
        np.testing.assert_allclose(
            station_pdf[["noise_mean", "noise_std"]], [[mean, std]] * len(station_pdf)
        )
        assert (
            noise.shape == (len(station_pdf), 24)
            and 0 <= noise.min()
            and noise.max() <= 1
        )
        if std == 0:
            assert (noise == mean).all()
            continue
        for threshold in np.linspace(0, 0.999, 200):
            cdf_error = abs(
                (noise <= threshold).mean() - NormalDist(mean, std).cdf(threshold)
            )
            assert cdf_error < 3 / np.sqrt(noise.size)
        unclipped = noise[(noise > 0) & (noise < 1)]
        assert len(np.unique(unclipped)) == len(unclipped)


def test_ablation_is_close_to_monte_carlo_estimate(spark, data_dir):
    result = to_sorted_pandas(scoring.ablation_report(spark, data_dir))
    model = Model.shared(data_dir)
    rng = np.random.default_rng(0)
    np.testing.assert_allclose(result["difference"], result.ablated - result.original)
    for station, rows in series(load(data_dir)):
        (inputs, labels), station_pdf = (
            windows(rows, TEST),
            result[result.station_id == station],
        )
        assert list(station_pdf.windows) == [len(labels)] * (3 if len(labels) else 0)
        if station_pdf.empty:
            continue
        station_pdf = station_pdf.set_index("metric")
        scaled = model.scaler.inputs(inputs)
        ablated_errors = []
        mean = scaled[:, 1::2].mean()
        std = scaled[:, 1::2].std()
        for _ in range(60):
            scaled[:, 1::2] = rng.normal(mean, std, (len(labels), 24)).clip(0, 1)
            ablated_errors.append(
                np.abs(model.scaler.degrees(model.layers(scaled)[2]) - labels.actual)
            )
        original_errors = np.abs(model.forecast(inputs) - labels.actual)
        for metric, power in (("mae", 1), ("mse", 2)):
            trials = (np.array(ablated_errors) ** power).mean(axis=1)
            assert station_pdf.original[metric] == pytest.approx(
                (original_errors**power).mean()
            )
            assert (
                abs(station_pdf.ablated[metric] - trials.mean())
                <= 6 * trials.std() + 1e-9
            )
        assert station_pdf.ablated["rmse"] == pytest.approx(
            np.sqrt(station_pdf.ablated["mse"])
        )


@pytest.mark.parametrize("length", [1, 37])
def test_noise_is_independent_of_segmentation(spark, awkward_dir, length):
    hourly_df = read_table(spark, awkward_dir, "station_hours")
    model = read_serving_model(spark, awkward_dir)
    full_series_df = with_noise_stats(
        model.with_bounds(split_segments(hourly_df, (TimeRange(),)))
    )
    segments_df = model.with_bounds(
        segment_series(hourly_df, STATION_KEYS, month_start(), length=length)
    )

    def generate_noise(df):
        return explode_window_values(
            limit_segment_length(df), STATION_KEYS, {"noise": generate_noise_windows()}
        )

    assert_same_rows(
        generate_noise(limit_segment_length(full_series_df, length=length)),
        generate_noise(full_series_df),
        tolerance=0,
    )
    pooled_df = with_pooled_noise_stats(segments_df).repartition(5)
    assert_same_rows(
        generate_noise(pooled_df), generate_noise(full_series_df), tolerance=1e-12
    )
    assert_same_rows(
        predict_with_noise(pooled_df, model), predict_with_noise(full_series_df, model)
    )


def test_numpy_noise_matches_spark_expression(spark, awkward_dir):
    hourly_df = read_table(spark, awkward_dir, "station_hours")
    model = read_serving_model(spark, awkward_dir)
    segments_df = with_noise_stats(
        model.with_bounds(split_segments(hourly_df, (TimeRange(),)))
    )
    noise_df = segments_df.select(
        window_keys(7, STATION_KEYS, 24),
        "noise_source.*",
        generate_noise_windows(seed=7),
    )
    assert not noise_df.isEmpty()
    for keys, mean, std, spark_noise in noise_df.collect():
        numpy_noise = draw_noise(np.array(keys), mean, std, 24)
        np.testing.assert_allclose(numpy_noise, spark_noise, rtol=0, atol=1e-14)


def test_monthly_ablation_matches_reference_with_same_hashes(spark, awkward_dir):
    def hash_fields(*fields: tuple[str, int]) -> int:
        digest = 42
        for fmt, value in fields:
            digest = xxhash.xxh64_intdigest(struct.pack(fmt, value), digest)
        return digest

    def sample_normal(station: int, ts: pd.Timestamp, step: int) -> float:
        key = hash_fields(("<i", 42), ("<q", station), ("<q", ts.value // 1000))
        high, low = divmod(hash_fields(("<Q", key), ("<i", step)), 2**32)
        return np.sqrt(-2 * np.log((high + 0.5) / 2**32)) * np.cos(
            2 * np.pi * low / 2**32
        )

    model = Model.shared(awkward_dir)
    station_errors = []
    for station, rows in series(load(awkward_dir).query("station_id != -9")):
        inputs, labels = windows(rows, range(3000))
        scaled = model.scaler.inputs(inputs)
        samples = np.array(
            [
                [sample_normal(station, ts, step) for step in range(24)]
                for ts in labels.ts
            ]
        )
        scaled[:, 1::2] = (
            scaled[:, 1::2].mean() + scaled[:, 1::2].std() * samples
        ).clip(0, 1)
        labels["month_start"] = [ts.date().replace(day=1) for ts in labels.ts]
        labels["original"] = abs(model.forecast(inputs) - labels.actual)
        labels["ablated"] = abs(
            model.scaler.degrees(model.layers(scaled)[2]) - labels.actual
        )
        station_errors.append(labels)
    monthly_groups = pd.concat(station_errors).groupby(
        ["station_id", "month_start"], as_index=False
    )
    expected = monthly_groups[["original", "ablated"]].mean()
    result = scoring.ablation_by_month(spark, awkward_dir).where("metric = 'mae'")
    assert_same_rows(result.select(*expected.columns), expected)


@pytest.mark.parametrize(
    "query",
    [
        window_queries.assign_batches,
        window_queries.noise_radiation_windows,
        scoring.ablation_report,
        comparisons.bootstrap_baseline_difference,
    ],
)
def test_randomized_queries_are_independent_of_partitioning(spark, awkward_dir, query):
    expected = query(spark, awkward_dir).toArrow()
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(query(spark, awkward_dir), expected, tolerance=1e-12)
