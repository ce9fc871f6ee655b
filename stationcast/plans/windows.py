"""Queries that build and profile labeled sliding windows over the hourly time series."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import hours_between
from stationcast.functions.metrics import absolute_error
from stationcast.functions.values import explode_records
from stationcast.jobs.datasets import store_training_windows
from stationcast.learning.ablation import generate_noise_windows, with_noise_stats
from stationcast.operators.partitioning import repartition_small_scan
from stationcast.operators.scaling import minmax_fit
from stationcast.operators.segments import (
    pack,
    limit_segment_length,
    split_segments,
    window_count,
)
from stationcast.operators.splits import (
    STATION_SPLIT_KEYS,
    calendar_split,
    count_splits,
    deal_batches,
)
from stationcast.operators.windows import (
    input_moments,
    explode_window_values,
    scaled_inputs,
    sliding_windows,
)
from stationcast.settings import CHANNELS, TRAINING_CONFIG, SPLITS, STATION_KEYS, WINDOW
from stationcast.sources.folders import join_path, new_scratch_path
from stationcast.sources.hourly_csv import write_fleet_csv
from stationcast.sources.tables import read_table


def prepare_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the scaled windows and labels for both splits from hourly CSV."""
    scratch_dir = new_scratch_path(spark, "training-windows")
    hourly_df = repartition_small_scan(read_table(spark, data_dir, "station_hours"))
    write_fleet_csv(hourly_df, join_path(scratch_dir, "hourly"))
    return store_training_windows(spark, join_path(scratch_dir, "hourly"), scratch_dir)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, windows and batches in each station's training and test sets."""
    return count_splits(read_table(spark, data_dir, "station_hours"))


def gap_free_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled windows from consecutive hours only, so that no window spans an outage."""
    segments_df = pack(
        calendar_split(read_table(spark, data_dir, "station_hours")), STATION_SPLIT_KEYS
    )
    input_cols = {
        "temps": F.col("steps.air_temp"),
        "radiations": F.col("steps.radiation"),
    }
    windows_df = sliding_windows(
        segments_df, STATION_SPLIT_KEYS, input_cols, contiguous=True
    )
    return windows_df.select(*STATION_KEYS, "ts", "split", *input_cols, "y")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reproducible mini-batches for three training epochs and the test pass."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    return deal_batches(hourly_df, recipe=replace(TRAINING_CONFIG, epochs=3))


def window_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scaled channel's mean and population stddev over all test window values."""
    channel_moments = explode_records(
        {"channel": c, "moments": input_moments(c)} for c in CHANNELS
    )
    cell_count = window_count().cast("long") * WINDOW
    moments_df = _read_test_segments_with_scaler(spark, data_dir).select(
        *STATION_KEYS, cell_count.alias("cells"), channel_moments
    )
    return moments_df.select(*STATION_KEYS, "channel", "cells", "moments.*")


def noise_radiation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build test windows of scaled temperature, replacing radiation with clipped Gaussian noise."""
    segments_df = limit_segment_length(
        with_noise_stats(_read_test_segments_with_scaler(spark, data_dir))
    )
    window_starts = F.sequence(F.lit(1), window_count())
    temperature_windows = F.flatten(
        F.transform(
            F.array(scaled_inputs(["air_temp"])),
            lambda scaled: F.transform(
                window_starts, lambda start: F.slice(scaled, start, WINDOW)
            ),
        )
    )
    windows_df = explode_window_values(
        segments_df,
        [*STATION_KEYS, "noise_source"],
        {"temps": temperature_windows, "noise": generate_noise_windows()},
    )
    return windows_df.select(
        *STATION_KEYS,
        "ts",
        "temps",
        F.col("noise_source.mean").alias("noise_mean"),
        F.col("noise_source.std").alias("noise_std"),
        "noise",
    )


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persistence baseline (last temperature) on the same rows a model is scored on."""
    segments_df = split_segments(
        read_table(spark, data_dir, "station_hours"), SPLITS.test
    )
    issue_times = {"issued": F.slice("steps.ts", WINDOW, window_count())}
    return explode_window_values(segments_df, STATION_KEYS, issue_times).select(
        *STATION_KEYS,
        "ts",
        "actual",
        F.col("persistence").alias("prediction"),
        hours_between(F.col("issued"), F.col("ts")).alias("age_hours"),
        absolute_error("persistence").alias("abs_error"),
    )


def _read_test_segments_with_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly_df = read_table(spark, data_dir, "station_hours")
    return split_segments(hourly_df, SPLITS.test).join(
        minmax_fit(hourly_df), "station_id"
    )
