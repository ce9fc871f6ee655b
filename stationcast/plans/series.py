"""Queries that export, profile and scale the hourly time series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import hours_between, in_periods, add_hours
from stationcast.functions.metrics import error_metrics
from stationcast.functions.values import explode_records, alias_columns
from stationcast.operators.ordering import with_previous
from stationcast.operators.scaling import minmax_fit, minmax_transform
from stationcast.operators.splits import calendar_split
from stationcast.operators.statistics import (
    correlation,
    describe_scaled,
    measure_extent,
)
from stationcast.operators.windows import lagged_pairs
from stationcast.settings import CHANNELS, SPLITS, STATION_KEYS
from stationcast.sources.folders import new_scratch_path, store
from stationcast.sources.hourly_csv import read_series_csv, write_series_csv
from stationcast.sources.tables import read_table


def export_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series to its own time-ordered CSV file and read it back with line numbers."""
    path = new_scratch_path(spark, "hourly-csv")
    write_series_csv(read_table(spark, data_dir, "station_hours"), path)
    return read_series_csv(spark, path, line_numbers=True)


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and value ranges of each series."""
    return measure_extent(read_table(spark, data_dir, "station_hours"))


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps that sliding windows would span, and the temperature change across each."""
    hourly_df = read_table(spark, data_dir, "station_hours").select(
        *STATION_KEYS, "ts", "air_temp"
    )
    previous_ts = F.col("previous_ts")
    current_ts = F.col("ts")
    return (
        with_previous(hourly_df, ["ts", "air_temp"])
        .filter(add_hours(previous_ts, 1) < current_ts)
        .select(
            *STATION_KEYS,
            add_hours(previous_ts, 1).alias("gap_start"),
            add_hours(current_ts, -1).alias("gap_end"),
            (hours_between(previous_ts, current_ts) - 1).alias("missing_hours"),
            (F.col("air_temp") - F.col("previous_air_temp")).alias("temp_jump"),
        )
    )


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save min-max bounds per station and channel, for all years and for training years.

    `leaks` flags channels with test values outside the training bounds, where fitting a scaler
    on all rows would leak information from the test years.
    """

    def build_bounds_record(channel: str) -> dict[str, Column | str]:
        train = F.when(F.col("is_train"), F.col(channel))
        test = F.when(F.col("is_test"), F.col(channel))
        lo, hi = F.min(train), F.max(train)
        return {
            "channel": channel,
            "lo": F.min(channel),
            "hi": F.max(channel),
            "train_lo": lo,
            "train_hi": hi,
            "leaks": (F.coalesce(F.min(test), lo) < lo)
            | (F.coalesce(F.max(test), hi) > hi),
        }

    hourly_df = read_table(spark, data_dir, "station_hours").withColumns(
        {"is_train": in_periods(SPLITS.train), "is_test": in_periods(SPLITS.test)}
    )
    scalers_df = hourly_df.groupBy(*STATION_KEYS).agg(
        explode_records(map(build_bounds_record, CHANNELS))
    )
    return store(scalers_df, new_scratch_path(spark, "scalers"))


def scale_on_training_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale both splits using training-year bounds only. Test values may fall outside [0, 1]."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    scalers_df = minmax_fit(hourly_df.filter(in_periods(SPLITS.train)))
    return minmax_transform(calendar_split(hourly_df), scalers_df).select(
        *STATION_KEYS,
        "ts",
        "split",
        F.col("air_temp").alias("scaled_temp"),
        F.col("radiation").alias("scaled_radiation"),
    )


def describe_scaled_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, stddev, min, max and exact quartiles of each station's scaled channels."""
    return describe_scaled(read_table(spark, data_dir, "station_hours"))


def persistence_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's temperature persistence error at horizons of 1 to 24 clock hours."""
    pairs_df = lagged_pairs(read_table(spark, data_dir, "station_hours"), ["air_temp"])
    metrics = error_metrics(F.abs(F.col("now.air_temp") - F.col("then.air_temp")))
    by_horizon = pairs_df.groupBy(*STATION_KEYS, F.col("lag").alias("horizon"))
    return by_horizon.agg(F.count("*").alias("pairs"), *alias_columns(metrics))


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature with each channel at lags of 1 to 24 clock hours, per station."""
    correlations = explode_records(
        {
            "channel": channel,
            "pairs": F.count("*"),
            "correlation": correlation(F.col("now.air_temp"), F.col("then")[channel]),
        }
        for channel in CHANNELS
    )
    by_lag = lagged_pairs(read_table(spark, data_dir, "station_hours")).groupBy(
        *STATION_KEYS, "lag"
    )
    return by_lag.agg(correlations).select(
        *STATION_KEYS, "channel", "lag", "pairs", "correlation"
    )
