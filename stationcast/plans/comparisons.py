"""Queries comparing logged forecasts across forecasters, baselines and weather conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import label_period, add_hours
from stationcast.functions.metrics import absolute_error, tolerance_accuracy
from stationcast.functions.values import band
from stationcast.learning.bootstrap import bootstrap_mean
from stationcast.operators.ordering import with_previous
from stationcast.operators.residuals import residuals, pivot_forecasts, with_persistence
from stationcast.operators.scorecards import compare_with_persistence
from stationcast.settings import STATION_KEYS, STATION_FORECASTER_KEYS
from stationcast.sources.tables import read_table

# Lower bounds of the hour-over-hour change bands, in degrees and W/m^2 respectively.
TEMPERATURE_BANDS = (0, 0.5, 1, 2)
RADIATION_BANDS = (0, 10, 50, 150)


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align hourly actuals with the live, noised and persistence forecasts."""
    hourly_df = with_persistence(read_table(spark, data_dir, "station_hours"))
    aligned_df = pivot_forecasts(
        read_table(spark, data_dir, "forecasts"), hourly_df, ["live", "noised"]
    )
    return aligned_df.select(
        *STATION_KEYS, "ts", "actual", "live", "noised", "persistence"
    )


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster with persistence (the last measured temperature), per station."""
    return compare_with_persistence(
        _read_residuals_with_persistence(spark, data_dir), STATION_FORECASTER_KEYS
    )


def bootstrap_baseline_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each forecaster's MAE minus the persistence MAE, with a 95% confidence interval."""
    error_diff = F.col("abs_error") - absolute_error("persistence")
    intervals_df = bootstrap_mean(
        _read_residuals_with_persistence(spark, data_dir),
        STATION_FORECASTER_KEYS,
        error_diff,
    )
    return intervals_df.withColumnRenamed("mean", "difference")


def skill_by_temperature_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasters with persistence across all stations, by temperature change band."""
    model_error = F.col("abs_error")
    temp_change = absolute_error("persistence")
    return (
        _read_residuals_with_persistence(spark, data_dir)
        .groupBy("forecaster", band(temp_change, TEMPERATURE_BANDS).alias("band"))
        .agg(
            F.count("*").alias("pairs"),
            F.avg(model_error).alias("model_mae"),
            F.avg(temp_change).alias("persistence_mae"),
            F.count_if(model_error < temp_change).alias("model_wins"),
        )
    )


def error_by_radiation_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors across all stations by day/night period and hourly radiation change."""
    hourly_df = with_previous(
        read_table(spark, data_dir, "station_hours"), ["ts", "radiation"]
    )
    consecutive_df = hourly_df.filter(add_hours(F.col("previous_ts"), 1) == F.col("ts"))
    change_band = band(
        F.abs(F.col("radiation") - F.col("previous_radiation")), RADIATION_BANDS
    )
    return (
        residuals(read_table(spark, data_dir, "forecasts"), consecutive_df)
        .groupBy(
            "forecaster", label_period().alias("period"), change_band.alias("band")
        )
        .agg(
            F.count("*").alias("pairs"),
            F.avg("abs_error").alias("mae"),
            tolerance_accuracy(F.col("abs_error"))["accuracy"].alias("accuracy"),
        )
    )


def shadow_versus_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shadow and live forecasters on the hours where both have a forecast."""
    forecasts_df = read_table(spark, data_dir, "forecasts")
    hourly_df = read_table(spark, data_dir, "station_hours")
    live_error = absolute_error("live")
    shadow_error = absolute_error("shadow")
    return (
        pivot_forecasts(forecasts_df, hourly_df, ["live", "shadow"])
        .groupBy(*STATION_KEYS)
        .agg(
            F.count("*").alias("hours"),
            F.avg(live_error).alias("live_mae"),
            F.avg(shadow_error).alias("shadow_mae"),
            F.count_if(live_error < shadow_error).alias("live_wins"),
            F.count_if(shadow_error < live_error).alias("shadow_wins"),
            F.count_if(live_error == shadow_error).alias("ties"),
        )
    )


def _read_residuals_with_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly_df = with_persistence(read_table(spark, data_dir, "station_hours"))
    return residuals(read_table(spark, data_dir, "forecasts"), hourly_df)
