"""Queries that evaluate logged forecasts from external services against the measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import calendar_parts, month_start
from stationcast.functions.metrics import error_metrics, percentage, tolerance_accuracy
from stationcast.functions.values import explode_records, alias_columns
from stationcast.operators import scorecards
from stationcast.operators.residuals import (
    STATION_HOUR_KEYS,
    dedupe_forecasts,
    residuals,
)
from stationcast.operators.statistics import approx_quantiles
from stationcast.settings import STATION_KEYS, STATION_FORECASTER_KEYS, TOLERANCE
from stationcast.sources.folders import new_scratch_path, store
from stationcast.sources.tables import read_table

# Tolerances, in degrees, that `accuracy_by_threshold` compares.
THRESHOLDS = (0.25, 0.5, 1.0, 2.0)


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the residual table, with the calendar columns that reports group by."""
    residuals_df = _read_residuals(spark, data_dir).select(
        *STATION_FORECASTER_KEYS,
        "ts",
        "actual",
        "prediction",
        "abs_error",
        *alias_columns(calendar_parts()),
    )
    return store(residuals_df, new_scratch_path(spark, "residuals"))


def overall_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall error metrics and accuracy per station and forecaster."""
    return scorecards.scorecard(
        _read_residuals(spark, data_dir), STATION_FORECASTER_KEYS
    )


def daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics and accuracy per station and forecaster."""
    return scorecards.score_days(
        _read_residuals(spark, data_dir), STATION_FORECASTER_KEYS
    )


def day_night_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daytime and nighttime error metrics and accuracy per station and forecaster."""
    return scorecards.score_periods(
        _read_residuals(spark, data_dir), STATION_FORECASTER_KEYS
    )


def best_and_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most and three least accurate days per station and forecaster."""
    return scorecards.extreme_days(
        daily_scorecard(spark, data_dir), STATION_FORECASTER_KEYS
    )


def drill_down_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly actual and predicted values for the best and worst days."""
    return scorecards.hours_of_extreme_days(
        _read_residuals(spark, data_dir), STATION_FORECASTER_KEYS
    )


def monthly_accuracy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of daily accuracy for each month of the year."""
    return scorecards.monthly_histogram(
        daily_scorecard(spark, data_dir), STATION_FORECASTER_KEYS
    )


def monthly_accuracy_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles of daily accuracy for each month of the year."""
    return scorecards.monthly_quartiles(
        daily_scorecard(spark, data_dir), STATION_FORECASTER_KEYS
    )


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 120 hourly actual and predicted values per station and forecaster."""
    return scorecards.first_forecasts(
        _read_residuals(spark, data_dir), STATION_FORECASTER_KEYS
    )


def accuracy_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy at each tolerance threshold, per station and forecaster."""
    error = F.col("abs_error")
    accuracies = explode_records(
        {"threshold": t} | tolerance_accuracy(error, t) for t in THRESHOLDS
    )
    return (
        _read_residuals(spark, data_dir)
        .groupBy(*STATION_FORECASTER_KEYS)
        .agg(accuracies)
    )


def error_by_month_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide errors by month and hour of day. A positive `bias` means overprediction."""
    group_cols = [
        "forecaster",
        F.month("ts").alias("month"),
        F.hour("ts").alias("hour"),
    ]
    return (
        _read_residuals(spark, data_dir)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct(*STATION_KEYS).alias("stations"),
            F.avg(F.col("prediction") - F.col("actual")).alias("bias"),
            *alias_columns(error_metrics(F.col("abs_error"))),
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide p50, p90 and p99 absolute error per forecaster and calendar month."""
    quantiles = approx_quantiles("abs_error", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    by_month = _read_residuals(spark, data_dir).groupBy(
        "forecaster", month_start().alias("month_start")
    )
    return by_month.agg(
        F.count("*").alias("n"),
        *alias_columns(quantiles),
        F.max("abs_error").alias("max_error"),
    )


def provider_rollup_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up forecast metrics to station, provider and fleet level, weighting all hours equally."""
    error = F.col("abs_error")
    station_totals = (
        _read_residuals(spark, data_dir)
        .groupBy(*STATION_FORECASTER_KEYS)
        .agg(
            F.count("*").alias("hours"),
            F.sum(error).alias("errors"),
            F.sum(error * error).alias("squares"),
            F.count_if(error < TOLERANCE).alias("good"),
        )
    )
    stations = read_table(spark, data_dir, "stations").select(*STATION_KEYS, "provider")
    provider = F.coalesce(
        F.nullif(F.lower(F.trim("provider")), F.lit("")), F.lit("unknown")
    )
    group_cols = ["forecaster", "provider", "station_id"]
    level = F.when(F.grouping("provider") == 1, "fleet").when(
        F.grouping("station_id") == 1, "provider"
    )
    num_pairs = F.sum("hours")
    metrics = {
        "pairs": num_pairs,
        "mae": F.sum("errors") / num_pairs,
        "mse": F.sum("squares") / num_pairs,
        "rmse": F.sqrt(F.sum("squares") / num_pairs),
        "accuracy": percentage(F.sum("good"), num_pairs),
    }
    return (
        station_totals.join(stations, "station_id", "left")
        .withColumn("provider", provider)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(level.otherwise("station").alias("level"), *alias_columns(metrics))
        .select("forecaster", "level", "provider", "station_id", *metrics)
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what scorecards exclude: failed forecasts and hours missing a measurement or forecast."""
    forecasts = read_table(spark, data_dir, "forecasts")
    hourly_df = read_table(spark, data_dir, "station_hours").select(*STATION_HOUR_KEYS)
    has_prediction = F.col("prediction").isNotNull()
    has_measurement = F.col("measured").isNotNull()
    forecast_counts = (
        dedupe_forecasts(forecasts)
        .join(hourly_df.withColumn("measured", F.lit(True)), STATION_HOUR_KEYS, "left")
        .groupBy(*STATION_FORECASTER_KEYS)
        .agg(
            F.count("*").alias("logged"),
            F.count_if(~has_prediction).alias("failed"),
            F.count_if(has_prediction & has_measurement).alias("scored"),
            F.count_if(has_prediction & ~has_measurement).alias("unmeasured"),
            F.count_if(has_measurement).alias("covered"),
        )
    )
    # Join hourly rows to each forecaster's time range by year to bound the rows per join key.
    forecast_ranges = (
        forecasts.groupBy(*STATION_FORECASTER_KEYS)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn(
            "year", F.explode(F.sequence(F.year("first_ts"), F.year("last_ts")))
        )
    )
    measurement_counts = (
        hourly_df.withColumn("year", F.year("ts"))
        .join(forecast_ranges, [*STATION_KEYS, "year"])
        .groupBy(*STATION_FORECASTER_KEYS)
        .agg(
            F.count_if(F.col("ts").between(F.col("first_ts"), F.col("last_ts"))).alias(
                "in_span"
            )
        )
    )
    num_missing_forecasts = F.coalesce("in_span", F.lit(0)) - F.col("covered")
    coverage = forecast_counts.join(
        measurement_counts, list(STATION_FORECASTER_KEYS), "left"
    )
    return coverage.withColumn("unforecast", num_missing_forecasts).drop(
        "covered", "in_span"
    )


def _read_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_table(spark, data_dir, "forecasts")
    return residuals(forecasts, read_table(spark, data_dir, "station_hours"))
