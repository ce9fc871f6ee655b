"""Join logged forecasts to measurements.

All joins use station and hour as the join key, and inputs are deduplicated first, so neither a very
long series nor a heavily duplicated log row causes skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.metrics import absolute_error
from stationcast.operators.ordering import with_previous
from stationcast.settings import SERIES, STATION_KEYS, Series

STATION_HOUR_KEYS = ["ts", *STATION_KEYS]


def dedupe_forecasts(
    log_df: DataFrame, keys: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Deduplicate logged forecasts. Failed forecasts have a null `prediction`."""
    return log_df.select(*keys, "forecaster", "ts", "prediction").distinct()


def residuals(
    log_df: DataFrame, hourly_df: DataFrame, series: Series = SERIES
) -> DataFrame:
    """Join successful forecasts to hourly data, with the target as `actual`, and add `abs_error`."""
    successful_df = dedupe_forecasts(log_df, series.keys).filter(
        F.col("prediction").isNotNull()
    )
    return with_errors(successful_df, hourly_df, series)


def with_errors(
    forecasts_df: DataFrame, hourly_df: DataFrame, series: Series = SERIES
) -> DataFrame:
    """Like `residuals`, but assume there are no duplicate or failed forecasts."""
    joined_df = forecasts_df.join(
        hourly_df.withColumnRenamed(series.target, "actual"), ["ts", *series.keys]
    )
    return joined_df.withColumn("abs_error", absolute_error())


def with_persistence(hourly_df: DataFrame) -> DataFrame:
    """Return temperatures with the previous value as `persistence`, dropping each station's first row."""
    lagged_df = with_previous(
        hourly_df.select(*STATION_KEYS, "ts", "air_temp"), ["air_temp"]
    )
    baseline_df = lagged_df.withColumnRenamed("previous_air_temp", "persistence")
    return baseline_df.filter(F.col("persistence").isNotNull())


def pivot_forecasts(
    log_df: DataFrame, hourly_df: DataFrame, forecasters: Sequence[str]
) -> DataFrame:
    """Pivot to one column per forecaster and join `actual`, keeping hours predicted by all of them."""
    prediction_cols = [
        F.max(F.when(F.col("forecaster") == name, F.col("prediction"))).alias(name)
        for name in forecasters
    ]
    return (
        log_df.filter(F.col("forecaster").isin(*forecasters))
        .groupBy(*STATION_HOUR_KEYS)
        .agg(*prediction_cols)
        .dropna(subset=list(forecasters))
        .join(hourly_df.withColumnRenamed("air_temp", "actual"), STATION_HOUR_KEYS)
    )
