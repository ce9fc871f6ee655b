"""Stateful streaming job that incrementally trains each series' network on its new hourly rows."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stationcast.jobs.restarts import pin_settings, load_pinned_settings
from stationcast.learning.arrays import labelled_windows
from stationcast.learning.models import SharedModel
from stationcast.learning.network import Adam, Network
from stationcast.operators.scaling import scale, unscale
from stationcast.settings import STATION_KEYS
from stationcast.sources.folders import join_path
from stationcast.sources.tables import get_schema_ddl

# Maximum time span a backfill batch should cover, about 220,000 rows per series.
MAX_BATCH_SPAN = timedelta(days=25 * 365)

_STATE_SCHEMA = (
    "parameters binary, moments binary, updates bigint, recent binary, last_time bigint"
)
_FORECAST_COLUMNS = ("prediction", "shared_prediction", "persistence")


def read_online_forecasts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the forecasts committed by `learn_online`."""
    output, (_, *covariates) = _read_output(spark, output_dir)
    return output.where("NOT late").drop(*covariates, "late")


def read_late_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the hourly rows that `learn_online` flagged as late or duplicate."""
    output, (target, *_) = _read_output(spark, output_dir)
    late_rows = output.where("late").drop(*_FORECAST_COLUMNS, "updates", "late")
    return late_rows.withColumnRenamed("actual", target)


def learn_online(
    hours: DataFrame,
    shared: SharedModel,
    output_dir: str,
    rate: float = 0.0001,
    hours_per_update: int = 24,
    keys: Sequence[str] = STATION_KEYS,
) -> DataStreamWriter:
    """Forecast each incoming hourly row with its series' network before training on it.

    Each series is initialized from the shared model, whose forecast is included as a baseline. One
    Adam update runs per `hours_per_update` new windows; `updates` counts those applied before a
    forecast. Results are independent of batch boundaries as long as batches are in time order. A
    row at or before its series' last processed timestamp is excluded from both forecasting and
    training; see `read_late_rows`.

    State has a fixed size per series. Training is sequential, so a single task processes all of a
    series' rows in a batch; the stream reader limits the batch size. State holds scaled rows, so
    an output directory initialized with a different scaler, layers, keys or channels is rejected.
    """
    num_channels, input_size, (target, *covariates) = (
        len(shared.channels),
        shared.sizes[0],
        shared.channels,
    )
    scaled_names = [f"scaled_{channel}" for channel in shared.channels]
    series_settings = {
        "key_schema": get_schema_ddl(hours, keys),
        "channels": shared.channels,
    }
    model_settings = {
        "bounds": shared.bounds,
        "sizes": shared.sizes,
        "hours_per_update": hours_per_update,
    }
    pin_settings(hours.sparkSession, output_dir, **series_settings, **model_settings)

    def forecast_and_train(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        optimizer = Adam(shared.network(), rate)
        history = np.empty(0)
        last_time = -(2**63)
        if state.exists:
            parameters, moments, updates, history_bytes, last_time = state.get
            network = Network(shared.sizes, np.frombuffer(parameters))
            optimizer = Adam(network, rate, np.frombuffer(moments), updates)
            history = np.frombuffer(history_bytes)
        pdf = pd.concat(pdf_iter).sort_values(["ts", *scaled_names], ignore_index=True)
        timestamps = pdf["ts"].to_numpy("datetime64[us]").astype(np.int64)
        pdf["late"] = (timestamps <= last_time) | pdf["ts"].duplicated()
        if pdf["late"].any():
            late_defaults = dict.fromkeys(_FORECAST_COLUMNS, np.nan) | {
                "updates": optimizer.updates
            }
            yield pdf[pdf["late"]].drop(columns=scaled_names).assign(**late_defaults)
        on_time_rows = pdf[~pdf["late"]]
        history = np.append(history, on_time_rows[scaled_names].to_numpy())
        if len(history) > input_size:
            inputs, labels = labelled_windows(history, num_channels, input_size)
            results = {
                "updates": optimizer.updates
                + np.arange(len(labels)) // hours_per_update,
                "prediction": _forecast_and_update(
                    optimizer, inputs, labels, hours_per_update
                ),
                "shared_prediction": shared.network().output(inputs),
                "persistence": inputs[:, -num_channels],
            }
            num_new = min(len(labels), len(on_time_rows))
            if num_new:
                forecasts = {
                    name: values[-num_new:] for name, values in results.items()
                }
                yield on_time_rows.tail(num_new).drop(columns=scaled_names).assign(
                    **forecasts
                )
            # Keep the windows of an incomplete mini-batch to train on in the next micro-batch.
            history = history[
                -(input_size + len(labels) % hours_per_update * num_channels) :
            ]
        model_state = (
            optimizer.network.parameters.tobytes(),
            optimizer.moments.tobytes(),
            optimizer.updates,
        )
        state.update(
            (*model_state, history.tobytes(), max(last_time, int(timestamps[-1])))
        )

    scaled_columns = [
        scale(channel, channel).alias(name)
        for channel, name in zip(shared.channels, scaled_names)
    ]
    raw_columns = [F.col(target).alias("actual"), *covariates]
    scaled_hours = shared.with_bounds(hours).select(
        *keys, "ts", *raw_columns, *scaled_columns
    )
    outputs = scaled_hours.groupBy(*keys).applyInPandasWithState(
        forecast_and_train,
        _output_schema(**series_settings),
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    unscaled_columns = {
        name: unscale(F.col(name), target) for name in _FORECAST_COLUMNS
    }
    forecasts = (
        shared.with_bounds(outputs)
        .withColumns(unscaled_columns)
        .select(*outputs.columns)
    )
    return forecasts.writeStream.format("parquet").options(
        path=join_path(output_dir, "forecasts"),
        checkpointLocation=join_path(output_dir, "checkpoint"),
    )


def _output_schema(key_schema: str, channels: Sequence[str]) -> str:
    value_schema = ", ".join(
        f"{name} double" for name in ("actual", *channels[1:], *_FORECAST_COLUMNS)
    )
    return (
        f"{key_schema}, ts timestamp_ntz, {value_schema}, updates bigint, late boolean"
    )


def _read_output(spark: SparkSession, output_dir: str) -> tuple[DataFrame, list[str]]:
    """Return all committed rows and the channels the stream was initialized with."""
    settings = load_pinned_settings(spark, output_dir)
    schema = _output_schema(settings["key_schema"], settings["channels"])
    return (
        spark.read.schema(schema).parquet(join_path(output_dir, "forecasts")),
        settings["channels"],
    )


def _forecast_and_update(
    optimizer: Adam, inputs: np.ndarray, labels: np.ndarray, batch_size: int
) -> np.ndarray:
    forecasts = np.empty(len(labels))
    for start in range(0, len(labels), batch_size):
        batch = slice(start, start + batch_size)
        forecasts[batch] = optimizer.network.output(inputs[batch])
        if start + batch_size <= len(labels):
            optimizer.learn(inputs[batch], labels[batch])
    return forecasts
