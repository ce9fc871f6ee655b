"""Network inference on segments.

Each segment is scaled with the bounds in its row and scored by that row's `network` or a shared
model. Inputs are always observed values, and no clipping is applied.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import add_hours
from stationcast.functions.metrics import absolute_error
from stationcast.learning.arrays import array_udf, flatten_windows
from stationcast.learning.models import NETWORK_TYPE, SharedModel, with_serving_model
from stationcast.learning.network import Network
from stationcast.operators.ordering import top_n_per_group
from stationcast.operators.scaling import bound_names, scale, unscale
from stationcast.operators.segments import pack
from stationcast.operators.windows import explode_window_values, scaled_inputs
from stationcast.settings import CHANNELS, TRAINING_CONFIG, TrainingConfig


def network_outputs(
    network_col: str | None = "network",
    shared: SharedModel | None = None,
    channels: Sequence[str] = CHANNELS,
) -> Column:
    """Return each window's scaled prediction; the last is for the hour after the segment ends.

    Falls back to the shared model where the network is null, or for all rows if `network_col` is
    None. Returns null for rows with neither model.
    """

    def apply_network(
        values: np.ndarray, row_network: dict | None
    ) -> np.ndarray | None:
        if not row_network and not shared:
            return None
        model = Network(**row_network) if row_network else shared.network()
        return model.output(flatten_windows(values, len(channels), model.sizes[0]))

    row_network = F.col(network_col) if network_col else F.lit(None).cast(NETWORK_TYPE)
    return array_udf(
        apply_network, "array<double>", scaled_inputs(channels), row_network
    )


def unscale_outputs(target: str, outputs: Column | str) -> Column:
    """Convert an array of scaled outputs back to the target channel's units."""
    return F.transform(outputs, lambda output: unscale(output, target))


def unscale_temperatures(outputs: Column | str) -> Column:
    """Convert an array of scaled outputs back to temperatures."""
    return unscale_outputs("air_temp", outputs)


def with_model(segments: DataFrame, shared: SharedModel | None) -> DataFrame:
    """Add the shared model's scaler bounds and a null `network`, unless that column exists."""
    if "network" in segments.columns:
        return segments
    return shared.with_bounds(segments).withColumn(
        "network", F.lit(None).cast(NETWORK_TYPE)
    )


def predict(
    segments: DataFrame,
    shared: SharedModel | None = None,
    keep: Sequence[str] | None = None,
    recipe: TrainingConfig = TRAINING_CONFIG,
    **extra_outputs: Column,
) -> DataFrame:
    """Return one row per window with `ts`, `actual`, `persistence`, `prediction` and `abs_error`.

    `scaled_actual` and `scaled_prediction` are on the model's scale. Each scaled array in
    `extra_outputs` becomes a forecast column in the target's units. Windows with gaps are dropped
    if `recipe.contiguous` is set. `keep` lists pass-through columns and defaults to `recipe.keys`.
    """
    outputs = {"scaled_prediction": network_outputs("network", shared, recipe.channels)}
    if recipe.contiguous:
        outputs["first_ts"] = F.col("steps.ts")
    target = recipe.target
    scaler_cols = bound_names(recipe.target)
    keep_cols = [*(keep or recipe.keys), *scaler_cols]
    arrays = outputs | extra_outputs
    windows = explode_window_values(
        with_model(segments, shared), keep_cols, arrays, recipe.window, target
    )
    if recipe.contiguous:
        is_contiguous = add_hours(F.col("first_ts"), recipe.window) == F.col("ts")
        windows = windows.filter(is_contiguous).drop("first_ts")
    converted = {name: unscale(F.col(name), target) for name in extra_outputs} | {
        "scaled_actual": scale("actual", target),
        "prediction": unscale(F.col("scaled_prediction"), target),
    }
    return (
        windows.withColumns(converted)
        .withColumn("abs_error", absolute_error())
        .drop(*scaler_cols)
    )


def get_latest_segments(
    hours: DataFrame, recipe: TrainingConfig = TRAINING_CONFIG
) -> DataFrame:
    """Return one segment per series containing up to `recipe.window` of its latest rows."""
    latest = top_n_per_group(
        hours, recipe.keys, [F.desc("ts")], recipe.window, "recency"
    )
    return pack(latest, recipe.keys, recipe.channels)


def forecast_next_hour(
    latest_segments: DataFrame,
    station_models: DataFrame,
    shared: SharedModel | None,
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Forecast the hour after each full window from `get_latest_segments` with its serving model."""
    full_segments = latest_segments.filter(F.size("steps") == recipe.window)
    forecast_ts = add_hours(F.element_at("steps", -1)["ts"], 1)
    output = network_outputs("network", shared, recipe.channels)[0]
    return with_serving_model(full_segments, station_models, shared, recipe).select(
        *recipe.keys,
        forecast_ts.alias("ts"),
        "model_id",
        unscale(output, recipe.target).alias("prediction"),
        (add_hours(F.col("steps")[0]["ts"], recipe.window) == forecast_ts).alias(
            "gap_free"
        ),
    )
