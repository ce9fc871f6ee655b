"""Load, validate and serialise models stored as table rows.

A stored model has its scaler bounds and one weight matrix and bias vector per layer: `w1`, `b1`,
`w2` and so on, indexed [output][input]. `window_size` and `channels` define its input shape; tables
without those columns use the defaults. During processing, the layers are packed into a single
struct column, `network`.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.learning.network import Network
from stationcast.operators.ordering import top_n_per_group
from stationcast.operators.partitioning import task_count
from stationcast.operators.scaling import scaler_columns
from stationcast.settings import (
    CHANNELS,
    TRAINING_CONFIG,
    SERVING_MODEL,
    STATION_KEYS,
    TrainingConfig,
)
from stationcast.sources.tables import read_table

NETWORK_TYPE = "struct<sizes: array<int>, parameters: array<double>>"

# Number of models a task holds in memory while joining them to segments (about 3 MB).
_MODELS_PER_GROUP = 64


@dataclass(frozen=True)
class SharedModel:
    """A model shared by all series, small enough to be serialised with every task."""

    name: str
    bounds: dict[str, float]
    sizes: list[int]
    parameters: np.ndarray
    channels: tuple[str, ...] = CHANNELS

    def __post_init__(self) -> None:
        if not np.isfinite(self.parameters).all():
            raise ValueError(f"some weights of the model {self.name!r} are not finite")

    @property
    def window(self) -> int:
        """The input window length in time steps, each with one value per channel."""
        return self.sizes[0] // len(self.channels)

    def recipe(self, keys: Sequence[str] = STATION_KEYS) -> TrainingConfig:
        """Return a training config with this model's architecture and the given series keys."""
        return TrainingConfig(
            tuple(keys), self.channels, self.window, tuple(self.sizes[1:-1])
        )

    def network(self) -> Network:
        """Build a new network from a copy of the parameters."""
        return Network(self.sizes, self.parameters)

    def as_row(self, spark: SparkSession, **extra_columns: object) -> DataFrame:
        """Return a single-row DataFrame with the scaler bounds, `network` and any extra columns."""
        network = {
            "sizes": np.int32(self.sizes),
            "parameters": self.parameters.astype(float),
        }
        row = self.bounds | {"network": network} | extra_columns
        return spark.createDataFrame(pa.Table.from_pylist([row]))

    def with_bounds(self, df: DataFrame) -> DataFrame:
        """Add this model's scaler bounds as literal columns."""
        return df.withColumns(
            {name: F.lit(value) for name, value in self.bounds.items()}
        )


def load_shared_model(
    models_df: DataFrame,
    name: str,
    input_size: int | None = None,
    any_channels: bool = False,
) -> SharedModel:
    """Load a shared model by name and validate its layer shapes.

    The model must use the default channels unless `any_channels` is set.
    """
    matches = as_network(
        models_df.filter(F.col("model_name") == name), input_size
    ).take(2)
    if len(matches) != 1:
        raise LookupError(
            f"expected one shared model named {name!r}, found {len(matches)}"
        )
    row = matches[0].asDict()
    channels, (sizes, parameters) = tuple(row.get("channels", CHANNELS)), row["network"]
    if channels != CHANNELS and not any_channels:
        raise ValueError(
            f"this job needs a model of {CHANNELS}, but {name!r} takes {channels}"
        )
    bounds = {col_name: row[col_name] for col_name in scaler_columns(channels)}
    return SharedModel(name, bounds, sizes, np.array(parameters, dtype=float), channels)


def read_serving_model(spark: SparkSession, data_dir: str) -> SharedModel:
    """Read the fallback model for stations without their own. It must use the default window."""
    models_df = read_table(spark, data_dir, "shared_models")
    return load_shared_model(models_df, SERVING_MODEL, TRAINING_CONFIG.sizes[0])


def get_latest_models(
    station_models_df: DataFrame, keys: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Return the latest model per series by `saved_at`, breaking ties by highest `model_id`."""
    order_by = [F.desc("saved_at"), F.desc("model_id")]
    return top_n_per_group(station_models_df, keys, order_by, 1, "recency").drop(
        "recency"
    )


def require_same_inputs(shared: SharedModel | None, recipe: TrainingConfig) -> None:
    """Raise ValueError if the shared model's window or channels differ from the config's."""
    if shared and (shared.window, shared.channels) != (recipe.window, recipe.channels):
        raise ValueError(
            f"the shared model {shared.name!r} does not take the inputs of {recipe}"
        )


def with_serving_model(
    df: DataFrame,
    station_models_df: DataFrame,
    shared: SharedModel | None,
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Join each row to the latest model for its series.

    Unmatched rows get only the shared model's scaler bounds, or are dropped if `shared` is None.
    """
    latest_df = as_validated_network(
        get_latest_models(station_models_df, recipe.keys), recipe
    )
    if shared is None:
        return df.join(latest_df, list(recipe.keys))
    require_same_inputs(shared, recipe)
    bounds = {
        name: F.coalesce(name, F.lit(value)) for name, value in shared.bounds.items()
    }
    return df.join(latest_df, list(recipe.keys), "left").withColumns(bounds)


def cross_join_models(segments_df: DataFrame, shared_models_df: DataFrame) -> DataFrame:
    """Cross join segments with shared models, all of which must use the default window.

    Stations are hashed into buckets (`lane`) and models into groups of bounded size. Each side is
    replicated so that every (bucket, group) pair has its own join key, and neither side has to fit
    on a single executor.
    """
    num_buckets = task_count(segments_df.sparkSession)
    num_groups = max(ceil(shared_models_df.count() / _MODELS_PER_GROUP), 1)
    stations_df = segments_df.withColumn(
        "lane", F.pmod(F.hash(*STATION_KEYS), num_buckets)
    )
    models_df = as_network(shared_models_df, TRAINING_CONFIG.sizes[0])
    models_df = models_df.withColumn("group", F.pmod(F.hash("model_name"), num_groups))
    stations_df = stations_df.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )
    models_df = models_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return stations_df.join(models_df, ["lane", "group"]).drop("lane", "group")


def as_network(models_df: DataFrame, input_size: int | None = None) -> DataFrame:
    """Pack the layer columns into `network`. Mismatched layer shapes fail the query.

    `input_size` defaults to the model's window size times its number of channels.
    """
    num_channels = (
        "size(channels)" if "channels" in models_df.columns else len(CHANNELS)
    )
    default_size = (
        f"window_size * {num_channels}"
        if "window_size" in models_df.columns
        else TRAINING_CONFIG.sizes[0]
    )
    input_size = input_size or default_size
    layers = range(
        1, 1 + sum(bool(re.fullmatch(r"w\d+", name)) for name in models_df.columns)
    )
    sizes = [str(input_size), *[f"size(b{n})" for n in layers]]
    shape_checks = [
        f"size(w{n}) = size(b{n}) AND forall(w{n}, unit -> size(unit) = {sizes[n - 1]})"
        for n in layers
    ]
    param_exprs = [
        f"flatten(zip_with(w{n}, b{n}, (unit, bias) -> unit || array(bias)))"
        for n in layers
    ]
    network_expr = f"""
        IF({" AND ".join(shape_checks)} AND {sizes[-1]} = 1,
           struct(array({", ".join(sizes)}) AS sizes, concat({", ".join(param_exprs)}) AS parameters),
           raise_error('the layers of a model do not lead from {input_size} inputs to one output'))"""
    return models_df.withColumn("network", F.expr(network_expr)).drop(
        *[f"{prefix}{n}" for n in layers for prefix in "wb"]
    )


def as_validated_network(models_df: DataFrame, recipe: TrainingConfig) -> DataFrame:
    """Apply `as_network`, failing the query if a model's inputs differ from the config's."""
    saved_channels = (
        F.col("channels") if "channels" in models_df.columns else F.lit(list(CHANNELS))
    )
    error_message = (
        f"a model was not trained on the channels {', '.join(recipe.channels)}"
    )
    valid_network = F.when(
        saved_channels == F.lit(list(recipe.channels)), F.col("network")
    )
    networks_df = as_network(models_df, recipe.sizes[0])
    return networks_df.withColumn(
        "network", valid_network.otherwise(F.raise_error(error_message))
    )


def flatten_weights(layers: int) -> Column:
    """Flatten a stored model into one array: each layer's row-major weights, then its biases."""
    return F.concat(
        *[F.concat(F.flatten(f"w{n}"), f"b{n}") for n in range(1, layers + 1)]
    )


def to_layer_columns(models_df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Unpack `network`, with the given layer sizes, into per-layer weight and bias columns."""
    layer_cols: dict[str, Column] = {}
    start = 0
    for layer_num, (fan_in, units) in enumerate(zip(sizes, sizes[1:]), 1):
        end = start + units * (fan_in + 1)
        offsets = f"sequence({start}, {end - 1}, {fan_in + 1})"
        weights = (
            f"transform({offsets}, i -> slice(network.parameters, i + 1, {fan_in}))"
        )
        layer_cols[f"w{layer_num}"] = F.expr(weights)
        layer_cols[f"b{layer_num}"] = F.expr(
            f"transform({offsets}, i -> network.parameters[i + {fan_in}])"
        )
        start = end
    return models_df.withColumns(layer_cols).drop("network")


def to_model_records(
    models_df: DataFrame,
    sizes: Sequence[int],
    window_size: int,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Convert models to the storage schema: `to_layer_columns`, shape metadata and `saved_at`."""
    timestamp_cols = (
        {} if "saved_at" in models_df.columns else {"saved_at": F.localtimestamp()}
    )
    shape_cols = {"window_size": F.lit(window_size), "layer_sizes": F.lit(list(sizes))}
    return to_layer_columns(
        models_df.withColumns(
            timestamp_cols | shape_cols | {"channels": F.lit(list(channels))}
        ),
        sizes,
    )
