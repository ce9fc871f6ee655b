"""Full-batch training of a single network on the exact gradient of the loss over all series.

Each update is one pass over the cached shards. Gradients are averaged by tree aggregation, which
bounds the number of parameter-sized vectors collected at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.learning.arrays import array_udf, labelled_windows
from stationcast.learning.models import SharedModel
from stationcast.learning.network import Adam, Network
from stationcast.learning.shards import (
    FAN_IN,
    average_shards,
    deal_shards,
    task_total,
    weighted_mean,
)
from stationcast.operators.scaling import scaler_columns
from stationcast.operators.segments import limit_segment_length, window_count
from stationcast.operators.windows import scaled_inputs
from stationcast.settings import CHANNELS, STATION_KEYS
from stationcast.sources.folders import cached, join_path, list_completed_numbers, store

# Target (min, max) windows per shard. Shards grow to the max before another tree level is added.
_SHARD_WINDOWS = (8192, 524288)
_SHARDS_PER_TASK = 8


@dataclass
class Progress:
    """Checkpoint state: scaler bounds, optimizer and network, and the loss before each update."""

    bounds: dict[str, float]
    adam: Adam
    channels: tuple[str, ...]
    windows: int = 0
    losses: list[float] = field(default_factory=list)

    @classmethod
    def starting_from(
        cls, model: SharedModel, learning_rate: float = 0.001
    ) -> "Progress":
        """Create the initial training state from `model`."""
        return cls(model.bounds, Adam(model.network(), learning_rate), model.channels)

    @classmethod
    def load(cls, spark: SparkSession, checkpoint_dir: str) -> "Progress | None":
        """Load the latest completed checkpoint, or return None if there is none."""
        updates = next(list_completed_numbers(spark, checkpoint_dir, "update-"), None)
        if updates is None:
            return None
        row = spark.read.parquet(join_path(checkpoint_dir, f"update-{updates}")).first()
        adam = Adam(Network(**row.network.asDict()), row.rate, row.moments, updates)
        channels = tuple(row.asDict().get("channels", CHANNELS))
        bounds = {name: row[name] for name in scaler_columns(channels)}
        return cls(bounds, adam, channels, row.windows, row.losses)

    @property
    def window(self) -> int:
        """The network's input window size, in rows."""
        return self.adam.network.sizes[0] // len(self.channels)

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Return the checkpoint as a single-row DataFrame."""
        network = self.adam.network
        return SharedModel(
            "checkpoint", self.bounds, network.sizes, network.parameters
        ).as_row(
            spark,
            channels=list(self.channels),
            rate=self.adam.rate,
            moments=self.adam.moments,
            windows=self.windows,
            losses=np.array(self.losses, dtype=float),
        )


def descend(
    segments: DataFrame,
    progress: Progress,
    max_updates: int,
    checkpoint_dir: str,
    checkpoint_interval: int = 10,
    keys: Sequence[str] = STATION_KEYS,
) -> Progress:
    """Continue training up to a total of `max_updates` updates and compute the final loss.

    Writes a checkpoint every `checkpoint_interval` updates and at the end. Skips training if there
    are no training windows.
    """
    spark, adam = segments.sparkSession, progress.adam
    scaler_cols = {name: F.lit(value) for name, value in progress.bounds.items()}
    with cached(limit_segment_length(segments, progress.window)) as chunks:
        progress.windows = (
            chunks.agg(F.sum(window_count(progress.window))).first()[0] or 0
        )
        if not progress.windows:
            return progress
        max_shards, min_shards = (
            ceil(progress.windows / size) for size in _SHARD_WINDOWS
        )
        num_shards = max(min(max_shards, FAN_IN), min_shards)
        scaled = chunks.withColumns(scaler_cols | {"shards": F.lit(num_shards)})
        sharded = deal_shards(
            scaled, (), series_keys=keys, pieces=scaled_inputs(progress.channels)
        )
        num_partitions = task_total(sharded, num_shards, _SHARDS_PER_TASK)
        with cached(
            sharded.repartitionById(num_partitions, F.col("shard").cast("int"))
        ) as shards:
            start_step = adam.updates
            for step in range(start_step, max_updates + 1):
                loss, gradient = _loss_and_gradient(shards, num_shards, progress)
                progress.losses[step:] = [loss]
                if step > start_step and (
                    step == max_updates or step % checkpoint_interval == 0
                ):
                    store(
                        progress.as_row(spark),
                        join_path(checkpoint_dir, f"update-{step}"),
                    )
                if step < max_updates:
                    adam.update(gradient)
    return progress


def _loss_and_gradient(
    shards: DataFrame, num_shards: int, progress: Progress
) -> tuple[float, np.ndarray]:
    network = progress.adam.network
    num_channels = len(progress.channels)
    sizes = network.sizes
    parameters = network.parameters

    def compute_gradient(chunks: np.ndarray) -> dict:
        batches = [labelled_windows(chunk, num_channels, sizes[0]) for chunk in chunks]
        num_windows = sum(len(labels) for _, labels in batches)
        result = {
            "windows": num_windows,
            "loss": 0.0,
            "gradient": np.zeros_like(parameters),
        }
        local_network = Network(sizes, parameters)
        for inputs, labels in batches:
            loss, gradient = local_network.squared_error(
                inputs, labels, 1 / num_windows
            )
            result["loss"] += loss
            result["gradient"] += gradient
        return result

    return_ddl = "struct<windows: bigint, loss: double, gradient: array<double>>"
    results = shards.select(
        "shard", array_udf(compute_gradient, return_ddl, "pieces").alias("result")
    )
    partials = (
        average_shards(results, (), "windows", num_shards, down_to=FAN_IN)
        .toArrow()
        .sort_by("shard")
    )
    combined = weighted_mean(partials["result"].to_numpy(), "windows")
    return float(combined["loss"]), combined["gradient"]
