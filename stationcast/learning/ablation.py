"""Feature ablation: measure input importance by rescoring a network with inputs replaced."""

from math import tau

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.draws import standard_normal, window_keys
from stationcast.learning.arrays import array_udf, labelled_windows
from stationcast.learning.forecasting import predict, with_model
from stationcast.learning.hashing import SPARK_SEED, hash_ints, hash_longs
from stationcast.learning.models import SharedModel
from stationcast.learning.network import Network
from stationcast.operators.partitioning import spread
from stationcast.operators.scaling import scale_sql, unscale_distance
from stationcast.operators.segments import limit_segment_length, window_count
from stationcast.operators.windows import input_moments, scaled_inputs
from stationcast.settings import (
    CHANNELS,
    NOISE_SEED,
    TRAINING_CONFIG,
    REPORTING_CONFIG,
    WINDOW,
    TrainingConfig,
    ReportingConfig,
)

# Maximum number of noise windows a task holds in memory at once (400 KB).
_NOISED_WINDOWS = 2048


def with_noise_stats(
    segments: DataFrame, channel: str = "radiation", window: int = WINDOW
) -> DataFrame:
    """Add `noise_source`: the per-segment `mean` and `std` of the channel's scaled inputs."""
    return segments.withColumn("noise_source", input_moments(channel, window))


def with_pooled_noise_stats(
    segments: DataFrame,
    channel: str = "radiation",
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Add a series-level `noise_source` to stored segments indexed by `piece`.

    Only three statistics per segment are shuffled to a single task. They are combined in a
    deterministic order and joined back on the series keys and `piece`.
    """
    join_keys = [*recipe.keys, "piece"]
    ordered_spec = Window.partitionBy(*recipe.keys).orderBy("piece")
    series_spec = ordered_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_stats = F.col("noise_source")
    weight = F.col("share")
    offset = F.col("offset")
    mean_sq_deviation = segment_stats["std"] ** 2 + (offset - F.col("shift")) ** 2
    series_stats = F.struct(
        (F.col("first") + F.col("shift")).alias("mean"),
        F.sqrt(F.sum(weight * mean_sq_deviation).over(series_spec)).alias("std"),
    )
    # Center on the first segment's mean so that a constant channel stays exactly constant.
    pooled = (
        with_noise_stats(segments, channel, recipe.window)
        .select(*join_keys, segment_stats, window_count(recipe.window).alias("windows"))
        .withColumn("share", F.col("windows") / F.sum("windows").over(series_spec))
        .withColumn("first", F.first(segment_stats["mean"]).over(series_spec))
        .withColumn("offset", segment_stats["mean"] - F.col("first"))
        .withColumn("shift", F.sum(weight * offset).over(series_spec))
    )
    return segments.join(
        pooled.select(*join_keys, series_stats.alias("noise_source")), join_keys
    )


def generate_noise_windows(
    recipe: TrainingConfig = TRAINING_CONFIG, seed: int = NOISE_SEED
) -> Column:
    """Generate an array per window of a segment, with one `noise_source` sample per input row.

    Each sample is determined by the seed, series, label timestamp and position in the window,
    so it does not depend on how the series is segmented or partitioned.
    """

    def sample_value(bits: Column) -> Column:
        value = F.col("noise_source.mean") + F.col(
            "noise_source.std"
        ) * standard_normal(bits)
        return F.greatest(F.least(value, F.lit(1.0)), F.lit(0.0))

    def sample_window(key: Column) -> Column:
        positions = F.lit(list(range(recipe.window)))
        return F.transform(
            F.transform(positions, lambda pos: F.xxhash64(key, pos)), sample_value
        )

    return F.transform(window_keys(seed, recipe.keys, recipe.window), sample_window)


def draw_noise(keys: np.ndarray, mean: float, std: float, window: int) -> np.ndarray:
    """Reproduce `generate_noise_windows` in NumPy from the window keys.

    Only one key per window has to be sent to the task, and sampling is vectorized.
    """
    seeds = hash_longs(keys.view(np.uint64), SPARK_SEED)
    bits = hash_ints(np.arange(window, dtype=np.uint64), seeds[:, None])
    uniform = ((bits >> 32) + 0.5) / 2.0**32
    angle = (bits & 2**32 - 1) * (tau / 2.0**32)
    values = mean + std * (np.sqrt(-2 * np.log(uniform)) * np.cos(angle))
    return np.fmax(np.fmin(values, 1.0), 0.0)


def predict_with_noise(
    segments: DataFrame,
    shared: SharedModel | None = None,
    recipe: TrainingConfig = TRAINING_CONFIG,
    reporting: ReportingConfig = REPORTING_CONFIG,
) -> DataFrame:
    """Run `predict` and add an `ablated` forecast with one channel replaced by noise.

    Each input of each window gets an independent Gaussian sample, clipped to the scaled range.
    This is not equivalent to applying noise before windowing. If `noise_source` is missing, each
    segment is treated as a complete series.
    """
    channel = reporting.noised_channel or recipe.channels[:2][-1]
    channel_idx = recipe.channels.index(channel)
    num_channels = len(recipe.channels)

    def predict_ablated(
        values: np.ndarray,
        row_network: dict | None,
        keys: np.ndarray,
        mean: float,
        std: float,
    ) -> np.ndarray:
        model = Network(**row_network) if row_network else shared.network()
        inputs = labelled_windows(values, num_channels, model.sizes[0])[0].copy()
        inputs[:, channel_idx::num_channels] = draw_noise(
            keys, mean, std, recipe.window
        )
        return model.output(inputs)

    segments = with_model(segments, shared)
    if "noise_source" not in segments.columns:
        segments = with_noise_stats(segments, channel, recipe.window)
    chunks = limit_segment_length(segments, recipe.window, _NOISED_WINDOWS)
    noise_keys = window_keys(reporting.noise_seed, recipe.keys, recipe.window)
    noise_args = (noise_keys, "noise_source.mean", "noise_source.std")
    udf_args = (scaled_inputs(recipe.channels), "network", *noise_args)
    ablated = array_udf(predict_ablated, "array<double>", *udf_args)
    return predict(chunks, shared, recipe=recipe, ablated=ablated)


def compute_input_means(segments: DataFrame) -> np.ndarray:
    """Return the unscaled mean of each network input over all windows (empty if there are none)."""
    # Each input position covers the same range of steps as the previous one, shifted by one. Use a
    # sliding sum: total the first range, then add the incoming step and subtract the outgoing one.
    count_sql = f"size(steps) - {WINDOW}"
    deltas = [
        f"""IF(place = 0, aggregate(slice(steps.{channel}, 1, {count_sql}), 0D, (a, b) -> a + b),
            steps[{count_sql} + place - 1].{channel} - steps[place - 1].{channel}) AS {channel}"""
        for channel in CHANNELS
    ]
    deltas_sql = f"transform(sequence(0, {WINDOW - 1}), place -> struct(place, {', '.join(deltas)}))"
    mean_deltas = (
        segments.selectExpr(f"{count_sql} AS windows", f"inline({deltas_sql})")
        .groupBy("place")
        .agg(*[F.sum(channel) / F.sum("windows") for channel in CHANNELS])
    )
    return np.cumsum([row[1:] for row in sorted(mean_deltas.collect())], axis=0).ravel()


def ablate_each_input(
    segments: DataFrame, model: SharedModel, means: np.ndarray
) -> DataFrame:
    """Compute the pooled mean absolute error with each input in turn replaced by its mean."""

    def sum_errors(values: np.ndarray, scaled_means: np.ndarray) -> list[tuple]:
        network = model.network()
        observed, labels = labelled_windows(values, len(CHANNELS), len(scaled_means))
        inputs = np.array(observed, order="F")
        error_sums = []
        baseline_error = np.abs(network.output(inputs) - labels).sum()
        for pos, scaled_mean in enumerate(scaled_means):
            inputs[:, pos] = scaled_mean
            error_sums.append(
                (pos, baseline_error, np.abs(network.output(inputs) - labels).sum())
            )
            inputs[:, pos] = observed[:, pos]
        return error_sums

    def mae(error_col: str) -> Column:
        return F.sum(unscale_distance(F.col(error_col), "air_temp")) / F.sum("windows")

    scaling_sql = ", ".join(scale_sql("mean", channel) for channel in CHANNELS)
    scaled_means = F.expr(
        f"transform(means, (mean, i) -> array({scaling_sql})[i % {len(CHANNELS)}])"
    )
    return_ddl = "array<struct<place: int, original: double, ablated: double>>"
    error_sums = array_udf(sum_errors, return_ddl, scaled_inputs(), scaled_means)
    pos, unscaled_means = F.col("place"), F.lit(means)
    return (
        model.with_bounds(spread(limit_segment_length(segments)))
        .withColumns({"means": unscaled_means, "windows": window_count()})
        .select("*", F.inline(error_sums))
        .groupBy("place")
        .agg(mae("original").alias("original_mae"), mae("ablated").alias("ablated_mae"))
        .select(
            F.lit(list(CHANNELS))[pos % len(CHANNELS)].alias("channel"),
            (WINDOW - F.floor(pos / len(CHANNELS))).cast("int").alias("lag"),
            unscaled_means[pos].alias("input_mean"),
            "original_mae",
            "ablated_mae",
            (F.col("ablated_mae") - F.col("original_mae")).alias("difference"),
        )
    )
