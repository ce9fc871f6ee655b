"""Train one network per station.

Mini-batch training is sequential, and the training period bounds the data per station. Each network
is therefore trained by one task on one segment, and any number of stations runs as a single job.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.draws import window_key, window_keys
from stationcast.learning.arrays import (
    array_udf,
    ddl_to_arrow_type,
    labelled_windows,
    batched_array_udf,
)
from stationcast.learning.epochs import (
    STATE_TYPE,
    TrainingRun,
    init_training_state,
    train_networks,
)
from stationcast.learning.models import NETWORK_TYPE, SharedModel, require_same_inputs
from stationcast.learning.network import Adam
from stationcast.operators.partitioning import (
    assign_tasks,
    repartition_by_task,
    spread,
    task_count,
)
from stationcast.operators.scaling import scaler_columns
from stationcast.operators.segments import gap_indices
from stationcast.operators.windows import scaled_inputs
from stationcast.settings import TRAINING_CONFIG, STATION_KEYS, TrainingConfig

_RUN_TYPE = f"struct<network: {NETWORK_TYPE}, losses: array<double>, batch_nos: array<array<int>>>"

# Approximate overhead of initialising, holding and saving a network, in training windows.
_NETWORK_COST = 128

# Stored windows per training task: 13 MB, plus the same again for their batch numbers.
_TASK_WINDOWS = 65_536


def by_variant(
    configs: Sequence[TrainingConfig], value_fn: Callable[[TrainingConfig], object]
) -> Column:
    """Select the literal or column from `value_fn` for the config indexed by `variant`."""
    cases = [
        F.when(F.col("variant") == n, F.lit(value_fn(config)))
        for n, config in enumerate(configs)
    ]
    return F.coalesce(*cases)


def with_variants(df: DataFrame, configs: Sequence[TrainingConfig]) -> DataFrame:
    """Replicate each row once per config, with the config's index as `variant`."""
    return df.withColumn("variant", F.explode(F.lit(list(range(len(configs))))))


def variant_inputs(configs: Sequence[TrainingConfig]) -> Column:
    """Return a segment's scaled values for the channels of its `variant`."""
    inputs = {
        channels: scaled_inputs(channels) for channels in {c.channels for c in configs}
    }
    return by_variant(configs, lambda config: inputs[config.channels])


def variant_keys(configs: Sequence[TrainingConfig]) -> Column:
    """Return the keys used to shuffle a segment's windows for its `variant`."""
    return by_variant(
        configs, lambda config: window_keys(config.seed, config.keys, config.window)
    )


def to_trained_models(
    states_df: DataFrame, keep_cols: Sequence[str], configs: Sequence[TrainingConfig]
) -> DataFrame:
    """Convert each row's final training `state` into `network` and `losses` columns."""
    sizes = by_variant(configs, lambda config: F.expr(f"array{config.sizes}"))
    network = F.struct(sizes, "state.parameters").cast(NETWORK_TYPE)
    return states_df.select(*keep_cols, network.alias("network"), "state.losses")


def fit_station_networks(
    segments_df: DataFrame,
    scalers_df: DataFrame,
    configs: Sequence[TrainingConfig] = (TRAINING_CONFIG,),
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Train a network per config for each row of `scalers_df`, joined to one segment on `keys`.

    `scalers_df` holds the scaler bounds and the `train_windows` count used for load balancing.
    The result has those columns plus `variant`, `network` and the per-epoch `losses`.
    """

    def build_run(
        values: np.ndarray,
        shuffle_keys: np.ndarray,
        split_indices: np.ndarray,
        variant: int,
    ) -> TrainingRun:
        config = configs[variant]
        # Windows are indexed by their first step, so those starting just before a gap span it.
        spans_gap = np.isin(
            np.arange(len(shuffle_keys)),
            split_indices[:, None] - 1 - np.arange(config.window),
        )
        chunks = np.split(values, split_indices * len(config.channels))
        return TrainingRun(chunks, shuffle_keys[~spans_gap], config, config.epochs)

    def fit_networks(rows: list[tuple]) -> list[dict]:
        return train_networks([build_run(*row) for row in rows])

    assignments_df = assign_tasks(
        with_variants(_with_cost(scalers_df), configs), [*keys, "variant"], "cost"
    )
    no_gaps = F.array().cast("array<int>")
    gaps = by_variant(
        configs, lambda config: gap_indices() if config.contiguous else no_gaps
    )
    udf_args = (variant_inputs(configs), variant_keys(configs), gaps, "variant")
    state = batched_array_udf(fit_networks, STATE_TYPE, *udf_args)
    partitioned_df = repartition_by_task(
        segments_df.join(assignments_df, list(keys)), "train_windows"
    )
    return to_trained_models(
        partitioned_df.withColumn("state", state),
        [*scalers_df.columns, "variant"],
        configs,
    )


def fit_stored_windows(
    windows_df: DataFrame,
    recipe: TrainingConfig = TRAINING_CONFIG,
    initial_model: SharedModel | None = None,
) -> DataFrame:
    """Train a network per series, in double precision, on rows of `ts`, `features` and `y`.

    The result has `train_windows`, `network`, and one entry per epoch in `losses` and `batch_nos`.
    Each `batch_nos` entry lists the batch number of every window, in time order.

    Windows are shuffled as individual rows. They are counted first so that larger inputs increase
    the number of partitions rather than their size.
    """
    if initial_model and tuple(initial_model.sizes) != recipe.sizes:
        raise ValueError(
            f"the model {initial_model.name!r} does not have the layers {recipe.sizes}"
        )
    require_same_inputs(initial_model, recipe)

    def build_run(values: np.ndarray, shuffle_keys: np.ndarray) -> TrainingRun:
        state = initial_model and init_training_state(initial_model.parameters)
        return TrainingRun(
            values, shuffle_keys, recipe, recipe.epochs, state, np.float64
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        table = pa.Table.from_batches(buffered_batches)
        offsets = [0]
        counts = table["train_windows"].to_numpy()
        shuffle_keys = table["drawn"].to_numpy()
        values = pc.list_flatten(table["values"]).to_numpy().reshape(len(table), -1)
        while offsets[-1] < len(table):
            offsets.append(offsets[-1] + int(counts[offsets[-1]]))
        runs = [
            build_run(values[lo:hi], shuffle_keys[lo:hi])
            for lo, hi in pairwise(offsets)
        ]
        results = [
            {
                "network": {"sizes": recipe.sizes, "parameters": state["parameters"]},
                "losses": state["losses"],
                "batch_nos": [run.batch_numbers(epoch) for epoch in run.epochs],
            }
            for run, state in zip(runs, train_networks(runs))
        ]
        series = table.select(keep_cols).take(offsets[:-1])
        yield from series.append_column("run", pa.array(results, run_type)).to_batches()

    keys = list(recipe.keys)
    keep_cols = [*recipe.keys, "train_windows"]
    costs_df = _with_cost(
        windows_df.groupBy(keys).agg(F.count("*").alias("train_windows"))
    )
    total_cost = costs_df.agg(F.sum("cost")).first()[0] or 0
    num_tasks = max(
        task_count(windows_df.sparkSession), ceil(total_cost / _TASK_WINDOWS)
    )
    partitioned_df = (
        windows_df.select(
            *keys, "ts", F.array_append("features", F.col("y")).alias("values")
        )
        .join(assign_tasks(costs_df, keys, "cost", num_tasks), keys)
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions(*keys, "ts", "values")
        .select(
            *keep_cols, "values", window_key(recipe.seed, keys, "ts").alias("drawn")
        )
    )
    run_type = ddl_to_arrow_type(_RUN_TYPE)
    series_schema = partitioned_df.select(keep_cols).schema.toDDL()
    trained_df = partitioned_df.mapInArrow(
        fit_partition, f"{series_schema}, run {_RUN_TYPE}"
    )
    return trained_df.select(*keep_cols, "run.*")


def _with_cost(series: DataFrame) -> DataFrame:
    return series.withColumn("cost", F.col("train_windows") + _NETWORK_COST)


def finetune(
    segments_df: DataFrame,
    shared: SharedModel,
    learning_rate: float = 0.0001,
    batch_size: int = 32,
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Fine-tune a shared model per series for one epoch in time order, reusing its scaler."""

    def finetune_network(values: np.ndarray) -> dict:
        adam = Adam(shared.network(), learning_rate)
        inputs, labels = labelled_windows(values, len(shared.channels), shared.sizes[0])
        for start in range(0, len(labels), batch_size):
            adam.learn(
                inputs[start : start + batch_size], labels[start : start + batch_size]
            )
        return {"sizes": shared.sizes, "parameters": adam.network.parameters}

    values = scaled_inputs(shared.channels)
    network = array_udf(
        finetune_network, NETWORK_TYPE, values, large_results=True
    ).alias("network")
    return shared.with_bounds(spread(segments_df)).select(
        *keys, *shared.bounds, network
    )


def fit_ridge(
    segments_df: DataFrame,
    penalty: float = 0.001,
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Fit ridge regression per series as a one-layer `network`. The intercept is not penalised."""

    def solve_ridge(values: np.ndarray) -> dict:
        input_size = recipe.sizes[0]
        inputs, labels = labelled_windows(values, len(recipe.channels), input_size)
        feature_means = inputs.mean(axis=0)
        centred = inputs - feature_means
        gram = centred.T @ centred + penalty * np.eye(input_size)
        weights = np.linalg.solve(gram, centred.T @ (labels - labels.mean()))
        intercept = labels.mean() - feature_means @ weights
        return {"sizes": [input_size, 1], "parameters": np.append(weights, intercept)}

    network = array_udf(solve_ridge, NETWORK_TYPE, scaled_inputs(recipe.channels))
    return segments_df.select(
        *recipe.keys, *scaler_columns(recipe.channels), network.alias("network")
    )


def epoch_losses(
    models_df: DataFrame, keys: Sequence[str], interval: int = 10
) -> DataFrame:
    """Report the unweighted mean batch loss every `interval` epochs from the models' `losses`."""
    epoch = F.col("index") + 1
    return (
        models_df.select(
            *keys,
            F.size("losses").alias("epochs"),
            F.posexplode("losses").alias("index", "mean_loss"),
        )
        .filter(epoch % interval == 0)
        .select(
            *keys,
            epoch.alias("epoch"),
            (epoch / F.col("epochs")).alias("progress"),
            "mean_loss",
        )
    )


def logged_epoch_losses(
    batch_log_df: DataFrame,
    interval: int = 10,
    planned_epochs: int = TRAINING_CONFIG.epochs,
) -> DataFrame:
    """Report each run's mean loss every `interval` epochs, ignoring duplicates and null losses."""
    filtered_df = batch_log_df.filter(
        (F.col("epoch") % interval == 0) & F.col("loss").isNotNull()
    )
    return (
        filtered_df.select("run_id", "epoch", "batch_no", "loss")
        .distinct()
        .groupBy("run_id", "epoch")
        .agg(
            (F.col("epoch") / planned_epochs).alias("progress"),
            F.count("*").alias("batches"),
            F.avg("loss").alias("mean_loss"),
        )
    )
