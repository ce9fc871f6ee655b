"""Jobs that train models, persist them with their scalers, and forecast with the saved models."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import in_periods
from stationcast.jobs.restarts import pin_settings, load_pinned_recipe
from stationcast.learning.exact_training import Progress, descend
from stationcast.learning.forecasting import unscale_outputs, network_outputs, predict
from stationcast.learning.models import (
    SharedModel,
    to_model_records,
    load_shared_model,
    as_validated_network,
)
from stationcast.learning.network import Network
from stationcast.learning.pooled_training import SHARDING, Sharding, fit_pooled_networks
from stationcast.learning.training import (
    epoch_losses,
    finetune,
    fit_ridge,
    fit_station_networks,
)
from stationcast.operators.scaling import minmax_fit, scaler_columns
from stationcast.operators.segments import split_segments
from stationcast.operators.splits import count_splits, count_windows, select_scaler_rows
from stationcast.operators.statistics import fingerprint
from stationcast.operators.windows import explode_window_values
from stationcast.settings import (
    CHANNELS,
    TRAINING_CONFIG,
    SPLITS,
    STATION_KEYS,
    TrainingConfig,
    Series,
    Splits,
)
from stationcast.sources.folders import join_path, store, store_all
from stationcast.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# Sized so that each wave (a batch of series) trains in about 30 seconds.
_STATIONS_PER_CORE = 256


def train_fleet(
    hours: DataFrame,
    output_dir: str,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
    stations_per_wave: int | None = None,
) -> DataFrame:
    """Train a network for each series that has training windows and return the saved models.

    Writes `scalers`, `waves` (batches of series pending training), `models`, `losses` and
    `skipped_stations`. Models are upserted after each wave, each with a fingerprint of its input
    rows. Reruns are incremental: they train only series that have no model or whose rows changed.
    """
    spark = hours.sparkSession
    keys = list(recipe.keys)
    pin_settings(spark, output_dir, splits=splits, recipe=recipe)
    scalers = store(
        _fit_series_scalers(hours, splits, recipe), join_path(output_dir, "scalers")
    )
    models = _model_table(scalers, output_dir, recipe)
    trainable = scalers.filter("train_windows > 0")
    pending = trainable.join(models.read_all_versions(), models.keys, "left_anti")
    wave_size = (
        stations_per_wave or _STATIONS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    if num_waves := ceil(pending.count() / wave_size):
        wave_col = F.pmod(F.xxhash64(*keys), F.lit(num_waves))
        series = split_segments(hours, splits.train, recipe.window, recipe)
        series = series.withColumn("wave", wave_col).join(pending, keys, "left_semi")
        series = store(series, join_path(output_dir, "waves"), ["wave"])
        model_id = F.xxhash64(*models.keys, F.lit(repr((splits, recipe))))
        for wave in range(num_waves):
            segments = series.filter(F.col("wave") == wave)
            trained = fit_station_networks(
                segments, pending.filter(wave_col == wave), [recipe], keys
            )
            with_ids = trained.withColumn("model_id", model_id)
            models.upsert(
                to_model_records(with_ids, recipe.sizes, recipe.window, recipe.channels)
            )
    saved = load_fleet_models(spark, output_dir, recipe)
    skipped = hours.select(keys).distinct().join(trainable, keys, "left_anti")
    store_all(
        {"losses": epoch_losses(saved, keys), "skipped_stations": skipped}, output_dir
    )
    return saved


def load_fleet_models(
    spark: SparkSession, output_dir: str, recipe: TrainingConfig | None = None
) -> DataFrame:
    """Load the saved models that match the input data of the latest `train_fleet` run.

    The result has all station-model table columns. `recipe` defaults to the pinned training config.
    """
    recipe = recipe or load_pinned_recipe(spark, output_dir)
    scalers = spark.read.parquet(join_path(output_dir, "scalers"))
    table = _model_table(scalers, output_dir, recipe)
    return table.read_all_versions().join(scalers, table.keys, "left_semi")


def build_test_segments(
    hours: DataFrame,
    models: DataFrame,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Join each series' test segments to its saved model, dropping series without one."""
    keys = list(recipe.keys)
    scaler_cols = scaler_columns(recipe.channels)
    networks = as_validated_network(models, recipe).select(
        *keys, *scaler_cols, "network"
    )
    return split_segments(hours, splits.test, recipe.window, recipe).join(
        networks, keys
    )


def train_shared(
    hours: DataFrame,
    output_dir: str,
    name: str = "fleet",
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
    sharding: Sharding = SHARDING,
) -> DataFrame:
    """Train a single network on all series and return its forecasts for the test split.

    Writes `checkpoints` (to resume after a restart), `losses` and `model` (a shared-model table).
    """
    spark = hours.sparkSession
    pin_settings(spark, output_dir, splits=splits, recipe=recipe, sharding=sharding)
    untrained = init_shared_model(
        name, select_scaler_rows(hours, splits, recipe), recipe
    )
    segments = untrained.with_bounds(
        split_segments(hours, splits.train, recipe.window, recipe)
    )
    checkpoint_dir = join_path(output_dir, "checkpoints")
    trained = fit_pooled_networks(segments, (), [recipe], checkpoint_dir, sharding)
    losses = epoch_losses(trained, ())
    if trained.isEmpty():
        log.warning(
            "there are no training windows, so the model %r stays untrained", name
        )
        trained = untrained.as_row(spark)
    model_df = as_shared_model(
        trained, name, recipe.sizes, recipe.window, recipe.channels
    )
    saved = store_all({"model": model_df, "losses": losses}, output_dir)["model"]
    model = load_shared_model(saved, name, recipe.sizes[0], any_channels=True)
    return predict(
        split_segments(hours, splits.test, recipe.window, recipe), model, recipe=recipe
    )


def train_on_exact_gradient(
    hours: DataFrame,
    output_dir: str,
    updates: int,
    start: SharedModel | None = None,
    splits: Splits = SPLITS,
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Run full-batch Adam up to a total of `updates` steps and return the loss history.

    Resumes from the latest checkpoint in `checkpoints`; `start` is required only if there is none.
    Resuming fails if the training rows have changed. The final weights are written to `model`.
    """
    spark = hours.sparkSession
    checkpoint_dir = join_path(output_dir, "checkpoints")
    checkpoint = Progress.load(spark, checkpoint_dir)
    if checkpoint is None and start is None:
        raise ValueError(
            f"{checkpoint_dir} holds no checkpoint, and no starting model is given"
        )
    progress = checkpoint or Progress.starting_from(start)
    series = Series(tuple(keys), progress.channels)
    fingerprint_df = hours.filter(in_periods(splits.train)).agg(
        fingerprint(*series.columns)
    )
    pin_settings(
        spark, output_dir, splits=splits, training_rows=fingerprint_df.first()[0]
    )
    if checkpoint is None:
        store(progress.as_row(spark), join_path(checkpoint_dir, "update-0"))
    segments = split_segments(hours, splits.train, progress.window, series)
    final_state = descend(
        segments, progress, updates, checkpoint_dir, keys=keys
    ).as_row(spark)
    shape = (progress.adam.network.sizes, progress.window, progress.channels)
    store(
        as_shared_model(final_state, "exact_gradient", *shape),
        join_path(output_dir, "model"),
    )
    losses = final_state.select("windows", F.posexplode("losses").alias("step", "loss"))
    return losses.select("step", "windows", "loss")


def finetune_fleet(
    hours: DataFrame,
    shared: SharedModel,
    output_dir: str,
    splits: Splits = SPLITS,
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Fine-tune a network per series, write `models`, and return shared and tuned forecasts."""
    recipe = shared.recipe(keys)
    window = shared.window
    tuned = finetune(
        split_segments(hours, splits.train, window, recipe), shared, keys=keys
    )
    saved = _store_series_models(tuned, recipe, output_dir)
    networks = as_validated_network(saved, recipe).select(*keys, "network")
    segments = split_segments(hours, splits.test, window, recipe).join(
        networks, list(keys), "left"
    )
    forecasts = {
        name: unscale_outputs(
            recipe.target, network_outputs(network_col, shared, recipe.channels)
        )
        for name, network_col in (
            ("shared_prediction", None),
            ("tuned_prediction", "network"),
        )
    }
    return explode_window_values(
        shared.with_bounds(segments), keys, forecasts, window, recipe.target
    )


def fit_linear_fleet(
    hours: DataFrame,
    output_dir: str,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Fit a ridge regression per series, write `models`, and return forecasts for the test split.

    Uses the inputs and scaler configured in `recipe`. The coefficients are stored as a single
    layer, `w1`, and the intercept as its bias, `b1`.
    """
    if recipe.contiguous:
        raise ValueError(
            "a regression is fitted on all windows, so its recipe must bridge gaps"
        )
    config = replace(recipe, hidden=())
    scalers = minmax_fit(
        select_scaler_rows(hours, splits, config), config.keys, config.channels
    )
    segments = split_segments(hours, splits.train, config.window, config)
    fitted = fit_ridge(segments.join(scalers, list(config.keys)), recipe=config)
    models = _store_series_models(fitted, config, output_dir)
    return predict(build_test_segments(hours, models, splits, config), recipe=config)


def init_shared_model(name: str, df: DataFrame, recipe: TrainingConfig) -> SharedModel:
    """Create an untrained shared model with a global scaler fitted on `df`."""
    bounds = minmax_fit(df, (), recipe.channels).fillna(0.0).first().asDict()
    network = Network.untrained(recipe.sizes, recipe.seed)
    return SharedModel(name, bounds, network.sizes, network.parameters, recipe.channels)


def as_shared_model(
    trained: DataFrame,
    name: str,
    layer_sizes: Sequence[int],
    window: int,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Convert a trained network and its scaler bounds to a shared-model table row."""
    model_df = trained.select(
        F.lit(name).alias("model_name"), *scaler_columns(channels), "network"
    )
    return to_model_records(model_df, layer_sizes, window, channels)


def _fit_series_scalers(
    hours: DataFrame, splits: Splits, recipe: TrainingConfig
) -> DataFrame:
    aggs = [
        count_windows(splits.train, recipe.window),
        fingerprint("ts", *recipe.channels),
    ]
    scalers = minmax_fit(
        select_scaler_rows(hours, splits, recipe), recipe.keys, recipe.channels, aggs
    )
    if not recipe.contiguous:
        return scalers
    counts = count_splits(hours.filter(in_periods(splits.train)), splits, recipe)
    gap_free_counts = counts.select(
        *recipe.keys, F.col("gap_free_windows").alias("train_windows")
    )
    with_counts = scalers.drop("train_windows").join(
        gap_free_counts, list(recipe.keys), "left"
    )
    return with_counts.fillna(0, "train_windows")


def _store_series_models(
    trained: DataFrame, recipe: TrainingConfig, output_dir: str
) -> DataFrame:
    with_ids = trained.withColumn(
        "model_id", F.xxhash64(*recipe.keys, F.lit(output_dir))
    )
    records = to_model_records(with_ids, recipe.sizes, recipe.window, recipe.channels)
    return store(records, join_path(output_dir, "models"))


def _model_table(
    scalers: DataFrame, output_dir: str, recipe: TrainingConfig
) -> KeyedTable:
    """Return the model table, which extends the scaler schema to support any keys and channels."""
    metadata_ddl = "model_id bigint, saved_at timestamp_ntz, losses array<double>"
    shape_ddl = "window_size int, channels array<string>, layer_sizes array<int>"
    layer_ddls = [
        f"w{n} array<array<double>>, b{n} array<double>"
        for n in range(1, len(recipe.sizes))
    ]
    schema = ", ".join([scalers.schema.toDDL(), metadata_ddl, shape_ddl, *layer_ddls])
    keys = [*recipe.keys, "fingerprint"]
    return KeyedTable(
        scalers.sparkSession, join_path(output_dir, "models"), schema, keys
    )
