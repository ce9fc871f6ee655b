"""Jobs that store supervised windows as a plain table and train on them reproducibly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.learning.models import SharedModel, to_model_records, flatten_weights
from stationcast.learning.training import fit_stored_windows
from stationcast.operators.scaling import bound_names, minmax_fit, scale
from stationcast.operators.segments import pack
from stationcast.operators.splits import select_scaler_rows, split_label
from stationcast.operators.windows import scaled_inputs, sliding_windows
from stationcast.settings import TRAINING_CONFIG, SPLITS, TrainingConfig, Splits
from stationcast.sources.folders import cached, join_path, store, store_all
from stationcast.sources.hourly_csv import read_series_csv


def store_windows(
    hourly_df: DataFrame,
    output_dir: str,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
    single_precision: bool = False,
) -> DataFrame:
    """Scale, split and window hourly series. Writes `scalers` and `windows`; returns `windows`.

    Values are scaled in double precision. With `single_precision` they are then cast to float32,
    which halves the table size and matches the precision most trainers use.
    """
    # Rows outside the splits also contribute to the scalers. Pack them too, by year, so the input
    # is read only once.
    keys = list(recipe.keys)
    split_or_year = F.coalesce(split_label(splits), F.year("ts").cast("string"))
    packed_df = pack(
        hourly_df.withColumn("split", split_or_year), [*keys, "split"], recipe.channels
    )
    with cached(packed_df) as segments:
        scaler_rows = select_scaler_rows(
            segments.select(*keys, F.inline("steps")), splits, recipe
        )
        scalers = store(
            minmax_fit(scaler_rows, keys, recipe.channels),
            join_path(output_dir, "scalers"),
        )
        dtype = "float" if single_precision else "double"
        windows = sliding_windows(
            segments.filter("split IN ('train', 'test')").join(scalers, keys),
            [*keys, "split", *bound_names(recipe.target)],
            {"features": scaled_inputs(recipe.channels).cast(f"array<{dtype}>")},
            recipe.window,
            recipe.contiguous,
            recipe.target,
        )
        label = scale("y", recipe.target).cast(dtype).alias("y")
        output_df = windows.select(*keys, "ts", "split", "features", label)
        return store(
            output_df, join_path(output_dir, "windows"), partition_by=["split"]
        )


def store_training_windows(
    spark: SparkSession,
    hourly_csv: str,
    output_dir: str,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
    single_precision: bool = False,
) -> DataFrame:
    """Apply `store_windows` to hourly CSV."""
    hourly_df = read_series_csv(spark, hourly_csv, recipe)
    return store_windows(hourly_df, output_dir, splits, recipe, single_precision)


def train_with_batch_log(
    hourly_df: DataFrame,
    output_dir: str,
    initial_model: SharedModel | None = None,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Train a model per series on stored single-precision windows and log the batch assignments.

    Adam runs in double precision, with weights initialized from `initial_model` or `recipe.seed`,
    so other implementations can reproduce the losses and weights from the same windows and batches.

    Writes `scalers`, `windows` and the trainer's `runs`, plus the derived `models` and `epochs`.
    Each epoch has its `loss` and the `batch_nos` of its windows in time order. Returns the epochs,
    with `weights` populated for the last one.
    """
    keys = list(recipe.keys)
    windows = store_windows(
        hourly_df, output_dir, splits, recipe, single_precision=True
    )
    scalers = hourly_df.sparkSession.read.parquet(join_path(output_dir, "scalers"))
    runs = fit_stored_windows(windows.filter("split = 'train'"), recipe, initial_model)
    runs = store(runs, join_path(output_dir, "runs"))

    epoch_logs = F.arrays_zip("batch_nos", F.col("losses").alias("loss"))
    exploded_logs = F.posexplode(epoch_logs).alias("index", "run")
    epochs = runs.select(*keys, "train_windows", exploded_logs).selectExpr(
        *keys, "index + 1 AS epoch", "train_windows AS windows", "run.*"
    )
    trained_df = runs.drop("batch_nos").withColumn(
        "model_id", F.xxhash64(*keys, "network")
    )
    models = to_model_records(
        trained_df.join(scalers, keys), recipe.sizes, recipe.window, recipe.channels
    )
    tables = store_all(
        {"epochs": epochs, "models": models}, output_dir, large_rows=True
    )
    weights = flatten_weights(len(recipe.hidden) + 1).alias("weights")
    final_weights_df = tables["models"].select(
        *keys, F.lit(recipe.epochs).alias("epoch"), weights
    )
    # Join only the last epoch to avoid shuffling the batch lists of earlier epochs.
    is_last_epoch = F.col("epoch") == recipe.epochs
    last_epoch_df = (
        tables["epochs"]
        .filter(is_last_epoch)
        .join(final_weights_df, [*keys, "epoch"], "left")
    )
    return (
        tables["epochs"]
        .filter(~is_last_epoch)
        .unionByName(last_epoch_df, allowMissingColumns=True)
    )
