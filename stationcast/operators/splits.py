"""Train/test splits by year, fold assignment by station, and mini-batch assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.clock import in_periods, add_hours
from stationcast.functions.draws import window_key
from stationcast.operators.ordering import with_position
from stationcast.settings import (
    TRAINING_CONFIG,
    SPLITS,
    STATION_KEYS,
    WINDOW,
    Periods,
    TrainingConfig,
    Splits,
)

STATION_SPLIT_KEYS = (*STATION_KEYS, "split")

_ASSIGNMENT_BLOCKS = 1024


def split_label(splits: Splits = SPLITS) -> Column:
    """Label a row 'train' or 'test' by its timestamp, or null if it is in neither split."""
    return F.when(in_periods(splits.train), "train").when(
        in_periods(splits.test), "test"
    )


def calendar_split(df: DataFrame, splits: Splits = SPLITS) -> DataFrame:
    """Add a `split` column ('train' or 'test') and drop rows that are in neither split."""
    return df.filter(in_periods(splits.train + splits.test)).withColumn(
        "split", split_label(splits)
    )


def select_scaler_rows(
    df: DataFrame, splits: Splits, recipe: TrainingConfig
) -> DataFrame:
    """Select the rows used to fit the scaler, according to `recipe.fit_on`."""
    return df.filter(in_periods(splits.train)) if recipe.fit_on == "train" else df


def count_windows(periods: Periods, window: int = WINDOW) -> Column:
    """Return the `train_windows` aggregate, which counts a station's windows in `periods`."""
    return F.greatest(F.count_if(in_periods(periods)) - window, F.lit(0)).alias(
        "train_windows"
    )


def count_splits(
    hourly_df: DataFrame,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Count rows, windows, gap-free windows and batches per series and split."""
    num_windows = F.count("first_ts")
    is_contiguous = add_hours(F.col("first_ts"), recipe.window) == F.col("ts")
    return (
        _with_window_start(hourly_df, splits, recipe)
        .groupBy(*recipe.keys, "split")
        .agg(
            F.count("*").alias("hours"),
            num_windows.alias("windows"),
            F.count_if(is_contiguous).alias("gap_free_windows"),
            F.ceil(num_windows / recipe.batch_size).alias("batches"),
        )
    )


def deal_batches(
    hourly_df: DataFrame,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Assign windows to mini-batches: per epoch (1-based) for training, once (epoch 0) for testing.

    Training windows are ordered by a hash of seed, series, timestamp and epoch, independent of
    input order and partitioning. These are the same batches used to train per-series networks.
    Test batches are in chronological order.
    """
    is_train = F.col("split") == "train"
    epochs = F.when(is_train, F.sequence(F.lit(1), F.lit(recipe.epochs))).otherwise(
        F.lit([0])
    )
    sort_key = F.when(
        is_train, window_key(recipe.seed, recipe.keys, "ts", F.expr("bigint(epoch)"))
    )
    epoch_spec = Window.partitionBy(*recipe.keys, "split", "epoch").orderBy(
        sort_key, "ts"
    )
    row_num = F.row_number().over(epoch_spec)
    first_ts = F.col("first_ts")
    is_contiguous = add_hours(first_ts, recipe.window) == F.col("ts")
    return (
        _with_window_start(hourly_df, splits, recipe)
        .filter(is_contiguous if recipe.contiguous else first_ts.isNotNull())
        .select(*recipe.keys, "ts", F.explode(epochs).alias("epoch"), "split")
        .withColumn("batch_no", F.floor((row_num - 1) / recipe.batch_size))
    )


def assign_folds(
    df: DataFrame, num_folds: int, keys: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Return one row per series with its assigned `fold`. Fold sizes differ by at most one."""
    hash_bucket = F.pmod(F.xxhash64(*keys), F.lit(_ASSIGNMENT_BLOCKS))
    numbered = with_position(
        df.select(*keys).distinct(), (), hash_bucket, F.struct(*keys)
    )
    return numbered.select(
        *keys, ((F.col("position") - 1) % num_folds).cast("int").alias("fold")
    )


def _with_window_start(
    hourly_df: DataFrame, splits: Splits, recipe: TrainingConfig
) -> DataFrame:
    # Partition size is bounded: a series has at most 8,784 hourly rows per year of the split.
    split_spec = Window.partitionBy(*recipe.keys, "split").orderBy("ts")
    first_ts = F.lag("ts", recipe.window).over(split_spec)
    return calendar_split(hourly_df, splits).withColumn("first_ts", first_ts)
