"""Queries that train models on the hourly time series and evaluate them on held-out data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.jobs import experiments, training
from stationcast.jobs.datasets import train_with_batch_log
from stationcast.jobs.drift import DriftPolicy, retrain_drifted
from stationcast.jobs.preprocessing import preprocess_feed
from stationcast.jobs.study import run_study
from stationcast.learning.forecasting import predict
from stationcast.learning.models import load_shared_model, read_serving_model
from stationcast.learning.training import epoch_losses, logged_epoch_losses
from stationcast.operators.cleaning import drop_incomplete, dedupe_feed, hourly_means
from stationcast.operators.partitioning import repartition_small_scan
from stationcast.settings import (
    CHANNELS,
    FEED_CHANNELS,
    TRAINING_CONFIG,
    STATION_KEYS,
    Series,
)
from stationcast.sources.folders import join_path, new_scratch_path, store
from stationcast.sources.hourly_csv import write_fleet_csv
from stationcast.sources.tables import read_table

ENSEMBLE_SEEDS = (23, 24, 25)

HUMIDITY_RECIPE = replace(
    TRAINING_CONFIG, channels=("humidity", *CHANNELS), fit_on="train"
)

# A humidity forecast is accurate if its absolute error, in percentage points, is below this.
HUMIDITY_TOLERANCE = 3.0

_LABEL = (*STATION_KEYS, "ts", "actual")


def run_forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train station models from hourly CSV and compare them with noise ablation and persistence."""
    scratch_dir = new_scratch_path(spark, "study")
    hourly_df = repartition_small_scan(read_table(spark, data_dir, "station_hours"))
    write_fleet_csv(hourly_df, join_path(scratch_dir, "hourly"))
    return run_study(spark, join_path(scratch_dir, "hourly"), scratch_dir)


def train_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per station and return the test forecasts."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    models_df = training.train_fleet(
        hourly_df, new_scratch_path(spark, "station-models")
    )
    return predict(training.build_test_segments(hourly_df, models_df)).select(
        *_LABEL, "prediction"
    )


def train_on_listed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train station models and return the batches, losses and final weights for reproducibility."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    scratch_dir = new_scratch_path(spark, "replay")
    initial_model = load_shared_model(
        read_table(spark, data_dir, "shared_models"), "initial"
    )
    return train_with_batch_log(hourly_df, scratch_dir, initial_model)


def station_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per station and return the mean batch loss of every tenth epoch."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    return epoch_losses(
        training.train_fleet(hourly_df, new_scratch_path(spark, "loss-curves")),
        STATION_KEYS,
    )


def train_shared_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run distributed training of one model on all stations and return its test forecasts."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    forecasts_df = training.train_shared(
        hourly_df, new_scratch_path(spark, "shared-model")
    )
    return forecasts_df.select(*_LABEL, "prediction")


def train_shared_humidity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one next-hour humidity model on all feed stations and return its test forecasts."""
    scratch_dir = new_scratch_path(spark, "humidity-model")
    config = HUMIDITY_RECIPE
    hourly_df = preprocess_feed(
        read_table(spark, data_dir, "readings"), scratch_dir, config
    )
    forecasts_df = training.train_shared(
        hourly_df, scratch_dir, "humidity", recipe=config
    )
    return forecasts_df.select(*_LABEL, "prediction", "persistence")


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss curve of 50 full-batch updates to the untrained model, resumed after 20."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    scratch_dir = new_scratch_path(spark, "descent")
    initial_model = load_shared_model(
        read_table(spark, data_dir, "shared_models"), "initial"
    )
    training.train_on_exact_gradient(
        hourly_df, scratch_dir, updates=20, start=initial_model
    )
    return training.train_on_exact_gradient(hourly_df, scratch_dir, updates=50)


def finetune_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared-model test forecasts before and after one fine-tuning epoch per station."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    shared_model = read_serving_model(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "finetuned")
    return training.finetune_fleet(hourly_df, shared_model, scratch_dir).drop(
        "persistence"
    )


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression per station on the network's features and return test forecasts."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    forecasts_df = training.fit_linear_fleet(
        hourly_df, new_scratch_path(spark, "linear-models")
    )
    return forecasts_df.select(*_LABEL, "prediction")


def retrain_without_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test forecasts from station models trained with and without the radiation feature."""
    configs = {
        "with_radiation": TRAINING_CONFIG,
        "without_radiation": replace(TRAINING_CONFIG, channels=("air_temp",)),
    }
    forecasts_df = experiments.compare_recipes(
        read_table(spark, data_dir, "station_hours"), configs
    )
    return forecasts_df.select(*_LABEL, *configs)


def rank_further_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from humidity, wind or pressure as a third feature, per feed station."""
    deduped_df = dedupe_feed(read_table(spark, data_dir, "readings"), FEED_CHANNELS)
    means_df = hourly_means(deduped_df, series=Series(channels=FEED_CHANNELS))
    hourly_df = store(
        drop_incomplete(means_df, CHANNELS), new_scratch_path(spark, "all-channels")
    )
    return experiments.weigh_channels(hourly_df, FEED_CHANNELS[len(CHANNELS) :])


def seed_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test forecasts from a three-seed ensemble per station, with their mean and stddev."""
    configs = {
        f"seed_{seed}": replace(TRAINING_CONFIG, seed=seed) for seed in ENSEMBLE_SEEDS
    }
    members = [F.col(name) for name in configs]
    mean = sum(members) / len(members)
    variance = sum((member - mean) ** 2 for member in members) / len(members)
    hourly_df = read_table(spark, data_dir, "station_hours")
    return experiments.compare_recipes(hourly_df, configs).select(
        *_LABEL,
        F.array(*members).alias("members"),
        mean.alias("prediction"),
        F.sqrt(variance).alias("spread"),
    )


def tune_window_and_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the window size and learning rate on a validation year, holding out the test year."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    return experiments.tune(hourly_df, new_scratch_path(spark, "tuning"))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest per station, training each year's model on prior years only."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    forecasts_df = experiments.backtest(hourly_df, new_scratch_path(spark, "backtest"))
    return forecasts_df.select(*_LABEL, "train_windows", "prediction")


def unseen_station_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared-model test forecasts from three-fold cross-validation grouped by station."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    forecasts_df = experiments.validate_on_unseen_stations(
        hourly_df, new_scratch_path(spark, "folds")
    )
    return forecasts_df.select(*_LABEL, "fold", "prediction")


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's model drift episodes and whether a retrained model was promoted."""
    return _retrain_drifted_stations(spark, data_dir, "station_hours")


def retrain_serviced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift episodes for stations that run through the summer, when sensors are serviced."""
    return _retrain_drifted_stations(spark, data_dir, "serviced_hours")


def retrain_humidity_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift episodes for humidity models trained on each feed station's earlier years.

    A station without that history starts from a shared model trained on all other stations.
    """
    scratch_dir = new_scratch_path(spark, "humidity-drift")
    config = HUMIDITY_RECIPE
    hourly_df = preprocess_feed(
        read_table(spark, data_dir, "readings"), scratch_dir, config
    )
    models_df = training.train_fleet(
        hourly_df, join_path(scratch_dir, "own"), recipe=config
    )
    training.train_shared(
        hourly_df, join_path(scratch_dir, "shared"), "humidity", recipe=config
    )
    shared_model_df = spark.read.parquet(join_path(scratch_dir, "shared", "model"))
    shared_model = load_shared_model(shared_model_df, "humidity", any_channels=True)
    policy = DriftPolicy(threshold=HUMIDITY_TOLERANCE)
    return retrain_drifted(
        hourly_df, models_df, shared_model, scratch_dir, recipe=config, policy=policy
    )


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss curves of past training runs from their batch log, at every tenth epoch."""
    return logged_epoch_losses(read_table(spark, data_dir, "batch_losses"))


def _retrain_drifted_stations(
    spark: SparkSession, data_dir: str, hours: str
) -> DataFrame:
    return retrain_drifted(
        read_table(spark, data_dir, hours),
        read_table(spark, data_dir, "station_models"),
        read_serving_model(spark, data_dir),
        new_scratch_path(spark, "drift"),
    )
