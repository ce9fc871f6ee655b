"""End-to-end preprocessing, training and evaluation pipelines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import label_period
from stationcast.jobs.evaluation import Reports, evaluate_fleet
from stationcast.jobs.preprocessing import (
    PREPROCESSING_STAGE,
    preprocess_logger_folders,
    preprocess_sources,
)
from stationcast.jobs.restarts import pin_settings, run_stage, read_stage_source
from stationcast.jobs.training import (
    build_test_segments,
    load_fleet_models,
    train_fleet,
)
from stationcast.learning.forecasting import predict
from stationcast.learning.models import flatten_weights
from stationcast.operators.scaling import bound_names
from stationcast.operators.scorecards import score_days
from stationcast.operators.splits import count_splits
from stationcast.operators.statistics import describe_scaled
from stationcast.settings import (
    LOGGER_FORMAT,
    TRAINING_CONFIG,
    REPORTING_CONFIG,
    SPLITS,
    STATION_KEYS,
    LoggerFormat,
    TrainingConfig,
    ReportingConfig,
    Splits,
)
from stationcast.sources.folders import join_path, run_concurrently, store, store_all
from stationcast.sources.hourly_csv import read_series_csv


def study_hours(
    hours: DataFrame,
    output_dir: str,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
    reporting: ReportingConfig = REPORTING_CONFIG,
) -> Reports:
    """Train and evaluate a network for each hourly series, and return the `models` and reports.

    `recipe` specifies the key columns and any number of channels. Writes `channel_statistics`,
    `split_sizes`, and all outputs of `train_fleet` and `write_reports`.
    """
    profile_tables = {
        "channel_statistics": describe_scaled(hours, recipe),
        "split_sizes": count_splits(hours, splits, recipe),
    }
    models, _ = run_concurrently(
        hours.sparkSession,
        partial(train_fleet, hours, output_dir, splits, recipe),
        partial(store_all, profile_tables, output_dir),
    )
    return {"models": models} | evaluate_fleet(
        hours, models, output_dir, splits, recipe, reporting
    )


def run_study(
    spark: SparkSession,
    hourly_csv: str,
    output_dir: str,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
    reporting: ReportingConfig = REPORTING_CONFIG,
) -> DataFrame:
    """Train a network per series from hourly CSV, and compare each with its baselines.

    The baselines are noise ablation and the persistence forecast. Writes the parsed `hours` and
    all outputs of `study_hours`.
    """
    hours = store(
        read_series_csv(spark, hourly_csv, recipe), join_path(output_dir, "hours")
    )
    reports = study_hours(hours, output_dir, splits, recipe, reporting)
    ablation = reports["ablation"].withColumnRenamed(
        "difference", "ablation_difference"
    )
    baseline = reports["baseline"].withColumnRenamed(
        "difference", "baseline_difference"
    )
    score_cols = (
        "model",
        "ablated",
        "persistence",
        "ablation_difference",
        "baseline_difference",
    )
    join_keys = [*recipe.keys, "metric"]
    return ablation.join(baseline, join_keys).select(*join_keys, "windows", *score_cols)


def study_logger_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    logger: LoggerFormat = LOGGER_FORMAT,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
    reporting: ReportingConfig = REPORTING_CONFIG,
) -> DataFrame:
    """Run the full study on a site's raw folders, and return test forecasts with an accuracy flag.

    Writes all outputs of `preprocess_logger_folders` and `run_study`.
    """
    pin_settings(spark, output_dir, splits=splits, recipe=recipe)
    preprocess_logger_folders(
        spark, input_dir, output_dir, logger, per_station=False, series=recipe
    )
    run_study(
        spark, join_path(output_dir, "hourly"), output_dir, splits, recipe, reporting
    )
    residuals = spark.read.parquet(join_path(output_dir, "residuals"))
    return residuals.join(
        load_fleet_models(spark, output_dir, recipe), "station_id"
    ).select(
        *STATION_KEYS,
        "ts",
        "actual",
        "train_windows",
        "prediction",
        label_period(day_hours=reporting.day_hours).alias("period"),
        (F.col("abs_error") < reporting.threshold).alias("good"),
    )


def study_sources(
    input_dir: str,
    feed: DataFrame,
    output_dir: str,
    logger: LoggerFormat = LOGGER_FORMAT,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
    reporting: ReportingConfig = REPORTING_CONFIG,
) -> DataFrame:
    """Run the study on both raw folders and the live feed, and return one row per trained series.

    Each row contains the window counts, the scaler bounds as arrays `lo` and `hi`, the `weights`,
    and the test MAE of the network and the persistence baseline. Writes all outputs of
    `preprocess_sources` and `study_hours`.
    """
    pin_settings(feed.sparkSession, output_dir, splits=splits, recipe=recipe)
    hours = preprocess_sources(input_dir, feed, output_dir, logger, recipe)
    tables = study_hours(hours, output_dir, splits, recipe, reporting)
    mae_scores = tables["baseline"].filter("metric = 'mae'")
    lower_bound_cols, upper_bound_cols = zip(*map(bound_names, recipe.channels))
    scored_models = tables["models"].join(mae_scores, list(recipe.keys), "left")
    return scored_models.select(
        *recipe.keys,
        "train_windows",
        F.zeroifnull("pairs").alias("test_windows"),
        F.array(*lower_bound_cols).alias("lo"),
        F.array(*upper_bound_cols).alias("hi"),
        flatten_weights(len(recipe.hidden) + 1).alias("weights"),
        F.col("model").alias("mae"),
        F.col("persistence").alias("persistence_mae"),
    )


def forecast_from_logger_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    logger: LoggerFormat = LOGGER_FORMAT,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Preprocess the station folders, train a network for each and return the stored `forecasts`.

    Also writes `daily_scorecards` and all outputs of `preprocess_logger_folders` and `train_fleet`.
    A rerun with the same output directory skips stages already completed for the same input files
    and reruns the rest.
    """
    pin_settings(spark, output_dir, splits=splits, recipe=recipe)
    hours = preprocess_logger_folders(
        spark, input_dir, output_dir, logger, per_station=False, series=recipe
    )

    def train_and_forecast() -> None:
        models = train_fleet(hours, output_dir, splits, recipe)
        predictions = predict(
            build_test_segments(hours, models, splits, recipe), recipe=recipe
        )
        stored_forecasts = store(predictions, join_path(output_dir, "forecasts"))
        store(
            score_days(stored_forecasts, STATION_KEYS),
            join_path(output_dir, "daily_scorecards"),
        )

    input_signature = read_stage_source(spark, output_dir, PREPROCESSING_STAGE)
    run_stage(spark, output_dir, "forecasting", input_signature, train_and_forecast)
    forecasts = spark.read.parquet(join_path(output_dir, "forecasts"))
    return forecasts.select(*STATION_KEYS, "ts", "actual", "persistence", "prediction")
