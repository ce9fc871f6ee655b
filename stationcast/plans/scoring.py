"""Queries that score the hourly series with stored models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.functions.clock import month_start, add_hours
from stationcast.functions.metrics import absolute_error, error_metrics
from stationcast.functions.values import explode_records, alias_columns
from stationcast.jobs.evaluation import evaluate_model
from stationcast.jobs.publishing import publish_forecasts
from stationcast.learning.ablation import (
    ablate_each_input,
    compute_input_means,
    predict_with_noise,
    with_pooled_noise_stats,
)
from stationcast.learning.forecasting import (
    unscale_temperatures,
    network_outputs,
    predict,
)
from stationcast.learning.models import (
    read_serving_model,
    cross_join_models,
    with_serving_model,
)
from stationcast.learning.rollout import score_rollouts
from stationcast.operators.partitioning import spread
from stationcast.operators.scaling import BOUNDS, bound_names, scale
from stationcast.operators.scorecards import compare_with_ablation
from stationcast.operators.segments import segment_series, split_segments
from stationcast.operators.windows import explode_window_values
from stationcast.settings import CHANNELS, SPLITS, STATION_KEYS, WINDOW
from stationcast.sources.folders import new_scratch_path, store
from stationcast.sources.tables import read_table


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build overall, day/night and daily test-year scorecards for the shared serving model."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    model = read_serving_model(spark, data_dir)
    return evaluate_model(hourly_df, model, new_scratch_path(spark, "evaluation"))[
        "scorecards"
    ]


def score_shared_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test window with the shared serving model, in scaled units and in degrees."""
    forecasts_df = predict(
        _read_test_segments(spark, data_dir), read_serving_model(spark, data_dir)
    )
    return forecasts_df.select(
        *STATION_KEYS, "ts", "actual", "scaled_prediction", "prediction"
    )


def score_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test windows with each station's latest model, falling back to the shared model."""
    return _predict_with_serving_models(spark, data_dir).select(
        *STATION_KEYS, "ts", "actual", "model_id", "prediction"
    )


def scaled_and_degree_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each serving model's test errors in degrees and on the scale of its training loss."""
    errors_by_unit = {
        "scaled": absolute_error("scaled_prediction", "scaled_actual"),
        "degrees": absolute_error(),
    }
    unit_metrics = explode_records(
        {"unit": unit, "windows": F.count("*")} | error_metrics(error)
        for unit, error in errors_by_unit.items()
    )
    return (
        _predict_with_serving_models(spark, data_dir)
        .groupBy(*STATION_KEYS, "model_id")
        .agg(unit_metrics)
    )


def error_by_window_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the shared serving model's test errors by gap location within the window.

    `gap` is 'before_label' if the hour before the label is missing, else 'in_inputs' or 'none'.
    """
    model = read_serving_model(spark, data_dir)
    array_columns = {
        "prediction": unscale_temperatures(network_outputs(None, model)),
        "first_ts": F.col("steps.ts"),
        "last_ts": F.slice("steps.ts", WINDOW, F.size("steps")),
    }
    gap_location = (
        F.when(add_hours(F.col("last_ts"), 1) < F.col("ts"), "before_label")
        .when(add_hours(F.col("first_ts"), WINDOW) < F.col("ts"), "in_inputs")
        .otherwise("none")
    )
    windows_df = explode_window_values(
        model.with_bounds(_read_test_segments(spark, data_dir)),
        STATION_KEYS,
        array_columns,
    )
    return windows_df.groupBy(*STATION_KEYS, gap_location.alias("gap")).agg(
        F.count("*").alias("windows"),
        *alias_columns(error_metrics(absolute_error())),
        F.avg(absolute_error("persistence")).alias("persistence_mae"),
    )


def publish_next_hour_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's next-hour forecast to a new table and read it back."""
    return publish_forecasts(
        read_table(spark, data_dir, "station_hours"),
        read_table(spark, data_dir, "station_models"),
        read_serving_model(spark, data_dir),
        new_scratch_path(spark, "published"),
    )


def rank_shared_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all shared models by test MAE for each station."""
    models_df = read_table(spark, data_dir, "shared_models")
    group_keys = [*STATION_KEYS, "model_name"]
    metrics = {"windows": F.count("*")} | error_metrics(absolute_error())
    forecasts_df = predict(
        cross_join_models(_read_test_segments(spark, data_dir), models_df),
        keep=group_keys,
    )
    rank = F.row_number().over(
        Window.partitionBy(*STATION_KEYS).orderBy("mae", "model_name")
    )
    return (
        forecasts_df.groupBy(*group_keys)
        .agg(*alias_columns(metrics))
        .withColumn("rank", rank)
    )


def inputs_outside_model_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inputs outside the serving model's scaling bounds by station, month and channel."""

    def build_range_stats(channel: str) -> dict:
        value, (lo, hi) = F.col(channel), bound_names(channel)
        return {
            "channel": channel,
            "hours": F.count("*"),
            "below": F.count_if(value < F.col(lo)),
            "above": F.count_if(value > F.col(hi)),
            "min_scaled": F.min(scale(channel, channel)),
            "max_scaled": F.max(scale(channel, channel)),
        }

    # Join bounds on station and month to limit skew: no join key has more than a month of rows.
    join_keys = ["month_start", *STATION_KEYS]
    hourly_df = read_table(spark, data_dir, "station_hours").withColumn(
        "month_start", month_start()
    )
    station_models_df = read_table(spark, data_dir, "station_models")
    shared_model = read_serving_model(spark, data_dir)
    bounds_df = with_serving_model(
        hourly_df.select(join_keys).distinct(), station_models_df, shared_model
    ).select(*join_keys, *BOUNDS)
    by_station_month = hourly_df.join(bounds_df, join_keys).groupBy(
        *STATION_KEYS, "month_start"
    )
    return by_station_month.agg(explode_records(map(build_range_stats, CHANNELS)))


def ablation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shared serving model's error increase when noise replaces radiation inputs."""
    scored_df = predict_with_noise(
        _read_test_segments(spark, data_dir), read_serving_model(spark, data_dir)
    )
    return compare_with_ablation(scored_df, STATION_KEYS)


def ablation_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the radiation ablation over each station's full history and report it by month.

    Histories can be arbitrarily long, so they are segmented to generate noise in separate tasks.
    """
    hourly_df = read_table(spark, data_dir, "station_hours")
    model = read_serving_model(spark, data_dir)
    segments_df = store(
        segment_series(hourly_df, STATION_KEYS, month_start()),
        new_scratch_path(spark, "history"),
    )
    scored_df = predict_with_noise(
        spread(with_pooled_noise_stats(model.with_bounds(segments_df))), model
    )
    monthly_df = scored_df.withColumn("month_start", month_start())
    return compare_with_ablation(monthly_df, [*STATION_KEYS, "month_start"])


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shared serving model's error increase with each input in turn set to its mean."""
    segments_df = _read_test_segments(spark, data_dir)
    model = read_serving_model(spark, data_dir)
    return ablate_each_input(segments_df, model, compute_input_means(segments_df))


def recursive_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared serving model's recursive forecast error 1 to 24 hours ahead."""
    hourly_df = read_table(spark, data_dir, "station_hours")
    return score_rollouts(hourly_df, read_serving_model(spark, data_dir), SPLITS.test)


def _read_test_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_segments(read_table(spark, data_dir, "station_hours"), SPLITS.test)


def _predict_with_serving_models(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_model = read_serving_model(spark, data_dir)
    station_models_df = read_table(spark, data_dir, "station_models")
    segments_df = with_serving_model(
        _read_test_segments(spark, data_dir), station_models_df, shared_model
    )
    return predict(segments_df, shared_model, keep=[*STATION_KEYS, "model_id"])
