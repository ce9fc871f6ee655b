"""Queries that replay full tables through the streaming jobs and return their sink tables.

Data is replayed in several batches; the stream stops and restarts from its checkpoint between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast.jobs.incremental import feed_store, file_store
from stationcast.jobs.preprocessing import preprocess_feed
from stationcast.jobs.training import train_fleet
from stationcast.learning.models import read_serving_model
from stationcast.operators.partitioning import repartition_small_scan
from stationcast.settings import (
    CHANNELS,
    STATION_KEYS,
    TOLERANCE,
    TrainingConfig,
    Series,
)
from stationcast.sources.folders import join_path, new_scratch_path
from stationcast.sources.logger_folders import write_logger_files
from stationcast.sources.tables import read_table
from stationcast.streaming import (
    forecasts,
    ingest,
    live_scores,
    live_service,
    online_learning,
)
from stationcast.streaming.replay import split_by_arrival, run_available_now, replay


def stream_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all logger files from the watched station directories and return the hourly table."""
    scratch_dir = new_scratch_path(spark, "logger-stream")
    source_dir = join_path(scratch_dir, "stations")
    for files_df in split_by_arrival(
        read_table(spark, data_dir, "logger_files"), "delivered_at"
    ):
        write_logger_files(repartition_small_scan(files_df), source_dir)
        ingest.publish_new_file_manifest(spark, source_dir, scratch_dir)
        run_available_now(ingest.ingest_logger_folders(spark, source_dir, scratch_dir))
    return (
        file_store(spark, scratch_dir)
        .hours.read()
        .select(*STATION_KEYS, "ts", *CHANNELS)
    )


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and deduplicate the feed, keeping the first message per station and timestamp."""
    scratch_dir = new_scratch_path(spark, "dedupe-stream")
    job = partial(ingest.ingest_feed, output_dir=scratch_dir, hourly=False)
    replay(spark, data_dir, ["readings"], join_path(scratch_dir, "inbox"), job)
    return feed_store(spark, scratch_dir).firsts.read()


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the cleaned hourly means with their sample counts."""
    scratch_dir = new_scratch_path(spark, "hourly-stream")
    job = partial(ingest.ingest_feed, output_dir=scratch_dir)
    replay(spark, data_dir, ["readings"], join_path(scratch_dir, "inbox"), job)
    return feed_store(spark, scratch_dir).hours.read()


def stream_hours_with_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return means and sample counts for the hours that also have humidity."""
    scratch_dir = new_scratch_path(spark, "humid-stream")
    series = Series(channels=(*CHANNELS, "humidity"))
    job = partial(ingest.ingest_feed, output_dir=scratch_dir, series=series)
    replay(
        spark,
        data_dir,
        ["readings"],
        join_path(scratch_dir, "inbox"),
        job,
        series=series,
    )
    return feed_store(spark, scratch_dir, channels=series.channels).hours.read()


def stream_scaler_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the hourly data and return each station's channel bounds, row count and time range."""
    scratch_dir = new_scratch_path(spark, "scaler-stream")
    job = partial(ingest.track_scalers, output_dir=scratch_dir)
    replay(spark, data_dir, ["station_hours"], join_path(scratch_dir, "inbox"), job)
    return ingest.scaler_table(spark, scratch_dir).read()


def stream_next_hour_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the hourly data and return every next-hour forecast from the shared serving model."""
    scratch_dir = new_scratch_path(spark, "forecast-stream")
    model = read_serving_model(spark, data_dir)
    job = partial(forecasts.issue_forecasts, model=model, output_dir=scratch_dir)
    replay(spark, data_dir, ["station_hours"], join_path(scratch_dir, "inbox"), job)
    return forecasts.forecast_table(spark, scratch_dir).read_all_versions()


def stream_feed_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw feed and return the next-hour forecasts after late-data updates."""
    scratch_dir = new_scratch_path(spark, "live-service")
    model = read_serving_model(spark, data_dir)
    job = partial(live_service.serve_feed, model=model, output_dir=scratch_dir)
    replay(spark, data_dir, ["readings"], join_path(scratch_dir, "inbox"), job)
    return live_service.live_forecast_table(spark, scratch_dir).read()


def stream_live_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live daily scorecards after late data has updated forecasts and hourly means."""
    scratch_dir = new_scratch_path(spark, "live-scores")
    model = read_serving_model(spark, data_dir)
    job = partial(
        live_service.serve_feed,
        model=model,
        output_dir=scratch_dir,
        threshold=TOLERANCE,
    )
    replay(spark, data_dir, ["readings"], join_path(scratch_dir, "inbox"), job)
    return live_scores.live_scorecard_table(spark, scratch_dir).read()


def stream_own_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on each station's feed history and return live forecasts from the raw feed.

    Stations with too little history fall back to the shared model; their `model_id` is null.
    The whole feed is replayed, so only the test-year forecasts are out-of-sample.
    """
    scratch_dir = new_scratch_path(spark, "fleet-service")
    config = TrainingConfig(fit_on="train")
    hourly_df = preprocess_feed(
        read_table(spark, data_dir, "readings"), join_path(scratch_dir, "past")
    )
    models_df = train_fleet(hourly_df, join_path(scratch_dir, "own"), recipe=config)
    live_dir = join_path(scratch_dir, "live")
    shared_model = read_serving_model(spark, data_dir)
    job = partial(
        live_service.serve_fleet,
        own_models=models_df,
        shared=shared_model,
        output_dir=live_dir,
        recipe=config,
    )
    replay(spark, data_dir, ["readings"], join_path(scratch_dir, "inbox"), job)
    return live_service.fleet_forecast_table(spark, live_dir).read()


def stream_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the forecast and measurement streams and return the daily scorecards."""
    scratch_dir = new_scratch_path(spark, "scorecard-stream")
    job = partial(forecasts.monitor_forecasts, output_dir=scratch_dir)
    replay(
        spark,
        data_dir,
        ["forecasts", "station_hours"],
        join_path(scratch_dir, "inbox"),
        job,
    )
    return forecasts.scorecard_table(spark, scratch_dir).read()


def stream_online_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hour with a model updated online using only the station's earlier hours."""
    scratch_dir = new_scratch_path(spark, "learning-stream")
    model = read_serving_model(spark, data_dir)
    job = partial(online_learning.learn_online, shared=model, output_dir=scratch_dir)
    replay(
        spark,
        data_dir,
        ["station_hours"],
        join_path(scratch_dir, "inbox"),
        job,
        online_learning.MAX_BATCH_SPAN,
    )
    return online_learning.read_online_forecasts(spark, scratch_dir)
