"""Queries on the archive of raw logger files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import hour_start
from stationcast.functions.logger_text import clean_column_names, is_blank
from stationcast.jobs.evaluation import evaluate_fleet
from stationcast.jobs.incremental import load_new_files
from stationcast.jobs.preprocessing import (
    check_logger_folders,
    land_logger_folders,
    preprocess_logger_folders,
)
from stationcast.jobs.publishing import publish_forecasts
from stationcast.jobs.study import (
    forecast_from_logger_folders,
    study_logger_folders,
    study_sources,
)
from stationcast.jobs.training import load_fleet_models, train_fleet
from stationcast.learning.models import flatten_weights
from stationcast.operators.cleaning import FILE_ORDER, dedupe_first, union_sources
from stationcast.operators.logger_parsing import (
    NoDataFilesError,
    unpivot_measurements,
    select_invalid_files,
    data_files,
    header_line,
    parse_files,
    explode_valid_lines,
)
from stationcast.operators.ordering import with_position
from stationcast.operators.partitioning import repartition_small_scan
from stationcast.operators.scaling import BOUNDS
from stationcast.settings import (
    LOGGER_FORMAT,
    STATION_KEYS,
    LoggerFormat,
    TrainingConfig,
    ReportingConfig,
    Splits,
    TimeRange,
)
from stationcast.sources.folders import join_path, new_scratch_path, store
from stationcast.sources.hourly_csv import read_series_csv
from stationcast.sources.logger_folders import write_logger_files
from stationcast.sources.tables import read_table
from stationcast.streaming.replay import arrival_cutoff_conditions


def preprocess_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned hourly means from the station folders to CSV and read them back."""
    stations_dir = _restore_folders(spark, data_dir)
    return preprocess_logger_folders(
        spark, stations_dir, new_scratch_path(spark, "preprocessed")
    )


def land_logger_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each data line of the valid files as a typed reading with its path and line number."""
    stations_dir = _restore_folders(spark, data_dir)
    return land_logger_folders(spark, stations_dir, new_scratch_path(spark, "landed"))


def logger_files_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network per station on its raw files alone and return the test-year forecasts."""
    stations_dir = _restore_folders(spark, data_dir)
    return forecast_from_logger_folders(
        spark, stations_dir, new_scratch_path(spark, "end-to-end")
    )


def train_evaluate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's newly trained model with its test error and published forecast.

    The preprocessing, training, evaluation and publishing jobs share only their persisted
    outputs: the hourly CSV and the models.
    """
    output_dir = new_scratch_path(spark, "release")
    stations_dir = _restore_folders(spark, data_dir)
    clean_dir = join_path(output_dir, "clean")
    models_dir = join_path(output_dir, "trained")
    preprocess_logger_folders(spark, stations_dir, clean_dir, per_station=False)
    hourly_df = read_series_csv(spark, join_path(clean_dir, "hourly"))
    train_fleet(hourly_df, models_dir)
    models_df = load_fleet_models(spark, models_dir)
    baseline_df = evaluate_fleet(
        hourly_df, models_df, join_path(output_dir, "reports")
    )["baseline"]
    published_df = publish_forecasts(
        hourly_df, models_df, None, join_path(output_dir, "published")
    )

    mae_df = baseline_df.filter("metric = 'mae'")
    summary_df = models_df.join(mae_df, "station_id", "left").join(
        published_df, [*STATION_KEYS, "model_id"]
    )
    return summary_df.withColumn("weights", flatten_weights(layers=3)).selectExpr(
        *STATION_KEYS,
        "train_windows",
        "coalesce(pairs, 0) AS test_windows",
        *BOUNDS,
        "weights",
        "model AS mae",
        "persistence AS persistence_mae",
        "ts",
        "prediction",
    )


def run_study_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study with custom site settings and return the evaluated test forecasts."""
    test_start = datetime(2025, 5, 1)
    return study_logger_folders(
        spark,
        _restore_folders(spark, data_dir),
        new_scratch_path(spark, "site-study"),
        LoggerFormat(
            pattern="**.dat", temperature_names=("AirTC_1_Avg", "AirTC_2_Avg")
        ),
        Splits(train=(TimeRange(end=test_start),), test=(TimeRange(start=test_start),)),
        TrainingConfig(
            window=12,
            hidden=(32, 16),
            learning_rate=0.003,
            batch_size=16,
            fit_on="train",
            contiguous=True,
        ),
        ReportingConfig(
            threshold=1.0, day_hours=(6, 17), preview_rows=48, ranked_days=5
        ),
    )


def study_with_extra_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a network per source and station, with humidity as a third input."""
    logger_format = LoggerFormat(further_channels=(("humidity", "RH_Avg"),))
    return study_sources(
        _restore_folders(spark, data_dir),
        read_table(spark, data_dir, "readings"),
        new_scratch_path(spark, "humidity-study"),
        logger_format,
        recipe=TrainingConfig(
            keys=("source", *STATION_KEYS), channels=logger_format.channels
        ),
    )


def upsert_hourly_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hourly table incrementally, loading the files delivered by each cutoff."""
    archive_df = read_table(spark, data_dir, "logger_files")
    output_dir = new_scratch_path(spark, "loaded")
    for is_delivered in arrival_cutoff_conditions(archive_df, "delivered_at"):
        load_new_files(archive_df.filter(is_delivered), output_dir)
    return load_new_files(archive_df, output_dir)


def logger_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's data files with their size and read position (byte order of the path)."""
    files_df = data_files(read_table(spark, data_dir, "logger_files"))
    if files_df.isEmpty():
        raise NoDataFilesError(data_dir)
    sizes_df = files_df.select(
        *STATION_KEYS,
        "path",
        F.octet_length("content").cast("long").alias("size_bytes"),
    )
    day_folder = F.concat(F.substring_index("path", "/", 3), F.lit("/"))
    return with_position(sizes_df, STATION_KEYS, day_folder, "path").select(
        *STATION_KEYS,
        "path",
        "position",
        "size_bytes",
        F.col("group_size").alias("station_files"),
    )


def validate_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data file's validation status and quarantine the invalid files."""
    output_dir = new_scratch_path(spark, "validated")
    validation_df = store(
        parse_files(_read_data_files(spark, data_dir)).drop("names", "lines"),
        join_path(output_dir, "verdicts"),
    )
    store(select_invalid_files(validation_df), join_path(output_dir, "quarantine"))
    return validation_df.select(
        *STATION_KEYS, "path", "data_lines", "status", "first_bad_line"
    )


def logger_folder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and actual time range of each file in the station folders.

    Files larger than a typical daily file, such as multi-day dumps, are read in byte ranges.
    """
    stations_dir = _restore_folders(spark, data_dir)
    logger_format = LoggerFormat(split_bytes=32 << 10)
    return check_logger_folders(
        spark, stations_dir, new_scratch_path(spark, "checked"), logger_format
    )


def logger_file_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each valid file that deduplication keeps and drops.

    The first line in path order is kept, so every line of a corrected copy can be silently
    dropped as a duplicate (`displaced`).
    """
    file_keys = [*STATION_KEYS, "path"]
    lines_df = explode_valid_lines(
        parse_files(_read_data_files(spark, data_dir)), values=()
    )
    lines_df = store(lines_df, new_scratch_path(spark, "line-origins"))
    deduped_counts_df = (
        dedupe_first(lines_df, FILE_ORDER)
        .groupBy(*file_keys)
        .agg(F.count("*").alias("kept"))
    )
    return (
        lines_df.groupBy(*file_keys)
        .agg(F.count("*").alias("data_lines"))
        .join(deduped_counts_df, file_keys, "left")
        .fillna(0, "kept")
        .withColumn("displaced", F.col("data_lines") - F.col("kept"))
    )


def logger_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in each station's files, with their observed positions and units."""
    names_line = header_line(LOGGER_FORMAT.names_line)
    units_line = header_line(LOGGER_FORMAT.names_line + 1)
    headers_df = (
        data_files(read_table(spark, data_dir, "logger_files"))
        .select(*STATION_KEYS, names_line.alias("names"), units_line.alias("units"))
        .filter(~is_blank(F.col("names")))
        # Aggregate before parsing: a station has many files but few distinct headers.
        .groupBy(*STATION_KEYS, "names", "units")
        .count()
    )
    unit = F.nullif(F.get(clean_column_names(F.col("units")), "index"), F.lit(""))
    columns_df = (
        headers_df.select(
            "*",
            F.posexplode(clean_column_names(F.col("names"))).alias(
                "index", "column_name"
            ),
        )
        .groupBy(*STATION_KEYS, "column_name")
        .agg(
            F.sum("count").alias("files"),
            (F.min("index") + 1).alias("min_position"),
            (F.max("index") + 1).alias("max_position"),
            F.sort_array(F.collect_set(unit)).alias("units"),
        )
    )
    file_counts_df = headers_df.groupBy(*STATION_KEYS).agg(
        F.sum("count").alias("station_files")
    )
    return columns_df.join(file_counts_df, "station_id").select(
        *STATION_KEYS,
        "column_name",
        "files",
        "station_files",
        "min_position",
        "max_position",
        "units",
    )


def hourly_all_logger_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means of every logged variable, one row per station, hour and channel."""
    parsed_df = parse_files(_read_data_files(spark, data_dir), with_text=True)
    deduped_df = dedupe_first(
        explode_valid_lines(parsed_df, values=["text"], also=["names"]), FILE_ORDER
    )
    return (
        unpivot_measurements(deduped_df.withColumn("ts", hour_start()))
        .groupBy(*STATION_KEYS, "ts", "channel")
        .agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
    )


def union_reading_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings from valid files and the live feed, without deduplicating or filtering."""
    lines_df = explode_valid_lines(parse_files(_read_data_files(spark, data_dir)))
    return union_sources(file=lines_df, feed=read_table(spark, data_dir, "readings"))


def _read_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_df = read_table(spark, data_dir, "logger_files")
    return repartition_small_scan(
        data_files(archive_df).select(*STATION_KEYS, "path", "content")
    )


def _restore_folders(spark: SparkSession, data_dir: str) -> str:
    stations_dir = new_scratch_path(spark, "stations")
    write_logger_files(
        repartition_small_scan(read_table(spark, data_dir, "logger_files")),
        stations_dir,
    )
    return stations_dir
