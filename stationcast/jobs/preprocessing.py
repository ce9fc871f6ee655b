"""Preprocess raw logger folders and the live feed into clean tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.jobs.restarts import run_stage
from stationcast.operators.cleaning import (
    FILE_ORDER,
    dedupe_first,
    drop_incomplete,
    dedupe_feed,
    fixed_point_mean,
    hourly_means,
    repeatable_mean,
    union_sources,
)
from stationcast.operators.logger_parsing import (
    STATUS_OK,
    NoDataFilesError,
    select_invalid_files,
    explode_valid_lines,
)
from stationcast.operators.statistics import fingerprint, measure_extent
from stationcast.settings import LOGGER_FORMAT, SERIES, LoggerFormat, Series
from stationcast.sources.folders import (
    join_path,
    run_concurrently,
    qualify_path,
    store,
    store_all,
    store_by_month,
)
from stationcast.sources.hourly_csv import (
    read_series_csv,
    write_fleet_csv,
    write_series_csv,
)
from stationcast.sources.logger_folders import list_logger_files, parse_listed_files
from stationcast.sources.tables import REQUIRED_COLUMNS, require_columns

log = logging.getLogger(__name__)

PREPROCESSING_STAGE = "preprocessing"


def preprocess_logger_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    logger: LoggerFormat = LOGGER_FORMAT,
    per_station: bool = True,
    series: Series = SERIES,
) -> DataFrame:
    """Build clean hourly series from the station folders, and return them as read from storage.

    Writes `manifest`, `parsed_files`, `quarantine` (invalid files), `extent` and `hourly` (one CSV
    per station if `per_station` is set, otherwise fleet-wide CSV). If file names, sizes and
    modification times match the last completed run, only the manifest is rewritten.
    """
    hourly_csv = join_path(output_dir, "hourly")
    manifest = store(
        list_logger_files(spark, input_dir, logger), join_path(output_dir, "manifest")
    )
    file_count, files_fingerprint = manifest.agg(
        F.count("*"), fingerprint("location", "size", "modified")
    ).first()
    if not file_count:
        raise NoDataFilesError(input_dir, logger)
    log.info("found %d data files in %s", file_count, input_dir)

    def build_hourly_series() -> None:
        parsed = _store_parsed(manifest, input_dir, output_dir, logger)
        deduped = dedupe_first(explode_valid_lines(parsed, series.channels), FILE_ORDER)
        means = hourly_means(deduped, mean=repeatable_mean, series=series)
        write_csv = write_series_csv if per_station else write_fleet_csv
        run_concurrently(
            spark,
            partial(
                write_csv, drop_incomplete(means, series.channels), hourly_csv, series
            ),
            partial(
                store, select_invalid_files(parsed), join_path(output_dir, "quarantine")
            ),
        )
        extent = measure_extent(read_series_csv(spark, hourly_csv, series), series)
        store(extent, join_path(output_dir, "extent"))

    input_signature = repr(
        (
            qualify_path(spark, input_dir),
            files_fingerprint,
            logger,
            per_station,
            series.columns,
        )
    )
    run_stage(
        spark, output_dir, PREPROCESSING_STAGE, input_signature, build_hourly_series
    )
    return read_series_csv(spark, hourly_csv, series)


def land_logger_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    logger: LoggerFormat = LOGGER_FORMAT,
) -> DataFrame:
    """Parse the station folders once into typed Parquet, so downstream jobs can prune and filter.

    Writes `manifest`, `parsed_files`, `quarantine` and `readings` (partitioned by year and month),
    and returns `readings`.
    """
    manifest = store(
        list_logger_files(spark, input_dir, logger), join_path(output_dir, "manifest")
    )
    parsed = _store_parsed(manifest, input_dir, output_dir, logger)
    lines = explode_valid_lines(parsed, logger.channels)
    readings, _ = run_concurrently(
        spark,
        partial(store_by_month, lines, join_path(output_dir, "readings")),
        partial(
            store, select_invalid_files(parsed), join_path(output_dir, "quarantine")
        ),
    )
    return readings


def check_logger_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    logger: LoggerFormat = LOGGER_FORMAT,
) -> DataFrame:
    """Validate every data file in place, and report the actual time range of each valid file.

    Writes `manifest` and `verdicts` (the validation results), and returns the latter.
    """
    manifest = store(
        list_logger_files(spark, input_dir, logger), join_path(output_dir, "manifest")
    )
    valid_lines = F.when(F.col("status") == STATUS_OK, F.col("lines"))
    validation_results = (
        parse_listed_files(manifest, input_dir, logger)
        .groupBy("station_id", "path", "status", "first_bad_line")
        .agg(
            F.sum("data_lines").alias("data_lines"),
            F.max(F.array_max(valid_lines["line_no"])).alias("last_line"),
            F.min(F.array_min(valid_lines["ts"])).alias("first_ts"),
            F.max(F.array_max(valid_lines["ts"])).alias("last_ts"),
        )
    )
    return store(validation_results, join_path(output_dir, "verdicts"))


def preprocess_feed(
    feed: DataFrame, output_dir: str, series: Series = SERIES
) -> DataFrame:
    """Write and return the feed's clean hourly means as `hourly`, partitioned by year and month."""
    require_columns(feed, REQUIRED_COLUMNS["readings"], "readings")
    means = hourly_means(dedupe_feed(feed, series.channels, series.keys), series=series)
    return store_by_month(
        drop_incomplete(means, series.channels), join_path(output_dir, "hourly")
    )


def preprocess_sources(
    input_dir: str,
    feed: DataFrame,
    output_dir: str,
    logger: LoggerFormat,
    series: Series,
) -> DataFrame:
    """Write and return a clean `hours` table built from the station folders and the live feed.

    Each source is deduplicated separately by station and timestamp. The series keys may include
    `source` ('file' or 'feed') and the station; readings are averaged across whichever is omitted.
    Also writes `manifest`, `parsed_files` and `quarantine`.
    """
    files = list_logger_files(feed.sparkSession, input_dir, logger)
    manifest = store(files, join_path(output_dir, "manifest"))
    parsed = _store_parsed(manifest, input_dir, output_dir, logger)
    readings = union_sources(
        Series(channels=series.channels),
        file=dedupe_first(explode_valid_lines(parsed, series.channels), FILE_ORDER),
        feed=dedupe_feed(feed, series.channels),
    )
    means = hourly_means(readings, mean=fixed_point_mean, series=series)
    tables = {
        "hours": drop_incomplete(means, series.channels),
        "quarantine": select_invalid_files(parsed),
    }
    return store_all(tables, output_dir)["hours"]


def _store_parsed(
    manifest: DataFrame, input_dir: str, output_dir: str, logger: LoggerFormat
) -> DataFrame:
    parsed = parse_listed_files(manifest, input_dir, logger)
    return store(parsed.drop("names"), join_path(output_dir, "parsed_files"))
