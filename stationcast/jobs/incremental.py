"""Incrementally update hourly tables with late, duplicate or corrected readings.

A late reading can supersede an existing one, so an hour cannot be updated from its previous mean.
The first reading per timestamp is therefore stored as well, and affected hours are recomputed.

Updates are idempotent: each reads the tables as they were before its version and skips any table
already at that version. An interrupted update can be rerun without losing or duplicating data.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.functions.clock import hour_start
from stationcast.functions.values import alias_columns
from stationcast.jobs.restarts import pin_settings
from stationcast.operators.cleaning import (
    FEED_ORDER,
    FILE_ORDER,
    dedupe_first,
    hourly_means,
    is_complete,
    select_channels,
)
from stationcast.operators.logger_parsing import (
    select_invalid_files,
    data_files,
    parse_files,
    explode_valid_lines,
)
from stationcast.operators.partitioning import spread
from stationcast.settings import (
    CHANNELS,
    LOGGER_FORMAT,
    SERIES,
    STATION_KEYS,
    STATION_SCHEMA,
    LoggerFormat,
    Series,
)
from stationcast.sources.folders import cached, join_path, run_concurrently
from stationcast.sources.keyed_table import KeyedTable, touched_rows

_COUNT_COLUMN_NAMES = {"air_temp": "temp_values"}
_FILE_KEY_SCHEMA = "station_id bigint, path string"
_FILE_KEYS = [*STATION_KEYS, "path"]


@dataclass(frozen=True)
class HourlyStore:
    """Tables of the first reading per timestamp by `order` and, optionally, hourly means.

    `measures` are additional aggregations stored alongside the means.
    """

    order: Sequence[str]
    firsts: KeyedTable
    hours: KeyedTable | None = None
    measures: Sequence[Column] = ()
    series: Series = SERIES

    def merge(self, incoming: DataFrame, version: int) -> None:
        """Upsert incoming readings, writing only the timestamps and hours that change."""
        with touched_rows(
            self.firsts, incoming, hour_start(), version, self.series.keys
        ) as existing:
            deduped = self._contest(existing, incoming)
            if self.hours is None:
                self.firsts.upsert(deduped.filter("changed"), version)
                return
            with cached(deduped):
                measures = [*self.measures, F.bool_or("changed").alias("changed")]
                means = hourly_means(deduped, measures, series=self.series)
                is_incomplete = ~is_complete(self.series.channels)
                run_concurrently(
                    self.firsts.spark,
                    partial(self.firsts.upsert, deduped.filter("changed"), version),
                    partial(
                        self.hours.upsert,
                        means.filter("changed"),
                        version,
                        is_incomplete,
                    ),
                )

    def revisions(self, version: int) -> DataFrame:
        """Return the hours affected by a merge, with `old` and `new` means (null if absent)."""
        means = F.struct(*self.series.channels)
        keys = [*self.series.keys, "ts"]
        update = self.hours.read_update(version, with_deleted=True)
        affected_hours = update.select(*self.series.keys, F.col("ts").alias("period"))
        old = self.hours.read_among(affected_hours, F.col("ts"), before=version)
        new = update.select(*keys, F.when(~F.col("deleted"), means).alias("new"))
        return new.join(old.select(*keys, means.alias("old")), keys, "left")

    def _contest(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Deduplicate existing and incoming readings, keeping the first per series and timestamp.

        `changed` is true where an incoming reading is new or supersedes an existing one.
        `existing` may include previously superseded readings, which are dropped again.
        """
        existing_tagged = existing.withColumn("held", F.lit(True))
        incoming_tagged = incoming.withColumn("held", F.lit(False))
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        is_changed = ~F.min(F.when(F.col("held"), sort_key)).eqNullSafe(F.min(sort_key))
        combined = existing_tagged.unionByName(incoming_tagged)
        return dedupe_first(
            combined, self.order, [is_changed.alias("changed")], self.series.keys
        )


def series_table(
    spark: SparkSession, path: str, columns_ddl: str, key_schema: str = STATION_SCHEMA
) -> KeyedTable:
    """Return a table keyed by series and timestamp, with the value columns in `columns_ddl`."""
    keys = ("ts", *StructType.fromDDL(key_schema).names)
    return KeyedTable(
        spark, path, f"{key_schema}, ts timestamp_ntz, {columns_ddl}", keys, time="ts"
    )


def select_feed_columns(feed: DataFrame, series: Series = SERIES) -> DataFrame:
    """Select the feed columns that the feed store persists."""
    return select_channels(
        feed, series.channels, ["reading_id", "received_at"], series.keys
    )


def feed_store(
    spark: SparkSession,
    base_dir: str,
    hourly: bool = True,
    key_schema: str = STATION_SCHEMA,
    channels: Sequence[str] = CHANNELS,
) -> HourlyStore:
    """Return the `first_readings` and optional `hourly` tables for `select_feed_columns` output.

    An hourly row requires a value in every channel and includes per-channel counts, such as
    `humidity_values`.
    """
    counts = {
        _COUNT_COLUMN_NAMES.get(name, f"{name}_values"): F.count(name)
        for name in channels
    }
    readings_ddl = f"reading_id bigint, received_at timestamp_ntz, {_build_columns_ddl(channels, 'double')}"
    hourly_ddl = f"{_build_columns_ddl(channels, 'double')}, {_build_columns_ddl(counts, 'bigint')}"
    return HourlyStore(
        FEED_ORDER,
        series_table(
            spark, join_path(base_dir, "first_readings"), readings_ddl, key_schema
        ),
        (
            series_table(spark, join_path(base_dir, "hourly"), hourly_ddl, key_schema)
            if hourly
            else None
        ),
        alias_columns(counts),
        Series(tuple(StructType.fromDDL(key_schema).names), tuple(channels)),
    )


def file_store(
    spark: SparkSession, base_dir: str, channels: Sequence[str] = CHANNELS
) -> HourlyStore:
    """Return the `first_readings` and `hourly` tables for readings from logger files."""
    channels_ddl = _build_columns_ddl(channels, "double")
    readings_ddl = (
        f"path string, line_no bigint, delivered_at timestamp_ntz, {channels_ddl}"
    )
    hourly_ddl = f"{channels_ddl}, lines bigint, last_delivered_at timestamp_ntz"
    return HourlyStore(
        FILE_ORDER,
        series_table(spark, join_path(base_dir, "first_readings"), readings_ddl),
        series_table(spark, join_path(base_dir, "hourly"), hourly_ddl),
        [F.count("*").alias("lines"), F.max("delivered_at").alias("last_delivered_at")],
        Series(channels=tuple(channels)),
    )


def quarantine_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of invalid files and their rejection reasons."""
    schema = f"{_FILE_KEY_SCHEMA}, status string, first_bad_line bigint, content string"
    return KeyedTable(spark, join_path(base_dir, "quarantine"), schema, _FILE_KEYS)


def loaded_files_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table that tracks ingested files."""
    return KeyedTable(
        spark, join_path(base_dir, "loaded_files"), _FILE_KEY_SCHEMA, _FILE_KEYS
    )


def filter_new_files(
    table: KeyedTable, files: DataFrame, before: int | None = None
) -> DataFrame:
    """Return the files not in `table`, using a null-safe anti join on station and path."""
    join_key = F.struct(*_FILE_KEYS).alias("file")
    existing_keys = table.read_all_versions(before=before).select(join_key)
    return (
        files.select("*", join_key)
        .join(existing_keys, "file", "left_anti")
        .drop("file")
    )


def merge_files(
    parsed: DataFrame, base_dir: str, version: int, channels: Sequence[str]
) -> None:
    """Merge the lines of valid parsed files into the `file_store`, and quarantine invalid files."""
    spark = parsed.sparkSession
    with cached(parsed):
        lines = explode_valid_lines(parsed, channels, also=["delivered_at"])
        run_concurrently(
            spark,
            partial(
                quarantine_table(spark, base_dir).upsert,
                select_invalid_files(parsed),
                version,
            ),
            partial(file_store(spark, base_dir, channels).merge, lines, version),
        )


def load_new_files(
    archive: DataFrame, base_dir: str, logger: LoggerFormat = LOGGER_FORMAT
) -> DataFrame:
    """Incrementally load new data files from the archive, and return the hourly table.

    A run first records its batch of files in `loaded_files`. If it is interrupted after that, the
    next run completes exactly that batch before looking for new files. An hourly row requires all
    of the logger's channels. Raises ValueError if `base_dir` was initialized with other channels.
    """
    spark = archive.sparkSession
    pin_settings(spark, base_dir, channels=logger.channels)
    files = data_files(archive, logger).select(*_FILE_KEYS, "delivered_at", "content")
    loaded_files = loaded_files_table(spark, base_dir)
    store = file_store(spark, base_dir, logger.channels)
    target_tables = (store.firsts, store.hours, quarantine_table(spark, base_dir))

    def process_pending_batch() -> None:
        version = loaded_files.latest_version()
        if any(table.latest_version() < version for table in target_tables):
            batch_files = files.join(
                loaded_files.read_update(version), _FILE_KEYS, "left_semi"
            )
            merge_files(
                parse_files(spread(batch_files), logger),
                base_dir,
                version,
                logger.channels,
            )

    process_pending_batch()
    new_files = filter_new_files(loaded_files, files.select(*_FILE_KEYS))
    if not new_files.isEmpty():
        loaded_files.upsert(new_files)
        process_pending_batch()
    return store.hours.read()


def _build_columns_ddl(columns: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{column} {data_type}" for column in columns)
