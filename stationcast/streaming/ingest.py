"""Streaming jobs that incrementally ingest raw data into cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stationcast.functions.values import explode_records
from stationcast.jobs.incremental import (
    select_feed_columns,
    feed_store,
    loaded_files_table,
    merge_files,
    filter_new_files,
)
from stationcast.jobs.restarts import pin_settings
from stationcast.settings import (
    LOGGER_FORMAT,
    SERIES,
    STATION_KEYS,
    STATION_SCHEMA,
    LoggerFormat,
    Series,
)
from stationcast.sources.folders import cached, join_path, make_folder
from stationcast.sources.keyed_table import KeyedTable
from stationcast.sources.logger_folders import (
    MANIFEST,
    list_logger_files,
    parse_listed_files,
)
from stationcast.sources.tables import get_schema_ddl
from stationcast.streaming.replay import foreach_batch_writer

# Maximum manifest bytes per micro-batch, enough to list a few hundred thousand files.
_MANIFEST_BATCH_BYTES = 8 << 20


def publish_new_file_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    logger: LoggerFormat = LOGGER_FORMAT,
) -> None:
    """List the station directories in parallel and publish a manifest of files not yet loaded."""
    manifest_df = list_logger_files(spark, input_dir, logger)
    with cached(
        filter_new_files(loaded_files_table(spark, output_dir), manifest_df)
    ) as new_files_df:
        if new_files_df.count():
            new_files_df.hint("rebalance").write.mode("append").parquet(
                join_path(output_dir, "announced")
            )


def ingest_logger_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    logger: LoggerFormat = LOGGER_FORMAT,
) -> DataStreamWriter:
    """Load files from published manifests, updating the `file_store` and the quarantine.

    The stream never lists the station directories. It reads the manifests written to `announced` by
    `publish_new_file_manifest` or directly by an uploader. Each file is loaded once, however many
    manifests list it. Rejects an output directory initialized with different channels.
    """
    pin_settings(spark, output_dir, channels=logger.channels)
    loaded_files = loaded_files_table(spark, output_dir)
    manifest_dir = join_path(output_dir, "announced")

    def process_batch(manifest_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = manifest_df.groupBy(*STATION_KEYS, "path", "location").agg(
            F.max("size").alias("size")
        )
        with cached(
            filter_new_files(loaded_files, deduplicated_df, before=batch_id)
        ) as new_files_df:
            parsed_df = parse_listed_files(new_files_df, input_dir, logger)
            timestamped_df = parsed_df.withColumn("delivered_at", F.localtimestamp())
            merge_files(timestamped_df, output_dir, batch_id, logger.channels)
            loaded_files.upsert(new_files_df, batch_id)

    make_folder(spark, manifest_dir)
    reader = spark.readStream.schema(MANIFEST).option(
        "maxBytesPerTrigger", _MANIFEST_BATCH_BYTES
    )
    return foreach_batch_writer(reader.parquet(manifest_dir), output_dir, process_batch)


def ingest_feed(
    feed: DataFrame, output_dir: str, hourly: bool = True, series: Series = SERIES
) -> DataStreamWriter:
    """Update the `feed_store` with deduplicated messages (keeping the first) and optional hourly means.

    Rejects an output directory initialized with different settings, since its existing data would
    be incompatible.
    """
    spark = feed.sparkSession
    key_schema = get_schema_ddl(feed, series.keys)
    pin_settings(
        spark, output_dir, keys=series.keys, channels=series.channels, hourly=hourly
    )
    store = feed_store(spark, output_dir, hourly, key_schema, series.channels)
    return foreach_batch_writer(
        select_feed_columns(feed, series), output_dir, store.merge
    )


def scaler_table(
    spark: SparkSession, output_dir: str, key_schema: str = STATION_SCHEMA
) -> KeyedTable:
    """Return the table that `track_scalers` maintains, for the given series key schema."""
    keys = [*StructType.fromDDL(key_schema).names, "channel"]
    schema = f"""{key_schema}, channel string, hours bigint, lo double, hi double,
        first_ts timestamp_ntz, last_ts timestamp_ntz"""
    return KeyedTable(spark, join_path(output_dir, "scalers"), schema, keys)


def track_scalers(
    hours: DataFrame, output_dir: str, series: Series = SERIES
) -> DataStreamWriter:
    """Track each series' per-channel min/max and time range. State is one small row per series."""
    channel_stats = explode_records(
        {
            "channel": channel,
            "hours": F.count("*"),
            "lo": F.min(channel),
            "hi": F.max(channel),
            "first_ts": F.min("ts"),
            "last_ts": F.max("ts"),
        }
        for channel in series.channels
    )
    table = scaler_table(
        hours.sparkSession, output_dir, get_schema_ddl(hours, series.keys)
    )
    stats_df = hours.groupBy(*series.keys).agg(channel_stats)
    return foreach_batch_writer(stats_df, output_dir, table.upsert).outputMode("update")
