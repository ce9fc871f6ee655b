"""Queries on the live feed, which contains duplicates, late arrivals and missing values."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import date_of, hour_start, add_hours
from stationcast.functions.values import explode_records, alias_columns
from stationcast.jobs.incremental import select_feed_columns, feed_store
from stationcast.jobs.preprocessing import preprocess_feed
from stationcast.operators.cleaning import (
    FEED_ORDER,
    dedupe_first,
    drop_incomplete,
    dedupe_feed,
    select_channels,
)
from stationcast.operators.segments import segment_series, interleave_channels
from stationcast.operators.splits import STATION_SPLIT_KEYS, calendar_split
from stationcast.operators.statistics import (
    QUARTILES,
    approx_quantiles,
    summary_measures,
)
from stationcast.operators.windows import sliding_windows
from stationcast.settings import CHANNELS, FEED_CHANNELS, STATION_KEYS
from stationcast.sources.folders import cached, new_scratch_path
from stationcast.sources.tables import read_table

# Lower bounds of the arrival delay bands: on time, one hour, one day and one week.
DELAY_MINUTES = (0, 60, 24 * 60, 7 * 24 * 60)


def preprocess_reading_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's cleaned hourly means to a table and read them back."""
    return preprocess_feed(
        read_table(spark, data_dir, "readings"), new_scratch_path(spark, "feed")
    )


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly table from on-time messages, then merge in those over an hour late.

    `action` indicates whether the late messages inserted an hour, updated it or left it unchanged.
    """
    messages_df = select_feed_columns(read_table(spark, data_dir, "readings"))
    is_late = F.col("received_at") > add_hours(F.col("ts"), 1)
    store = feed_store(spark, new_scratch_path(spark, "merged-feed"))
    store.merge(messages_df.filter(~is_late), version=0)
    store.merge(messages_df.filter(is_late), version=1)
    return store.hours.read_with_action(since=1).select(
        *STATION_KEYS, "ts", *CHANNELS, "action"
    )


def hourly_revisions_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes to the hourly means by message arrival delay.

    Messages are merged in bands of increasing delay; `minutes_late` is each band's lower bound.
    Per station and band, the result counts the hours `inserted`, `revised` and `removed`.
    """
    messages_df = select_feed_columns(read_table(spark, data_dir, "readings"))
    delay_minutes = (F.col("received_at") - F.col("ts")).cast("long") / 60
    delay_band = F.greatest(
        F.lit(0), *[F.when(delay_minutes >= start, start) for start in DELAY_MINUTES]
    )
    store = feed_store(spark, new_scratch_path(spark, "settling-feed"))
    revision_dfs = []
    # Cache the late messages so the feed is scanned once for them and once for on-time messages.
    is_late = F.zeroifnull(delay_minutes) >= DELAY_MINUTES[1]
    with cached(messages_df.filter(is_late)) as late_df:
        for version, start in enumerate(DELAY_MINUTES):
            store.merge(
                (
                    late_df.filter(delay_band == start)
                    if version
                    else messages_df.filter(~is_late)
                ),
                version,
            )
            revision_dfs.append(
                store.revisions(version).withColumn("minutes_late", F.lit(start))
            )
    has_old = F.col("old").isNotNull()
    has_new = F.col("new").isNotNull()
    change_types = {
        "inserted": has_new & ~has_old,
        "revised": has_new & has_old,
        "removed": has_old & ~has_new,
    }
    revisions = (
        reduce(DataFrame.union, revision_dfs)
        .filter(has_old | has_new)
        .groupBy(*STATION_KEYS, "minutes_late")
    )
    return revisions.agg(
        *[F.count_if(condition).alias(name) for name, condition in change_types.items()]
    )


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first message per station and timestamp, with a copy count and a conflict flag."""

    def has_conflict(channel: str) -> Column:
        partly_missing = F.count(channel).between(1, F.count("*") - 1)
        return partly_missing | ~F.min(channel).eqNullSafe(F.max(channel))

    measures = {
        "copies": F.count("*"),
        "conflict": has_conflict("air_temp") | has_conflict("radiation"),
    }
    messages_df = select_channels(
        read_table(spark, data_dir, "readings"), also=FEED_ORDER
    )
    return dedupe_first(messages_df, FEED_ORDER, alias_columns(measures)).select(
        *messages_df.columns, *measures
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates, missing values and incomplete hours dropped for each station."""
    messages_df = select_channels(
        read_table(spark, data_dir, "readings"), also=FEED_ORDER
    )
    is_complete = (F.col("temperatures") > 0) & (F.col("radiations") > 0)
    return (
        dedupe_first(messages_df, FEED_ORDER, [F.count("*").alias("copies")])
        .withColumn("ts", hour_start())
        .groupBy(*STATION_KEYS, "ts")
        .agg(
            F.sum("copies").alias("raw"),
            F.count("*").alias("kept"),
            F.count("air_temp").alias("temperatures"),
            F.count("radiation").alias("radiations"),
            F.count_if(F.col("radiation") < 0).alias("negative"),
        )
        .groupBy(*STATION_KEYS)
        .agg(
            F.sum("raw").alias("raw_rows"),
            (F.sum("raw") - F.sum("kept")).alias("duplicate_rows"),
            (F.sum("kept") - F.sum("temperatures")).alias("missing_temp"),
            (F.sum("kept") - F.sum("radiations")).alias("missing_radiation"),
            F.sum("negative").alias("negative_radiation"),
            F.count_if(is_complete).alias("hours_kept"),
            F.count_if(~is_complete).alias("hours_dropped"),
        )
    )


def daily_channel_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, min and max of the deduplicated feed per station, day and channel."""
    channel_stats = explode_records(
        {
            "channel": channel,
            "n": F.count(channel),
            "mean": F.avg(channel),
            "min_value": F.min(channel),
            "max_value": F.max(channel),
        }
        for channel in FEED_CHANNELS
    )
    deduped_df = dedupe_feed(read_table(spark, data_dir, "readings"), FEED_CHANNELS)
    return (
        deduped_df.groupBy(*STATION_KEYS, date_of().alias("date"))
        .agg(channel_stats)
        .filter(F.col("n") > 0)
    )


def approx_channel_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each channel of the raw feed, duplicates included, with approximate quartiles."""

    def profile_channel(channel: str) -> dict:
        quartiles = approx_quantiles(channel, QUARTILES)
        return {"channel": channel} | summary_measures(channel) | quartiles

    feed_df = read_table(spark, data_dir, "readings")
    by_station = select_channels(feed_df, FEED_CHANNELS).groupBy(*STATION_KEYS)
    profiles_df = by_station.agg(
        explode_records(map(profile_channel, FEED_CHANNELS))
    ).filter(F.col("n") > 0)
    return profiles_df.select(
        *STATION_KEYS,
        "channel",
        "n",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def native_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled supervised windows at each station's native sampling rate, however high."""
    readings_df = calendar_split(
        drop_incomplete(dedupe_feed(read_table(spark, data_dir, "readings")))
    )
    segments_df = segment_series(readings_df, STATION_SPLIT_KEYS, hour_start())
    windows_df = sliding_windows(
        segments_df, STATION_SPLIT_KEYS, {"features": interleave_channels()}
    )
    return windows_df.select(*STATION_KEYS, "ts", "split", "first_ts", "features", "y")
