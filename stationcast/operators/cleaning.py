"""From raw readings to clean hourly means."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.values import clip, nan_to_null
from stationcast.settings import CHANNELS, SERIES, STATION_KEYS, Series

# Which of several readings of one station and time comes first, in the feed and in logger files.
FEED_ORDER = ("reading_id",)
FILE_ORDER = ("path", "line_no")


def select_channels(
    readings: DataFrame,
    channels: Sequence[str] = CHANNELS,
    also: Sequence[str] = (),
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Keys, time, the `also` columns and the channels, with null for every missing value."""
    return readings.select(
        *keys, "ts", *also, *[nan_to_null(c).alias(c) for c in channels]
    )


def union_sources(series: Series = SERIES, /, **sources: DataFrame) -> DataFrame:
    """All readings, each with its `source`. Columns match by name, and repeats stay."""
    keys = ["source", *(key for key in series.keys if key != "source")]
    labelled = [
        select_channels(
            readings.withColumn("source", F.lit(name)), series.channels, keys=keys
        )
        for name, readings in sources.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def dedupe_first(
    readings: DataFrame,
    order: Sequence[str],
    measures: Sequence[Column] = (),
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Keep the first reading per series and time, whole, even if it has missing values.

    Readings that are equal in `order` must be copies. `measures` are further aggregates over all
    readings of a timestamp. This is an aggregation and not a ranking, so any number of repeats
    collapse before the shuffle.
    """
    groups = readings.groupBy("ts", *keys)
    values = [name for name in readings.columns if name not in ("ts", *keys)]
    if len(order) == 1:
        # Numeric buffers allow a hash aggregation, where a struct would force a sort.
        return groups.agg(
            *[F.min_by(name, order[0]).alias(name) for name in values], *measures
        )
    first = F.min_by(F.struct(*values), F.struct(*order)).alias("first")
    return groups.agg(first, *measures).select("*", "first.*").drop("first")


def dedupe_feed(
    feed: DataFrame,
    channels: Sequence[str] = CHANNELS,
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """The feed's first message per series and time."""
    return dedupe_first(
        select_channels(feed, channels, FEED_ORDER, keys), FEED_ORDER, keys=keys
    )


def repeatable_mean(channel: str) -> Column:
    """An average that sums in sorted order, and so gives the same bits however rows are divided.

    It holds a group's values in memory. Use it only on groups of a known bound, such as the at
    most 3,600 whole seconds of an hour.
    """
    values = F.sort_array(F.collect_list(channel))
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda a, b: a + b), F.count(channel)
    )


def fixed_point_mean(channel: str) -> Column:
    """An average that gives the same bits however rows are divided, in constant memory.

    Values are rounded to 2**-44, about 6e-14, and summed in three parts, each so short that a
    billion measurements add up without any further rounding.
    """
    rest, total = F.col(channel), F.lit(0.0)
    for scale in (1.0, 2.0**22, 2.0**44):
        part = F.rint(rest * scale) / scale
        rest, total = rest - part, total + F.avg(part)
    return total


def resample_mean(
    readings: DataFrame,
    channels: Sequence[str] = CHANNELS,
    every: str = "1 hour",
    measures: Sequence[Column] = (),
    mean: Callable[[str], Column] = F.avg,
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Average each channel on its own per series and period, labelled by the period's start."""
    periods = readings.withColumn("ts", F.window("ts", every)["start"])
    return periods.groupBy(*keys, "ts").agg(
        *[mean(c).alias(c) for c in channels], *measures
    )


def clip_channel(
    rows: DataFrame, channel: str, lower: float | None = 0, upper: float | None = None
) -> DataFrame:
    """Limit one channel to the given bounds."""
    return rows.withColumn(channel, clip(F.col(channel), lower, upper))


def is_complete(channels: Sequence[str] = CHANNELS) -> Column:
    """Whether a row has a value in every channel."""
    return reduce(and_, [F.col(channel).isNotNull() for channel in channels])


def drop_incomplete(rows: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Keep the rows that have a value in every channel."""
    return rows.filter(is_complete(channels))


def hourly_means(
    readings: DataFrame,
    measures: Sequence[Column] = (),
    mean: Callable[[str], Column] = F.avg,
    series: Series = SERIES,
) -> DataFrame:
    """Hourly means of de-duplicated readings, incomplete hours included.

    Radiation sensors read slightly negative at night. The floor at 0 comes after averaging, so
    that it does not bias the mean upwards.
    """
    means = resample_mean(
        readings, series.channels, "1 hour", measures, mean, series.keys
    )
    return clip_channel(means, "radiation") if "radiation" in series.channels else means
