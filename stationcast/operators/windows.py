"""Supervised learning windows and lagged pairs, extracted from segments.

A window consists of a label row and a fixed number of preceding rows. Windows are row-based rather
than time-based, so by default they can span gaps.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import hours_between, add_hours, year_start
from stationcast.functions.values import alias_columns
from stationcast.operators.scaling import range_sql, scale_sql
from stationcast.operators.segments import (
    SHORT_SEGMENT,
    pack,
    limit_segment_length,
    window_count,
)
from stationcast.settings import CHANNELS, STATION_KEYS, WINDOW


def scaled_inputs(channels: Sequence[str] = CHANNELS) -> Column:
    """Return a segment's interleaved values, scaled using the bounds in the same row."""
    values = ", ".join(scale_sql(f"step.{channel}", channel) for channel in channels)
    return F.expr(f"flatten(transform(steps, step -> array({values})))")


def sliding_windows(
    segments: DataFrame,
    keep_cols: Sequence[str],
    inputs: Mapping[str, Column],
    window: int = WINDOW,
    contiguous: bool = False,
    target: str = CHANNELS[0],
) -> DataFrame:
    """Return one row per window: the label's `ts` and target `y`, and the oldest input's `first_ts`.

    Each of `inputs` is an array with a fixed number of values per segment step, and produces a
    column with the window's slice of it. `contiguous` keeps only windows of consecutive hours.
    """
    num_windows = window_count(window)
    endpoints = F.arrays_zip(
        F.slice("steps", window + 1, num_windows).alias("label"),
        F.slice("steps.ts", 1, num_windows).alias("first_ts"),
    )
    exploded = (
        limit_segment_length(segments, window)
        .select(
            *keep_cols, "steps", F.size("steps").alias("length"), *alias_columns(inputs)
        )
        .select(
            *keep_cols,
            "length",
            *inputs,
            F.posexplode(endpoints).alias("start", "ends"),
        )
    )

    def slice_input(name: str) -> Column:
        values_per_step = (F.size(name) / F.col("length")).cast("int")
        return F.slice(
            name, F.col("start") * values_per_step + 1, values_per_step * window
        ).alias(name)

    windows = exploded.select(
        *keep_cols,
        "ends.label.ts",
        "ends.first_ts",
        *map(slice_input, inputs),
        F.col("ends.label")[target].alias("y"),
    )
    if contiguous:
        return windows.filter(add_hours(F.col("first_ts"), window) == F.col("ts"))
    return windows


def explode_window_values(
    segments: DataFrame,
    keep_cols: Sequence[str],
    arrays: Mapping[str, Column],
    window: int | Column = WINDOW,
    target: str = CHANNELS[0],
) -> DataFrame:
    """Return one row per window with `ts`, `actual`, `persistence` and its element of each array.

    `persistence` is the target's last input value. Each array starts at the segment's first window;
    a null array yields null for every window.
    """
    num_windows = window_count(window)
    aligned = {
        "ts": F.slice("steps.ts", F.lit(window) + 1, num_windows),
        "actual": F.slice(f"steps.{target}", F.lit(window) + 1, num_windows),
        "persistence": F.slice(f"steps.{target}", window, num_windows),
    } | {name: F.slice(F.coalesce(name, F.array()), 1, num_windows) for name in arrays}
    return segments.withColumns(dict(arrays)).select(
        *keep_cols, F.inline(F.arrays_zip(*alias_columns(aligned)))
    )


def input_moments(channel: str, window: int = WINDOW) -> Column:
    """Compute a scaled channel's `mean` and population `std` over all window inputs in a segment.

    Windows are not materialized: each step is weighted by how often it appears as an input. Values
    are shifted by the first value, so a constant channel has a standard deviation of exactly 0.
    """
    num_windows = f"(size(steps) - {window})"
    first_value = f"steps[0].{channel}"
    return F.expr(
        f"""aggregate(
        transform(steps, (step, i) -> struct(
            least(i + 1, size(steps) - i - 1, {num_windows}, {window}) / ({num_windows} * {window}) AS share,
            step.{channel} - {first_value} AS distance)),
        struct(0D AS mean, 0D AS square),
        (total, cell) -> struct(
            total.mean + cell.share * cell.distance AS mean,
            total.square + cell.share * cell.distance * cell.distance AS square),
        total -> struct(
            {scale_sql(f"{first_value} + total.mean", channel)} AS mean,
            sqrt(total.square - total.mean * total.mean) / {range_sql(channel)} AS std))"""
    )


def lagged_pairs(
    hourly_df: DataFrame, channels: Sequence[str] = CHANNELS, max_lag: int = WINDOW
) -> DataFrame:
    """Pair each hourly row (`now`) with the station's rows (`then`) up to `max_lag` hours earlier.

    Rows are grouped into fixed time blocks, and the tail of each is copied into the next. One
    shuffle of slightly more than the input replaces a self-join on `max_lag` times as many rows.
    """
    hour = F.col("hour")
    block_ids = F.sequence(
        F.floor(hour / SHORT_SEGMENT), F.floor((hour + max_lag) / SHORT_SEGMENT)
    )
    with_epoch_hour = hourly_df.withColumn(
        "hour", hours_between(year_start(1970), F.col("ts"))
    )
    exploded = with_epoch_hour.withColumn("block", F.explode(block_ids))
    lookback = F.least("index", F.lit(max_lag))
    return (
        pack(exploded, [*STATION_KEYS, "block"], ["hour", *channels])
        # Plain `posexplode` would make Spark add a non-empty filter on the steps, sorting them twice.
        .select("*", F.posexplode_outer("steps").alias("index", "now"))
        .filter(F.col("now.hour") >= F.col("block") * SHORT_SEGMENT)
        .withColumn(
            "then", F.explode(F.slice("steps", F.col("index") - lookback + 1, lookback))
        )
        .withColumn("lag", F.col("now.hour") - F.col("then.hour"))
        .filter(F.col("lag") <= max_lag)
        .select(*STATION_KEYS, F.col("lag").cast("int"), "now", "then")
    )
