"""Segments: bounded chunks of a series, stored in time order in the array column `steps`.

Overlapping windows repeat every value 24 times. Segments store each value once, so they are what
gets shuffled, joined with models, cached and sent to Python; windows are extracted last.

Segment size is independent of the number of stations. A station has at most 8,784 hourly rows a
year (about 300 KB), so a split fits in one segment. Unbounded series are chunked by row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.clock import in_periods
from stationcast.operators.ordering import with_position
from stationcast.settings import CHANNELS, SERIES, STATION_KEYS, WINDOW, Periods, Series

# Windows per short segment: overlap adds about 10% more rows, and segments are small enough to mix well.
SHORT_SEGMENT = 256


def pack(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = CHANNELS,
    longer_than: int = 0,
) -> DataFrame:
    """Collect `ts` and `columns` into one segment per group with more than `longer_than` rows.

    The collected columns must not contain nulls, and the caller must bound the group size.
    """
    # One array per column is cheaper to collect and shuffle than an array of structs.
    names = ("ts", *columns)
    collected = rows.groupBy(*keys).agg(
        *[F.expr(f"collect_list({name}) AS {name}") for name in names]
    )
    steps_sql = f"sort_array(arrays_zip({', '.join(names)})) AS steps"
    return collected.filter(f"size(ts) > {longer_than}").selectExpr(*keys, steps_sql)


def split_segments(
    hourly_df: DataFrame,
    periods: Periods,
    window: int = WINDOW,
    series: Series = SERIES,
) -> DataFrame:
    """Build one segment per series from its rows in `periods`, if they yield at least one window.

    The periods limit a segment to 8,784 steps per year, regardless of the total series length.
    """
    return pack(
        hourly_df.filter(in_periods(periods)),
        series.keys,
        series.channels,
        longer_than=window,
    )


def yearly_segments(hourly_df: DataFrame, series: Series = SERIES) -> DataFrame:
    """Build one segment per series and calendar `year`."""
    return pack(
        hourly_df.withColumn("year", F.year("ts")),
        [*series.keys, "year"],
        series.channels,
    )


def with_lookback(
    yearly_df: DataFrame,
    num_steps: int,
    history: DataFrame | None = None,
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Add `lead_in` to yearly segments: up to `num_steps` steps of the series preceding that year.

    `history` may supply one extra segment per series that precedes all years. Only the trailing
    steps of each year are carried forward to later years.
    """
    tails = yearly_df.select(*keys, "year", last_steps(num_steps).alias("steps"))
    if history is not None:
        tails = history.unionByName(tails, allowMissingColumns=True)
    lookback_spec = (
        Window.partitionBy(*keys)
        .orderBy(F.asc_nulls_first("year"))
        .rowsBetween(-num_steps, -1)
    )
    prior_steps = tails.withColumn(
        "steps", F.flatten(F.collect_list("steps").over(lookback_spec))
    )
    lookbacks = prior_steps.select(
        *keys, "year", last_steps(num_steps).alias("lead_in")
    )
    return lookbacks.join(yearly_df, [*keys, "year"])


def segment_series(
    rows: DataFrame,
    keys: Sequence[str],
    period: Column,
    window: int = WINDOW,
    length: int = SHORT_SEGMENT,
) -> DataFrame:
    """Split series of any length into segments of at most `length` windows, numbered by `piece`.

    Adjacent segments overlap by `window` rows, so every window is in exactly one segment. Overlap
    is measured in rows rather than time because windows can span gaps. `period` must increase
    with `ts`; it is only used to parallelize row numbering.
    """
    index = F.col("position") - 1
    segment_ids = F.sequence(
        F.floor(F.greatest(index - window, F.lit(0)) / length), F.floor(index / length)
    )
    exploded = with_position(rows, keys, period, "ts").withColumn(
        "piece", F.explode(segment_ids)
    )
    return pack(exploded, [*keys, "piece"], longer_than=window)


def limit_segment_length(
    segments: DataFrame, window: int | Column = WINDOW, length: int = SHORT_SEGMENT
) -> DataFrame:
    """Split segments into overlapping chunks of at most `length` windows, without a shuffle."""
    num_windows = window_count(window)
    starts = F.when(num_windows > 0, F.sequence(F.lit(1), num_windows, F.lit(length)))
    chunks = F.transform(
        starts, lambda start: F.slice("steps", start, F.lit(length) + window)
    )
    return segments.withColumn("steps", F.explode(chunks))


def gap_indices() -> Column:
    """Return the 0-based indices of steps that are more than an hour after the previous step."""
    follows_gap = "step.ts > get(steps, place - 1).ts + INTERVAL 1 HOUR"
    return F.expr(
        f"array_compact(transform(steps, (step, place) -> IF({follows_gap}, place, NULL)))"
    )


def split_at_gaps(segments: DataFrame, condition: Column) -> DataFrame:
    """Split the segments matching `condition` into runs of consecutive hours."""
    starts = F.array_prepend(gap_indices(), 0)
    ends = F.array_append(gap_indices(), F.size("steps"))
    runs = F.zip_with(
        starts, ends, lambda start, end: F.slice("steps", start + 1, end - start)
    )
    return segments.withColumn(
        "steps", F.explode(F.when(condition, runs).otherwise(F.array("steps")))
    )


def last_steps(num_steps: int) -> Column:
    """Return the last `num_steps` steps of a segment, or all steps if it is shorter."""
    return F.expr(
        f"slice(steps, greatest(size(steps) - {num_steps}, 0) + 1, {num_steps})"
    )


def window_count(window: int | Column = WINDOW) -> Column:
    """Count a segment's windows: one for each label step preceded by a full input window."""
    return F.greatest(F.size("steps") - window, F.lit(0))


def unbroken_window_count(window: int = WINDOW) -> Column:
    """Count a segment's gap-free windows."""
    is_contiguous = (
        f"step.ts = get(steps, place - {window}).ts + INTERVAL {window} HOURS"
    )
    return F.expr(f"bigint(size(filter(steps, (step, place) -> {is_contiguous})))")


def interleave_channels(channels: Sequence[str] = CHANNELS) -> Column:
    """Flatten a segment's values into one array, ordered by step (oldest first), then by channel."""
    values = ", ".join(f"step.{channel}" for channel in channels)
    return F.expr(f"flatten(transform(steps, step -> array({values})))")
