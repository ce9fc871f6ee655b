"""Min-max scaling.

A scaler is a row with a lower and an upper bound per channel. Column names match stored models:
`temp_lo`, `temp_hi`, `rad_lo` and `rad_hi`, or `<channel>_lo` and `<channel>_hi` for other channels.
The range of a constant channel is treated as 1, so it scales to 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.settings import CHANNELS, STATION_KEYS

_SHORT_NAMES = {"air_temp": "temp", "radiation": "rad"}


def bound_names(channel: str) -> tuple[str, str]:
    """Return the names of a channel's lower and upper bound columns."""
    prefix = _SHORT_NAMES.get(channel, channel)
    return f"{prefix}_lo", f"{prefix}_hi"


def scaler_columns(channels: Sequence[str]) -> tuple[str, ...]:
    """Return the bound column names for all given channels."""
    return tuple(name for channel in channels for name in bound_names(channel))


BOUNDS = scaler_columns(CHANNELS)


def range_sql(channel: str) -> str:
    """Build SQL for the difference between a channel's bounds, or 1 if they are equal."""
    lo, hi = bound_names(channel)
    return f"IF({hi} = {lo}, 1D, {hi} - {lo})"


def scale_sql(value: str, channel: str) -> str:
    """Build SQL that scales a value using the channel's bounds in the same row, without clipping."""
    lo, _ = bound_names(channel)
    return f"(({value}) - {lo}) / {range_sql(channel)}"


def scale(column: str, channel: str) -> Column:
    """Scale a column using the channel's bounds in the same row."""
    return F.expr(scale_sql(column, channel))


def unscale(value: Column, channel: str) -> Column:
    """Convert a scaled value back to the channel's unit, using the bounds in the same row."""
    lo, _ = bound_names(channel)
    return unscale_distance(value, channel) + F.col(lo)


def unscale_distance(distance: Column, channel: str) -> Column:
    """Convert a difference of scaled values, such as an error, back to the channel's unit."""
    return distance * F.expr(range_sql(channel))


def minmax_fit(
    df: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    channels: Sequence[str] = CHANNELS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Fit one scaler per group (a global one if `keys` is empty) and compute any `extra_aggs`."""
    bound_aggs = []
    for channel in channels:
        lo, hi = bound_names(channel)
        bound_aggs += [F.min(channel).alias(lo), F.max(channel).alias(hi)]
    return df.groupBy(*keys).agg(*bound_aggs, *extra_aggs)


def merge_bounds(channels: Sequence[str] = CHANNELS) -> dict[str, Column]:
    """Return aggregate expressions that merge scalers into one covering all their data."""
    names = scaler_columns(channels)
    return {
        name: F.min(name) if name.endswith("_lo") else F.max(name) for name in names
    }


def minmax_transform(
    df: DataFrame,
    scalers: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Replace the channels with their scaled values. Rows without a scaler are dropped."""
    scaled_cols = {channel: scale(channel, channel) for channel in channels}
    return df.join(scalers, list(keys)).withColumns(scaled_cols).select(*df.columns)


def minmax_inverse(
    df: DataFrame,
    scalers: DataFrame,
    columns: Sequence[str],
    channel: str = "air_temp",
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Convert scaled columns back to the channel's original unit."""
    unscaled_cols = {name: unscale(F.col(name), channel) for name in columns}
    return df.join(scalers, list(keys)).withColumns(unscaled_cols).select(*df.columns)
