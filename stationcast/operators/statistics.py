"""Summary statistics for series and their channels."""

from collections.abc import Mapping
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.values import explode_records, alias_columns, nan_to_null
from stationcast.operators.partitioning import task_count
from stationcast.settings import SERIES, Series

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000

# Target number of values per task in `describe_channels`.
_VALUES_PER_TASK = 2_000_000


def measure_extent(hourly_df: DataFrame, series: Series = SERIES) -> DataFrame:
    """Compute the row count, first and last timestamp, and each channel's min and max per series."""
    aggs = {"hours": F.count("*"), "first_ts": F.min("ts"), "last_ts": F.max("ts")}
    for channel in series.channels:
        name = "temp" if channel == "air_temp" else channel
        aggs |= {f"min_{name}": F.min(channel), f"max_{name}": F.max(channel)}
    return hourly_df.groupBy(*series.keys).agg(*alias_columns(aggs))


def fingerprint(*columns: str) -> Column:
    """Return an order-independent checksum aggregate over a group of distinct rows."""
    return F.bit_xor(F.xxhash64(*columns)).alias("fingerprint")


def unpivot_channels(df: DataFrame, series: Series = SERIES) -> DataFrame:
    """Unpivot channels into rows of series keys, `channel` and `value`, dropping missing values."""
    records = explode_records(
        {"channel": name, "value": nan_to_null(name)} for name in series.channels
    )
    return df.select(*series.keys, records).filter(F.col("value").isNotNull())


def summary_measures(value: Column | str) -> dict[str, Column]:
    """Return count, mean, sample stddev, min and max aggregates. A constant's stddev is exactly 0."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return {
        "n": F.count(value),
        "mean": F.avg(value),
        "std": F.when(is_constant, 0.0).otherwise(F.stddev_samp(value)),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def approx_quantiles(column: str, quantiles: Mapping[str, float]) -> dict[str, Column]:
    """Estimate quantiles from one mergeable sketch, whose size grows only slowly with group size."""
    sketch = F.percentile_approx(column, list(quantiles.values()), SKETCH_ACCURACY)
    return {name: sketch[index] for index, name in enumerate(quantiles)}


def describe_channels(df: DataFrame, series: Series = SERIES) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per series and channel.

    Spark's `percentile` holds a group's distinct values in one task's memory. Instead, values are
    read once and repartitioned by coarse bucket, with the partition count scaled to the row count.
    A histogram provides the moments and each bucket's starting rank, so only buckets containing
    a quartile need to be counted by value and sorted.
    """
    keys = [*series.keys, "channel"]
    value = F.col("value")
    count = F.col("count")
    # Bucket width grows with magnitude, so the value range does not need to be known up front.
    bucketed = unpivot_channels(df, series).withColumn(
        "bucket", F.floor(F.cbrt(value) * 8)
    )
    # The join would push this null filter into only one branch. Filtering both allows shuffle reuse.
    non_null = bucketed.filter(
        " AND ".join(f"{c} IS NOT NULL" for c in (*series.keys, "bucket"))
    )
    min_partitions = ceil(df.count() * len(series.channels) / _VALUES_PER_TASK)
    values = non_null.repartition(
        max(task_count(df.sparkSession), min_partitions), *keys, "bucket"
    )

    def contains_rank(rank: Column) -> Column:
        return rank.between(F.col("below"), F.col("below") + count - 1)

    def interpolate(rank: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_rank(round_fn(rank)), value))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (rank - F.floor(rank))

    ranks = {name: (F.col("n") - 1) * quantile for name, quantile in QUARTILES.items()}
    conditions = [
        contains_rank(round_fn(rank))
        for rank in ranks.values()
        for round_fn in (F.floor, F.ceil)
    ]
    quartile_buckets = (
        _histogram(values, keys).filter(reduce(or_, conditions)).drop("count")
    )
    cumulative_spec = Window.partitionBy(*keys, "bucket").orderBy("value")
    return (
        values.join(quartile_buckets.hint("shuffle_hash"), [*keys, "bucket"])
        .groupBy(*quartile_buckets.columns, "value")
        .count()
        .withColumn(
            "below", F.col("below") + F.sum(count).over(cumulative_spec) - count
        )
        .groupBy(*keys, "n", "mean", "std", "min_value", "max_value")
        .agg(*[interpolate(rank).alias(name) for name, rank in ranks.items()])
        .select(*keys, "n", "mean", "std", "min_value", *QUARTILES, "max_value")
    )


def _histogram(values: DataFrame, keys: list[str]) -> DataFrame:
    """Return each `bucket` with its `count`, the number of values `below` it and group statistics."""
    cumulative_spec = Window.partitionBy(*keys).orderBy("bucket")
    count = F.col("count")
    group_spec = cumulative_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_aggs = {
        "count": F.count("*"),
        "total": F.sum("value"),
        "variance": F.var_pop("value"),
        "lowest": F.min("value"),
        "highest": F.max("value"),
    }
    summary_cols = {
        "below": F.sum(count).over(cumulative_spec) - count,
        "n": F.sum(count).over(group_spec),
        "mean": F.sum("total").over(group_spec) / F.sum(count).over(group_spec),
        "min_value": F.min("lowest").over(group_spec),
        "max_value": F.max("highest").over(group_spec),
    }
    mean_sq_deviation = (
        F.col("variance") + (F.col("total") / count - F.col("mean")) ** 2
    )
    has_variance = F.col("min_value") < F.col("max_value")
    sum_of_squares = F.when(
        has_variance, F.sum(count * mean_sq_deviation).over(group_spec)
    ).otherwise(0.0)
    std = F.sqrt(F.try_divide(sum_of_squares, F.col("n") - 1))
    buckets = (
        values.groupBy(*keys, "bucket")
        .agg(*alias_columns(bucket_aggs))
        .withColumns(summary_cols)
    )
    return buckets.select(*keys, "bucket", "count", *summary_cols, std.alias("std"))


def describe_scaled(hourly_df: DataFrame, series: Series = SERIES) -> DataFrame:
    """Compute channel statistics for each series after min-max scaling over all its rows.

    Scaling is linear, so it is applied to the statistics, which avoids joining rows with scalers.
    """
    lo = F.col("min_value")
    value_range = F.col("max_value") - lo

    def scale_distance(distance: Column) -> Column:
        return F.when(value_range > 0, distance / value_range).when(
            distance.isNotNull(), 0.0
        )

    location_stats = ("mean", "min_value", *QUARTILES, "max_value")
    scaled = {name: scale_distance(F.col(name) - lo) for name in location_stats} | {
        "std": scale_distance(F.col("std"))
    }
    return describe_channels(hourly_df, series).withColumns(scaled)


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation, or null for a constant input (where Spark's `corr` fails)."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    std_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(has_variance, F.try_divide(F.covar_pop(left, right), std_product))
