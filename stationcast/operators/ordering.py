"""Order-dependent operations that avoid processing a whole series in one task.

A window partitioned by station would shuffle its entire history to one task. These operators
partition each series into blocks instead, and exchange only one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.settings import STATION_KEYS


def with_position(
    df: DataFrame, keys: Sequence[str], block: Column, order_by: Column | str
) -> DataFrame:
    """Add `group_size` and each row's 1-based `position` in its group, by block and `order_by`."""
    # The join would infer this filter on only one of the two branches. Applying it to both keeps
    # their plans identical, so Spark can reuse any upstream shuffle.
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in ("block", *keys))
    blocked_df = df.withColumn("block", block).filter(not_null_filter)
    running_window = Window.partitionBy(*keys).orderBy("block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        blocked_df.groupBy("block", *keys)
        .count()
        .select(
            "block",
            *keys,
            (F.sum("count").over(running_window) - F.col("count")).alias("offset"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("block", *keys).orderBy(order_by)
    )
    return blocked_df.join(offsets_df, ["block", *keys]).select(
        *df.columns,
        (F.col("offset") + block_row_number).alias("position"),
        "group_size",
    )


def with_previous(hourly_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `previous_<column>` from the station's preceding row, regardless of the time gap.

    The value is null for a station's first row. Each station-year is sorted separately, with a
    copy of the last earlier row prepended so that the lag crosses year boundaries.
    """
    with_year_df = hourly_df.withColumn("year", F.year("ts"))
    value_cols = [name for name in hourly_df.columns if name not in STATION_KEYS]
    boundary_df = (
        with_year_df.groupBy(*STATION_KEYS, "year")
        .agg(*[F.max_by(name, "ts").alias(name) for name in value_cols])
        .withColumn(
            "year",
            F.lead("year").over(Window.partitionBy(*STATION_KEYS).orderBy("year")),
        )
        .filter(F.col("year").isNotNull())
    )
    year_window = Window.partitionBy(*STATION_KEYS, "year").orderBy("ts")
    return (
        with_year_df.unionByName(boundary_df)
        .withColumns(
            {f"previous_{name}": F.lag(name).over(year_window) for name in columns}
        )
        .filter(F.year("ts") == F.col("year"))
        .drop("year")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so a large group is never sent to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
