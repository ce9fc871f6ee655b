"""Block bootstrap confidence intervals for a mean, using days as blocks.

Weather is correlated within a day, so resampling individual hours would make intervals too narrow.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.clock import date_of
from stationcast.learning.arrays import array_udf
from stationcast.operators.partitioning import spread


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 23,
) -> DataFrame:
    """Return each group's day count (`days`), row-level `mean` of `value`, `ci_low` and `ci_high`.

    A group's years are resampled in separate tasks, which is equivalent to resampling the whole
    group: each task uses the same seed to compute the same multinomial allocation of draws across
    years, then samples its allocation from its own days. Only two sums per year and resample are
    shuffled for the final aggregation.
    """

    def resample_year(
        totals: np.ndarray,
        counts: np.ndarray,
        year_days: np.ndarray,
        rank: int,
        group_seed: int,
    ) -> dict:
        days = year_days.sum()
        allocation = np.random.default_rng(group_seed).multinomial(
            days, year_days / days, resamples
        )
        draws = allocation[:, rank - 1]
        indices = np.random.default_rng([group_seed, rank]).integers(
            len(totals), size=draws.sum()
        )
        starts = (np.cumsum(draws) - draws)[draws > 0]
        sums = np.zeros((2, resamples))
        sums[:, draws > 0] = [
            np.add.reduceat(daily[indices], starts) for daily in (totals, counts)
        ]
        return {"total": sums[0], "count": sums[1]}

    def compute_interval(years: np.ndarray) -> tuple[float, float]:
        means = sum(year["total"] for year in years) / sum(
            year["count"] for year in years
        )
        return tuple(np.quantile(means, [(1 - confidence) / 2, (1 + confidence) / 2]))

    ordered_spec = Window.partitionBy(*keys).orderBy("year")
    group_spec = ordered_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    yearly_stats = (
        df.groupBy(*keys, date_of().alias("date"))
        .agg(F.sum(value).alias("total"), F.count(value).alias("count"))
        .groupBy(*keys, F.year("date").alias("year"))
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "total", "count"))).alias(
                "daily"
            ),
            F.sum("total").alias("total"),
            F.sum("count").alias("count"),
        )
        .select(
            *keys,
            "daily",
            F.row_number().over(ordered_spec).alias("place"),
            F.collect_list(F.size("daily")).over(group_spec).alias("year_days"),
            F.sum(F.size("daily")).over(group_spec).alias("days"),
            (F.sum("total").over(group_spec) / F.sum("count").over(group_spec)).alias(
                "mean"
            ),
        )
    )
    group_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)
    udf_args = ("daily.total", "daily.count", "year_days", "place", group_seed)
    return_ddl = "struct<total: array<double>, count: array<double>>"
    sums = array_udf(resample_year, return_ddl, *udf_args, large_results=True)
    ci_bounds = array_udf(
        compute_interval, "struct<ci_low: double, ci_high: double>", "years.sums"
    )
    return (
        spread(yearly_stats)
        .withColumn("sums", sums)
        .groupBy(*keys, "days", "mean")
        .agg(F.sort_array(F.collect_list(F.struct("place", "sums"))).alias("years"))
        .withColumn("limits", ci_bounds)
        .select(*keys, "days", "mean", "limits.*")
    )
