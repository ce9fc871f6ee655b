"""Reports on a residual table with the columns `ts`, `actual`, `prediction` and `abs_error`.

`keys` are the columns that identify each scored series, such as station and forecaster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import date_of, label_period
from stationcast.functions.metrics import (
    METRICS,
    absolute_error,
    error_metrics,
    scorecard_metrics,
    tolerance_accuracy,
)
from stationcast.functions.values import explode_records, alias_columns
from stationcast.operators.ordering import top_n_per_group
from stationcast.operators.statistics import QUARTILES
from stationcast.settings import DAY_HOURS, TOLERANCE

Keys = Sequence[str]


def scorecard(
    residuals: DataFrame,
    group_cols: Sequence[str | Column],
    threshold: float = TOLERANCE,
) -> DataFrame:
    """Compute error metrics and tolerance accuracy over the hourly rows of each group."""
    return residuals.groupBy(*group_cols).agg(
        *alias_columns(scorecard_metrics(F.col("abs_error"), threshold))
    )


def score_days(
    residuals: DataFrame, keys: Keys, threshold: float = TOLERANCE
) -> DataFrame:
    """Compute a scorecard per `date`. Incomplete days are scored on their available hours."""
    return scorecard(residuals, [*keys, date_of().alias("date")], threshold)


def score_periods(
    residuals: DataFrame, keys: Keys, threshold: float = TOLERANCE
) -> DataFrame:
    """Compute a scorecard per `period` (day or night)."""
    return scorecard(residuals, [*keys, label_period().alias("period")], threshold)


def score_levels(
    residuals: DataFrame,
    keys: Keys,
    threshold: float = TOLERANCE,
    day_hours: tuple[int, int] = DAY_HOURS,
) -> DataFrame:
    """Compute overall, day/night and daily scorecards in one pass, keyed by `level` and `bucket`."""
    period = label_period(day_hours=day_hours)
    buckets = {"all": "all", "period": period, "date": date_of().cast("string")}
    levels = explode_records(
        {"level": level, "bucket": bucket} for level, bucket in buckets.items()
    )
    errors = residuals.select(*keys, "abs_error", levels)
    return scorecard(errors, [*keys, "level", "bucket"], threshold)


def select_daily_scorecards(level_scores: DataFrame) -> DataFrame:
    """Select the daily rows from `score_levels` output, with the columns of `score_days`."""
    daily_scores = level_scores.filter(F.col("level") == "date")
    return daily_scores.withColumn("date", F.col("bucket").try_cast("date")).drop(
        "level", "bucket"
    )


def extreme_days(daily_scores: DataFrame, keys: Keys, count: int = 3) -> DataFrame:
    """Return the 'best' and 'worst' days by accuracy, with `kind` and `rank`.

    Ties are broken by earliest date.
    """
    candidates = daily_scores.withColumn("kind", F.explode(F.lit(["best", "worst"])))
    sort_key = F.when(F.col("kind") == "best", -F.col("accuracy")).otherwise(
        F.col("accuracy")
    )
    ranked = top_n_per_group(
        candidates, [*keys, "kind"], [sort_key, "date"], count, "rank"
    )
    return ranked.select(
        *keys, "kind", "rank", *[c for c in daily_scores.columns if c not in keys]
    )


def hours_of_extreme_days(
    residuals: DataFrame, keys: Keys, count: int = 3, threshold: float = TOLERANCE
) -> DataFrame:
    """Return the hourly rows of the `extreme_days`, with each day's rank, MAE and accuracy.

    Each day's rows (at most 24) are collected before ranking to avoid a second pass and a join.
    """
    daily_scores = residuals.groupBy(date_of().alias("date"), *keys).agg(
        F.avg("abs_error").alias("day_mae"),
        tolerance_accuracy(F.col("abs_error"), threshold)["accuracy"].alias("accuracy"),
        F.collect_list(F.struct("ts", "actual", "prediction")).alias("hours"),
    )
    ranked_days = extreme_days(daily_scores, keys, count).withColumnRenamed(
        "accuracy", "day_accuracy"
    )
    return ranked_days.select("*", F.inline("hours")).select(
        *keys, "kind", "ts", "rank", "actual", "prediction", "day_mae", "day_accuracy"
    )


def first_forecasts(residuals: DataFrame, keys: Keys, count: int = 120) -> DataFrame:
    """Return the earliest actual and predicted values of each series, numbered by `position`."""
    earliest = top_n_per_group(residuals, keys, ["ts"], count, "position")
    return earliest.select(*keys, "position", "ts", "actual", "prediction")


def bin_accuracy(bin_width: int = 10) -> Column:
    """Return the 1-based bin of `accuracy`. Bins are right-inclusive, so 0% maps to 0 (no bin)."""
    return F.ceil(F.col("accuracy") / bin_width)


def monthly_histogram(
    daily_scores: DataFrame, keys: Keys, bin_width: int = 10
) -> DataFrame:
    """Count days per month of the year and accuracy bin. Every month present includes all bins."""
    if 100 % bin_width:
        raise ValueError(f"bins of width {bin_width} do not divide 100%")
    day_bin = bin_accuracy(bin_width)
    counts = F.array(
        *[F.count_if(day_bin == bin_no) for bin_no in range(1, 100 // bin_width + 1)]
    )
    lower_edge = F.col("index") * bin_width
    return (
        daily_scores.groupBy(*keys, F.month("date").alias("month"))
        .agg(counts.alias("counts"))
        .select(*keys, "month", F.posexplode("counts").alias("index", "days"))
        .select(
            *keys,
            "month",
            (F.col("index") + 1).alias("bin"),
            F.format_string("%d-%d%%", lower_edge, lower_edge + bin_width).alias(
                "bin_label"
            ),
            "days",
        )
    )


def monthly_quartiles(daily_scores: DataFrame, keys: Keys) -> DataFrame:
    """Compute interpolated quartiles of daily accuracy per month of the year."""
    # `percentile` keeps a count per distinct value, and a percentage has at most 10,001 of them.
    quartiles = F.percentile("accuracy", list(QUARTILES.values()))
    return daily_scores.groupBy(*keys, F.month("date").alias("month")).agg(
        F.count("*").alias("days"),
        *[quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
    )


def compare_forecasts(
    df: DataFrame, keys: Keys, forecast_cols: Mapping[str, str], count_as: str
) -> DataFrame:
    """Score each forecast column against `actual`, returning one row per group and `metric`.

    `forecast_cols` maps output columns to forecast columns. All are scored on the same rows.
    """
    scores = {
        name: error_metrics(absolute_error(column))
        for name, column in forecast_cols.items()
    }
    metric_rows = explode_records(
        {"metric": metric, count_as: F.count("*")}
        | {name: scores[name][metric] for name in scores}
        for metric in METRICS
    )
    return df.groupBy(*keys).agg(metric_rows)


def compare_with_persistence(df: DataFrame, keys: Keys) -> DataFrame:
    """Compare `prediction` with `persistence`. A negative `difference` means the model is better."""
    forecast_cols = {"model": "prediction", "persistence": "persistence"}
    report = compare_forecasts(df, keys, forecast_cols, count_as="pairs")
    return report.withColumn("difference", F.col("model") - F.col("persistence"))


def compare_with_ablation(df: DataFrame, keys: Keys) -> DataFrame:
    """Compare `prediction` with `ablated`. A positive `difference` means ablation increased error."""
    forecast_cols = {"original": "prediction", "ablated": "ablated"}
    report = compare_forecasts(df, keys, forecast_cols, count_as="windows")
    return report.withColumn("difference", F.col("ablated") - F.col("original"))
