"""Tests for forecast error reports against hand-computed results."""

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationcast.functions.metrics import absolute_error, percentage
from stationcast.jobs.evaluation import evaluate_model
from stationcast.learning.models import read_serving_model
from stationcast.operators import scorecards
from stationcast.settings import STATION_KEYS
from stationcast.sources.tables import read_table
from tests.awkward_fleet import make_hours_df
from tests.comparing import to_sorted_pandas

# Forecasts keyed by (day of March, hour). The actual temperature is always 10.
FORECASTS = {
    (2, 6): 10.25,
    (2, 7): 9.5,
    (2, 19): 11.0,
    (2, 20): 9.75,
    (3, 12): 12.0,
    (4, 12): 10.0,
    (5, 0): 10.25,
    (5, 12): 9.25,
}


@pytest.fixture
def residuals(spark):
    rows = [
        (1, datetime(2026, 3, *day_hour), 10.0, prediction)
        for day_hour, prediction in FORECASTS.items()
    ]
    df = make_hours_df(spark, rows).toDF("station_id", "ts", "actual", "prediction")
    return df.withColumn("abs_error", absolute_error())


def test_error_equal_to_tolerance_counts_as_miss(residuals):
    overall = scorecards.scorecard(residuals, ()).first()
    assert tuple(overall) == pytest.approx((0.625, 0.75, 0.75**0.5, 2, 4, 8, 50))


def test_day_period_covers_hours_7_through_19(residuals):
    day, night = scorecards.score_periods(residuals, ()).sort("period").collect()
    assert tuple(day) == pytest.approx(("day", 0.85, 1.1625, 1.1625**0.5, 2, 1, 5, 20))
    assert tuple(night) == pytest.approx(("night", 0.25, 0.0625, 0.25, 0.25, 3, 3, 100))


def test_best_and_worst_days_break_ties_by_earliest_date(residuals):
    days = to_sorted_pandas(
        scorecards.extreme_days(
            scorecards.score_days(residuals, STATION_KEYS), STATION_KEYS
        )
    )
    assert [day.day for day in days.date] == [4, 2, 5, 3, 2, 5]
    hours = to_sorted_pandas(
        scorecards.hours_of_extreme_days(residuals, STATION_KEYS, count=1)
    )
    hourly_rows = list(zip(hours.kind, hours.prediction, hours.day_mae))
    assert hourly_rows == [("best", 10, 0), ("worst", 12, 2)]


def test_zero_accuracy_day_counts_in_quartiles_but_not_histogram(residuals):
    daily_scores = scorecards.score_days(residuals, ())
    bins = (
        to_sorted_pandas(scorecards.monthly_histogram(daily_scores, ()))
        .set_index("bin_label")
        .days
    )
    assert len(bins) == 10 and bins[bins > 0].to_dict() == {"40-50%": 2, "90-100%": 1}
    assert tuple(scorecards.monthly_quartiles(daily_scores, ()).first()) == (
        3,
        4,
        37.5,
        50,
        62.5,
    )


def test_percentage_rounds_half_to_even(spark):
    percentages = [
        percentage(F.lit(part), F.lit(total))
        for part, total in ((1, 32), (3, 32), (1, 4000), (2, 3))
    ]
    assert tuple(spark.range(1).select(*percentages).first()) == (
        3.12,
        9.38,
        0.02,
        66.67,
    )


def test_evaluation_writes_consistent_reports(spark, awkward_dir, tmp_path):
    hours = read_table(spark, awkward_dir, "station_hours")
    evaluate_model(hours, read_serving_model(spark, awkward_dir), str(tmp_path))
    reports = {
        path.name: pd.read_parquet(path).query("station_id == 1")
        for path in tmp_path.iterdir()
    }
    residuals = reports["residuals"]
    daily_scores = reports["scorecards"].query("level == 'date'")
    expected_mae = pytest.approx(residuals.abs_error.mean())
    assert reports["scaled_errors"].mae.item() * 35 == expected_mae
    assert reports["ablation"].query("metric == 'mae'").original.item() == expected_mae
    assert reports["baseline"].query("metric == 'mae'").model.item() == expected_mae
    assert sorted(reports["preview"].ts) == sorted(residuals.ts)[:120]
    assert reports["extreme_days"].accuracy.max() == daily_scores.accuracy.max()
    assert (
        len(reports["extreme_day_hours"]) == reports["extreme_days"].number_pred.sum()
    )
    assert reports["monthly_histogram"].days.sum() == (daily_scores.accuracy > 0).sum()
    assert reports["monthly_quartiles"].days.sum() == len(daily_scores)
