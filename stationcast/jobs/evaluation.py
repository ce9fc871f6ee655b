"""Evaluate stored models on the test period and write the evaluation reports."""

from pyspark.sql import DataFrame

from stationcast.functions.metrics import absolute_error, error_metrics
from stationcast.functions.values import alias_columns
from stationcast.jobs.training import build_test_segments
from stationcast.learning.ablation import predict_with_noise
from stationcast.learning.models import SharedModel
from stationcast.operators import scorecards
from stationcast.operators.scorecards import Keys
from stationcast.operators.segments import split_segments
from stationcast.settings import (
    TRAINING_CONFIG,
    REPORTING_CONFIG,
    SPLITS,
    STATION_KEYS,
    TrainingConfig,
    ReportingConfig,
    Splits,
)
from stationcast.sources.folders import join_path, store, store_all

Reports = dict[str, DataFrame]


def evaluate_model(
    hours: DataFrame,
    model: SharedModel,
    output_dir: str,
    splits: Splits = SPLITS,
    reporting: ReportingConfig = REPORTING_CONFIG,
    keys: Keys = STATION_KEYS,
) -> Reports:
    """Evaluate a shared model on the test period using its input config, and write all reports."""
    recipe = model.recipe(keys)
    segments = split_segments(hours, splits.test, model.window, recipe)
    predictions = predict_with_noise(segments, model, recipe, reporting)
    return write_reports(predictions, output_dir, reporting, keys)


def evaluate_fleet(
    hours: DataFrame,
    models: DataFrame,
    output_dir: str,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
    reporting: ReportingConfig = REPORTING_CONFIG,
) -> Reports:
    """Evaluate one stored model per series on the test period, and write all reports."""
    segments = build_test_segments(hours, models, splits, recipe)
    predictions = predict_with_noise(segments, None, recipe, reporting)
    return write_reports(predictions, output_dir, reporting, recipe.keys)


def write_reports(
    predictions: DataFrame,
    output_dir: str,
    reporting: ReportingConfig = REPORTING_CONFIG,
    keys: Keys = STATION_KEYS,
) -> Reports:
    """Write the output of `predict_with_noise` and its derived reports, and return them by name.

    Inference runs only once, as reports read the stored residuals or daily scorecards.
    """
    residuals = store(predictions, join_path(output_dir, "residuals"))
    scaled_metrics = error_metrics(absolute_error("scaled_prediction", "scaled_actual"))
    threshold = reporting.threshold
    ranked_days = reporting.ranked_days
    residual_reports = {
        "scorecards": scorecards.score_levels(
            residuals, keys, threshold, reporting.day_hours
        ),
        "scaled_errors": residuals.groupBy(*keys).agg(*alias_columns(scaled_metrics)),
        "preview": scorecards.first_forecasts(residuals, keys, reporting.preview_rows),
        "extreme_day_hours": scorecards.hours_of_extreme_days(
            residuals, keys, ranked_days, threshold
        ),
        "ablation": scorecards.compare_with_ablation(residuals, keys),
        "baseline": scorecards.compare_with_persistence(residuals, keys),
    }
    reports = {"residuals": residuals} | store_all(residual_reports, output_dir)
    daily_scores = scorecards.select_daily_scorecards(reports["scorecards"])
    scorecard_reports = {
        "extreme_days": scorecards.extreme_days(daily_scores, keys, ranked_days),
        "monthly_histogram": scorecards.monthly_histogram(daily_scores, keys),
        "monthly_quartiles": scorecards.monthly_quartiles(daily_scores, keys),
    }
    return reports | store_all(scorecard_reports, output_dir)
