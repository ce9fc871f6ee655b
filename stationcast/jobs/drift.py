"""Detect model drift and retrain a series' network when its forecast accuracy degrades."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.clock import date_of, in_periods
from stationcast.functions.metrics import percentage
from stationcast.learning.forecasting import predict
from stationcast.learning.models import (
    SharedModel,
    to_model_records,
    with_serving_model,
)
from stationcast.learning.training import fit_station_networks
from stationcast.operators.partitioning import task_count
from stationcast.operators.scaling import minmax_fit, scaler_columns
from stationcast.operators.scorecards import score_days
from stationcast.operators.segments import split_segments, unbroken_window_count
from stationcast.operators.splits import count_windows
from stationcast.settings import (
    TRAINING_CONFIG,
    SPLITS,
    STATION_KEYS,
    TOLERANCE,
    TrainingConfig,
    Splits,
)
from stationcast.sources.folders import cached, join_path, store


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds for detecting drift and evaluating a retrained model.

    Accuracy is computed over a rolling window of `recent_days` scored days. Drift is detected when
    it falls below `min_accuracy` percent, or at least `max_drop` points below the episode's best.
    A retrained model is then evaluated on the next `trial_days`, which must contain at least
    `min_trial_windows` forecasts. A forecast is accurate if its error, in the target's unit, is
    below `threshold`.
    """

    recent_days: int = 7
    min_accuracy: float = 50.0
    max_drop: float = 10.0
    trial_days: int = 7
    min_trial_windows: int = 24
    threshold: float = TOLERANCE

    def __post_init__(self) -> None:
        if (
            min(
                self.recent_days,
                self.trial_days,
                self.min_trial_windows,
                self.threshold,
            )
            <= 0
        ):
            raise ValueError(
                f"days, trial windows and the threshold must be positive: {self}"
            )


POLICY = DriftPolicy()


def detect_drift(
    daily_scores: DataFrame,
    policy: DriftPolicy = POLICY,
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Return each series' first `drift_date`, if any, and its rolling accuracy on that date.

    There is no lookahead: each day is checked using only its own and earlier daily scorecards.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    rolling_window = date_window.rowsBetween(1 - policy.recent_days, 0)
    rolling_accuracy = percentage(
        F.sum("good_pred").over(rolling_window),
        F.sum("number_pred").over(rolling_window),
    )
    has_full_window = F.count("*").over(rolling_window) == policy.recent_days
    accuracy = F.col("recent_accuracy")
    accuracy_dropped = F.col("best_accuracy") - accuracy >= policy.max_drop
    drift_date = F.when(
        accuracy_dropped | (accuracy < policy.min_accuracy), F.col("date")
    )
    return (
        daily_scores.withColumn(
            "recent_accuracy", F.when(has_full_window, rolling_accuracy)
        )
        .withColumn("best_accuracy", F.max(accuracy).over(date_window))
        .groupBy(*keys, "model_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min(drift_date).alias("drift_date"),
            F.min_by("best_accuracy", drift_date).alias("best_accuracy"),
            F.min_by(accuracy, drift_date).alias("drift_accuracy"),
        )
    )


def retrain_drifted(
    hours: DataFrame,
    station_models: DataFrame,
    shared: SharedModel | None,
    output_dir: str,
    splits: Splits = SPLITS,
    recipe: TrainingConfig = TRAINING_CONFIG,
    policy: DriftPolicy = POLICY,
) -> DataFrame:
    """Retrain models that drift in the test period, and return one row per series and `episode`.

    An episode lasts until the model drifts and the retrained model's trial ends. The new network
    and its scaler are fitted only on rows up to the drift date, then compared with the serving
    model on the same subsequent hours. The next episode monitors whichever model is then serving.
    The `decision` is 'promoted' or 'rejected'. With too few trial forecasts it is 'inconclusive',
    or 'on_trial' if the data ends before the trial does. It is 'steady' if no drift was detected.

    The n-th episode of all series runs as one batch and is written to `episodes/<n>`. Also writes
    `first_serving` (the initial models), `decisions`, and `promoted_models`, which can be appended
    to the station models.
    """
    keys = list(recipe.keys)
    model_cols = ["model_id", *scaler_columns(recipe.channels), "network"]

    def score_models(
        models: DataFrame, after: str, until: str | None = None
    ) -> DataFrame:
        group_cols = [*keys, "model_id", "trial_end"]
        joined = segments.join(models, keys)
        filtered_segments = _filter_segments_by_label_date(
            joined, after, until, recipe.window
        )
        return score_days(
            predict(filtered_segments, shared, group_cols, recipe),
            group_cols,
            policy.threshold,
        )

    segments = split_segments(hours, splits.test, recipe.window, recipe)
    # Each episode scores the segments twice. Partition by join key and cache to avoid reshuffling.
    with cached(
        segments.repartition(task_count(hours.sparkSession), *keys)
    ) as segments:
        serving = with_serving_model(
            segments.select(keys), station_models, shared, recipe
        )
        serving = serving.select(
            *keys, *model_cols, F.lit(None).cast("date").alias("trial_end")
        )
        serving = store(
            serving, join_path(output_dir, "first_serving"), large_rows=True
        )
        decision_dfs, promoted_dfs = [], []
        for episode in count(1):
            episode_dir = join_path(output_dir, "episodes", str(episode))
            daily_scores = store(
                score_models(serving, after="trial_end"),
                join_path(episode_dir, "daily_scorecards"),
            )
            drift = store(
                detect_drift(daily_scores, policy, keys),
                join_path(episode_dir, "drift"),
            )
            retrained = _retrain(hours, drift, splits, recipe, policy)
            retrained = store(
                retrained, join_path(episode_dir, "retrained_models"), large_rows=True
            )
            trial_scores = score_models(
                retrained, after="drift_date", until="trial_end"
            )
            decisions = _decide_promotions(
                drift, retrained, daily_scores, trial_scores, policy, keys
            )
            result_cols = decisions.drop(*keys).columns
            decisions = decisions.select(
                *keys, F.lit(episode).alias("episode"), *result_cols
            )
            decision_dfs.append(store(decisions, join_path(episode_dir, "decisions")))

            promoted = retrained.join(
                decision_dfs[-1].filter("decision = 'promoted'"), keys, "semi"
            )
            promoted_dfs.append(promoted.select(*keys, "saved_at", *model_cols))
            serving = _select_next_serving_models(
                serving, promoted, decision_dfs[-1], keys
            )
            serving = store(serving, join_path(episode_dir, "serving"), large_rows=True)
            if serving.isEmpty():
                break
    model_spec = (recipe.sizes, recipe.window, recipe.channels)
    store(
        to_model_records(reduce(DataFrame.union, promoted_dfs), *model_spec),
        join_path(output_dir, "promoted_models"),
    )
    return store(
        reduce(DataFrame.union, decision_dfs), join_path(output_dir, "decisions")
    )


def _filter_segments_by_label_date(
    segments: DataFrame, after: str, until: str | None, window: int
) -> DataFrame:
    """Trim segments to the windows whose label date is in the range (`after`, `until`].

    Both bounds name date columns. A null `after` date or `until=None` leaves that side unbounded.
    """

    def count_steps_through(date_col: str) -> Column:
        return F.expr(f"size(filter(steps.ts, ts -> date(ts) <= {date_col}))")

    offset = F.greatest(count_steps_through(after) - window, F.lit(0))
    end = count_steps_through(until) if until else F.size("steps")
    return segments.withColumn("steps", F.slice("steps", offset + 1, end - offset))


def _retrain(
    hours: DataFrame,
    drift: DataFrame,
    splits: Splits,
    recipe: TrainingConfig,
    policy: DriftPolicy,
) -> DataFrame:
    keys = list(recipe.keys)
    periods = splits.train + splits.test
    drift_dates = drift.select(*keys, "drift_date")
    train_df = (
        hours.filter(in_periods(periods))
        .select(*recipe.columns)
        .join(drift_dates, keys)
    )
    train_df = train_df.filter(date_of() <= F.col("drift_date"))
    segments = split_segments(train_df, periods, recipe.window, recipe)
    window_count = count_windows(periods, recipe.window)
    scalers = minmax_fit(train_df, drift_dates.columns, recipe.channels, [window_count])
    if recipe.contiguous:
        contiguous_count = unbroken_window_count(recipe.window).alias("train_windows")
        scalers = scalers.drop("train_windows").join(
            segments.select(*keys, contiguous_count), keys
        )
    trained = fit_station_networks(segments, scalers, [recipe], keys)
    return trained.withColumns(
        {
            "model_id": F.xxhash64(*keys, "drift_date"),
            "saved_at": F.localtimestamp(),
            "trial_end": F.date_add("drift_date", policy.trial_days),
        }
    )


def _decide_promotions(
    drift: DataFrame,
    retrained: DataFrame,
    serving_scores: DataFrame,
    retrained_scores: DataFrame,
    policy: DriftPolicy,
    keys: list[str],
) -> DataFrame:
    trials = retrained.select(*keys, "drift_date", "trial_end", "train_windows")

    def compute_trial_mae(daily_scores: DataFrame, output_col: str) -> DataFrame:
        window_count = F.sum("number_pred")
        mae = F.sum(F.col("mae") * F.col("number_pred")) / window_count
        return (
            daily_scores.drop("trial_end")
            .join(trials, keys)
            .filter("date > drift_date AND date <= trial_end")
            .groupBy(keys)
            .agg(window_count.alias("trial_windows"), mae.alias(output_col))
        )

    undecided_status = F.when(
        F.expr("last_date >= trial_end"), "inconclusive"
    ).otherwise("on_trial")
    decision = (
        F.when(F.col("drift_date").isNull(), "steady")
        .when(
            F.coalesce("trial_windows", F.lit(0)) < policy.min_trial_windows,
            undecided_status,
        )
        .when(F.col("retrained_mae") < F.col("serving_mae"), "promoted")
        .otherwise("rejected")
    )
    return (
        drift.join(trials.drop("drift_date"), keys, "left")
        .join(compute_trial_mae(serving_scores, "serving_mae"), keys, "left")
        .join(
            compute_trial_mae(retrained_scores, "retrained_mae").drop("trial_windows"),
            keys,
            "left",
        )
        .withColumn("decision", decision)
    )


def _select_next_serving_models(
    serving: DataFrame, promoted: DataFrame, decisions: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the next serving model for each series that has data after its trial."""
    # Join on the decisions, which Spark knows are small. Joining on the promoted models instead
    # would shuffle all the models.
    retained = serving.drop("trial_end").join(
        decisions.filter("decision = 'promoted'"), keys, "anti"
    )
    active_series = decisions.filter("last_date > trial_end").select(*keys, "trial_end")
    return retained.union(promoted.select(retained.columns)).join(active_series, keys)
