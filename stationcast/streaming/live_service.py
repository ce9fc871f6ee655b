"""Streaming service that turns raw feed messages into next-hour forecasts, revised on late data.

Windows are row-based rather than time-based, so an hourly row can affect forecasts arbitrarily far
after it. A small calendar table, with one row per series and month, indexes the days that must be
read to find them. Each micro-batch therefore reads only a few days of the series that changed.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stationcast.functions.clock import date_of, month_start, add_hours, year_start
from stationcast.jobs.incremental import (
    HourlyStore,
    select_feed_columns,
    feed_store,
    series_table,
)
from stationcast.jobs.restarts import pin_settings
from stationcast.learning.forecasting import (
    unscale_outputs,
    network_outputs,
    with_model,
)
from stationcast.learning.models import (
    SharedModel,
    require_same_inputs,
    with_serving_model,
)
from stationcast.operators.segments import pack, with_lookback
from stationcast.operators.windows import explode_window_values
from stationcast.settings import (
    TRAINING_CONFIG,
    STATION_KEYS,
    STATION_SCHEMA,
    TrainingConfig,
)
from stationcast.sources.folders import cached, join_path, run_concurrently
from stationcast.sources.keyed_table import KeyedTable
from stationcast.sources.tables import get_schema_ddl
from stationcast.streaming.live_scores import ScorecardUpdater, live_scorecard_table
from stationcast.streaming.replay import foreach_batch_writer

_FORECAST = "first_ts timestamp_ntz, prediction double, persistence double"
_CALENDAR = (
    "month_start date, hours bigint, days array<struct<period: date, hours: bigint>>"
)


def live_forecast_table(
    spark: SparkSession, output_dir: str, key_schema: str = STATION_SCHEMA
) -> KeyedTable:
    """Return the forecast table maintained by `serve_feed` for the given key schema."""
    return series_table(
        spark, join_path(output_dir, "forecasts"), _FORECAST, key_schema
    )


def fleet_forecast_table(
    spark: SparkSession, output_dir: str, key_schema: str = STATION_SCHEMA
) -> KeyedTable:
    """Return the table maintained by `serve_fleet`. Shared-model forecasts have a null `model_id`."""
    value_schema = f"{_FORECAST}, model_id bigint"
    return series_table(
        spark, join_path(output_dir, "forecasts"), value_schema, key_schema
    )


def serve_feed(
    feed: DataFrame,
    model: SharedModel,
    output_dir: str,
    keys: Sequence[str] = STATION_KEYS,
    threshold: float | None = None,
) -> DataStreamWriter:
    """Build a writer that maintains the `feed_store` and one forecast per hour with enough history.

    A message can insert, update or delete an hourly row no matter how late it arrives. Only
    forecasts whose inputs changed are upserted or deleted. The model determines which channels are
    used. An output directory initialized with different keys, channels or window size is rejected.

    If a `threshold` for good forecasts is given, the `live_scorecard_table` is also maintained.
    """
    table = live_forecast_table(
        feed.sparkSession, output_dir, get_schema_ddl(feed, keys)
    )
    attach_model = partial(with_model, shared=model)
    return _build_forecast_writer(
        feed, table, attach_model, model, output_dir, model.recipe(keys), threshold
    )


def serve_fleet(
    feed: DataFrame,
    own_models: DataFrame,
    shared: SharedModel | None,
    output_dir: str,
    recipe: TrainingConfig = TRAINING_CONFIG,
    threshold: float | None = None,
) -> DataStreamWriter:
    """Like `serve_feed`, but use each series' latest model, falling back to `shared` if given.

    The stream can be restarted with different models of the same shape, including on an output
    directory written by `serve_feed`. Existing forecasts are kept until their inputs change, and
    each records the model that produced it. Hourly rows are stored without forecasts for series
    that have no model, and for windows that span a gap when `recipe.contiguous` is set.
    """
    keys = list(recipe.keys)
    require_same_inputs(shared, recipe)

    def attach_model(segments: DataFrame) -> DataFrame:
        affected_keys = segments.select(keys).distinct()
        models = with_serving_model(
            affected_keys, own_models.join(affected_keys, keys, "semi"), shared, recipe
        )
        return segments.join(models, keys, "left")

    table = fleet_forecast_table(
        feed.sparkSession, output_dir, get_schema_ddl(feed, keys)
    )
    return _build_forecast_writer(
        feed, table, attach_model, shared, output_dir, recipe, threshold
    )


def _build_forecast_writer(
    feed: DataFrame,
    forecasts: KeyedTable,
    attach_model: Callable[[DataFrame], DataFrame],
    shared: SharedModel | None,
    output_dir: str,
    recipe: TrainingConfig,
    threshold: float | None,
) -> DataStreamWriter:
    """Build the writer. `attach_model` adds scaler bounds and any per-series `network` to segments."""
    spark = feed.sparkSession
    keys = recipe.keys
    key_schema = get_schema_ddl(feed, recipe.keys)
    input_settings = {
        name: getattr(recipe, name)
        for name in ("keys", "channels", "window", "contiguous")
    }
    pin_settings(spark, output_dir, **input_settings)
    store = feed_store(
        spark, output_dir, key_schema=key_schema, channels=recipe.channels
    )
    calendar = KeyedTable(
        spark,
        join_path(output_dir, "calendar"),
        f"{key_schema}, {_CALENDAR}",
        [*keys, "month_start"],
    )
    scorecards = live_scorecard_table(spark, output_dir, key_schema)
    if threshold is not None:
        pin_settings(spark, scorecards.path, threshold=float(threshold))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(batch_df, batch_id)
        changed_hours = store.revisions(batch_id).filter("NOT (new <=> old)")
        row_delta_expr = "int(old IS NULL) - int(new IS NULL) AS growth"
        with (
            cached(changed_hours.selectExpr(*keys, "ts", row_delta_expr)) as changes,
            cached(
                _get_days_in_affected_months(changes, calendar, batch_id, recipe)
            ) as days,
            cached(
                _load_affected_segments(store, changes, days, recipe)
            ) as yearly_segments,
            cached(
                with_lookback(yearly_segments, recipe.window - 1, keys=keys)
            ) as segments,
        ):
            upserts = _compute_forecast_upserts(attach_model(segments), shared, recipe)
            deletes = _compute_forecast_deletes(segments, changes, recipe)
            revisions = upserts.unionByName(deletes, allowMissingColumns=True)
            revisions = revisions.withColumn("ts", add_hours(F.col("ts"), 1))
            changed_months = _aggregate_by_month(days, keys).filter(
                "latest_change IS NOT NULL"
            )
            run_concurrently(
                spark,
                partial(
                    forecasts.upsert, revisions, batch_id, F.col("prediction").isNull()
                ),
                partial(calendar.upsert, changed_months, batch_id),
            )
        if threshold is not None:
            ScorecardUpdater(
                scorecards, forecasts, store.hours, recipe, threshold
            ).follow(batch_id)

    return foreach_batch_writer(
        select_feed_columns(feed, recipe), output_dir, process_batch
    )


def _aggregate_totals(parts: DataFrame, keys: list, *extra_aggs: Column) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.sum("hours").alias("hours"),
        F.max("latest_change").alias("latest_change"),
        *extra_aggs,
    )


def _aggregate_by_month(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    daily_counts = F.collect_list(F.struct("period", "hours")).alias("days")
    return _aggregate_totals(
        days, [*keys, month_start("period").alias("month_start")], daily_counts
    )


def _get_days_in_affected_months(
    changes: DataFrame, calendar: KeyedTable, batch_id: int, recipe: TrainingConfig
) -> DataFrame:
    """Return `hours` and `latest_change` for each day (`period`) of the months a change can affect."""
    keys = recipe.keys
    deltas = changes.select(
        *keys,
        month_start().alias("month_start"),
        date_of().alias("period"),
        F.col("growth").alias("hours"),
        F.col("ts").alias("latest_change"),
    )
    stored_months = calendar.read_among(changes.select(*keys), before=batch_id)
    months = stored_months.unionByName(deltas, allowMissingColumns=True)
    months = _aggregate_totals(
        months, calendar.keys, F.flatten(F.collect_list("days")).alias("days")
    )
    days = _filter_affected_periods(months, "month_start", recipe).select(
        *keys, F.inline("days")
    )
    return _aggregate_totals(
        days.unionByName(deltas, allowMissingColumns=True), [*keys, "period"]
    )


def _filter_affected_periods(
    periods: DataFrame, start_column: str, recipe: TrainingConfig
) -> DataFrame:
    """Keep periods that changed or contain rows that share a window with a changed period.

    Adds `change_before`, the timestamp of the latest change in any earlier period.
    """
    asc_window = Window.partitionBy(*recipe.keys).orderBy(start_column)
    desc_window = Window.partitionBy(*recipe.keys).orderBy(F.desc(start_column))
    end_offset = F.col("end")
    start_offset = F.col("end") - F.col("hours")
    has_change = F.col("latest_change").isNotNull()
    rows_since_change = start_offset - F.max(F.when(has_change, end_offset)).over(
        asc_window
    )
    rows_until_change = (
        F.min(F.when(has_change, start_offset)).over(desc_window) - end_offset
    )
    prev_change = F.max("latest_change").over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn("end", F.sum("hours").over(asc_window))
        .withColumns(
            {
                "distance": F.least(rows_since_change, rows_until_change),
                "change_before": prev_change,
            }
        )
        .filter(F.col("distance") < recipe.window)
    )


def _load_affected_segments(
    store: HourlyStore, changes: DataFrame, days: DataFrame, recipe: TrainingConfig
) -> DataFrame:
    """Load the affected days' hourly rows as yearly segments, with `last_change` on each step."""
    affected_days = _filter_affected_periods(days, "period", recipe)
    day_keys = [*recipe.keys, "period"]
    stored_hours = store.hours.read_among(affected_days.select(day_keys), date_of())
    day_window = Window.partitionBy(day_keys).orderBy("ts")
    last_change = F.max(F.when(F.col("growth").isNotNull(), F.col("ts"))).over(
        day_window
    )
    affected_hours = (
        stored_hours.select(*recipe.columns)
        .unionByName(changes, allowMissingColumns=True)
        .withColumns({"period": date_of(), "year": F.year("ts")})
        .join(affected_days, day_keys)
        .withColumn(
            "last_change", F.coalesce(last_change, "change_before", year_start(1))
        )
        .filter(F.col("growth").isNull())
    )
    return pack(
        affected_hours, [*recipe.keys, "year"], [*recipe.channels, "last_change"]
    )


def _compute_forecast_upserts(
    segments: DataFrame, shared: SharedModel | None, recipe: TrainingConfig
) -> DataFrame:
    """Return the windows that span a change, keyed by last `ts`, with a `prediction` if available."""
    lookback = recipe.window - 1
    target = recipe.target
    arrays = {
        "prediction": unscale_outputs(
            target, network_outputs("network", shared, recipe.channels)
        ),
        "first_ts": F.col("steps.ts"),
        "last_change": F.slice("steps.last_change", recipe.window, F.size("steps")),
    }
    id_columns = [
        name for name in (*recipe.keys, "model_id") if name in segments.columns
    ]
    extended_segments = segments.withColumn("steps", F.concat("lead_in", "steps"))
    windows = explode_window_values(
        extended_segments, id_columns, arrays, lookback, target
    ).filter("last_change >= first_ts")
    if recipe.contiguous:
        is_contiguous = add_hours(F.col("first_ts"), lookback) == F.col("ts")
        windows = windows.withColumn(
            "prediction", F.when(is_contiguous, F.col("prediction"))
        )
    return windows.withColumn("persistence", F.col("actual"))


def _compute_forecast_deletes(
    segments: DataFrame, changes: DataFrame, recipe: TrainingConfig
) -> DataFrame:
    """Return the keys of deleted hours and of a series' leading rows left with too little history."""
    keys = list(recipe.keys)
    deleted_hours = changes.filter("growth < 0").select(*keys, "ts")
    leading_rows = (
        segments.join(deleted_hours, keys, "semi")
        .select(
            *keys, F.inline(F.slice("steps", 1, recipe.window - 1 - F.size("lead_in")))
        )
        .filter(F.col("last_change") > year_start(1))
        .select(*keys, "ts")
    )
    return deleted_hours.union(leading_rows)
