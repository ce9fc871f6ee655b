"""Streaming jobs that generate forecasts and monitor their quality."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stationcast.functions.clock import date_of, add_hours
from stationcast.jobs.incremental import series_table
from stationcast.jobs.restarts import pin_settings
from stationcast.learning.forecasting import unscale_outputs, network_outputs
from stationcast.learning.models import SharedModel
from stationcast.operators.residuals import residuals
from stationcast.operators.scorecards import score_days
from stationcast.operators.segments import last_steps, with_lookback, yearly_segments
from stationcast.operators.windows import explode_window_values
from stationcast.settings import SERIES, STATION_KEYS, STATION_SCHEMA, TOLERANCE, Series
from stationcast.sources.folders import cached, join_path, run_concurrently
from stationcast.sources.keyed_table import KeyedTable, touched_rows
from stationcast.sources.tables import get_schema_ddl
from stationcast.streaming.replay import foreach_batch_writer

_CONCAT_STEPS_SQL = """IF(try_element_at(lead_in, -1).ts >= steps[0].ts,
    raise_error(printf('rows of station %s arrived out of time order', concat_ws('/', {keys}))),
    lead_in || steps)"""

_DAILY_SCORECARD_SCHEMA = """date date, mae double, mse double, rmse double, max_error double,
    good_pred bigint, number_pred bigint, accuracy double"""


def forecast_table(
    spark: SparkSession, output_dir: str, key_schema: str = STATION_SCHEMA
) -> KeyedTable:
    """Return the table that `issue_forecasts` appends to, for the given series key schema."""
    columns = "prediction double, persistence double"
    return series_table(spark, join_path(output_dir, "forecasts"), columns, key_schema)


def issue_forecasts(
    hours: DataFrame,
    model: SharedModel,
    output_dir: str,
    keys: Sequence[str] = STATION_KEYS,
) -> DataStreamWriter:
    """Forecast the next hour from each incoming row and its lookback window.

    A station's rows may arrive in any order within a batch, but a row older than those of an earlier
    batch fails the stream, since it would invalidate forecasts already issued. The latest rows are
    kept in a table rather than in per-station streaming state, so a long backfill of one station can
    run across many tasks. Rejects an output directory initialized with different keys, channels or
    window size.
    """
    spark = hours.sparkSession
    lookback = model.window - 1
    recipe = model.recipe(keys)
    pin_settings(
        spark, output_dir, keys=keys, channels=model.channels, window=model.window
    )
    key_schema = get_schema_ddl(hours, keys)
    step_schema = get_schema_ddl(hours, ["ts", *model.channels])
    forecasts = forecast_table(spark, output_dir, key_schema)
    state_schema = f"{key_schema}, steps array<struct<{step_schema}>>"
    state_table = KeyedTable(
        spark, join_path(output_dir, "latest_rows"), state_schema, keys
    )
    combined_steps = F.expr(
        _CONCAT_STEPS_SQL.format(keys=", ".join(f"string({key})" for key in keys))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        yearly_df = yearly_segments(batch_df, recipe)
        yearly_df = with_lookback(
            yearly_df, lookback, state_table.read(before=batch_id), keys
        )
        with cached(
            model.with_bounds(yearly_df.withColumn("steps", combined_steps))
        ) as segments_df:
            scaled_outputs = network_outputs(None, model, model.channels)
            outputs = {"prediction": unscale_outputs(recipe.target, scaled_outputs)}
            forecasts_df = explode_window_values(
                segments_df, keys, outputs, lookback, recipe.target
            ).withColumns(
                {"ts": add_hours(F.col("ts"), 1), "persistence": F.col("actual")}
            )
            latest_steps_df = segments_df.groupBy(*keys).agg(
                F.max_by(last_steps(lookback), "year").alias("steps")
            )
            run_concurrently(
                spark,
                partial(forecasts.upsert, forecasts_df, batch_id),
                partial(state_table.upsert, latest_steps_df, batch_id),
            )

    return foreach_batch_writer(hours, output_dir, process_batch)


def daily_table(spark: SparkSession, output_dir: str, key_schema: str) -> KeyedTable:
    """Return the `daily_scorecards` table in `output_dir`, keyed by the given columns and date."""
    keys = StructType.fromDDL(key_schema).names
    path = join_path(output_dir, "daily_scorecards")
    return KeyedTable(
        spark, path, f"{key_schema}, {_DAILY_SCORECARD_SCHEMA}", [*keys, "date"], "date"
    )


def scorecard_table(
    spark: SparkSession, output_dir: str, key_schema: str = STATION_SCHEMA
) -> KeyedTable:
    """Return the table that `monitor_forecasts` maintains, for the given series key schema."""
    return daily_table(spark, output_dir, f"{key_schema}, forecaster string")


def monitor_forecasts(
    log: DataFrame,
    hours: DataFrame,
    output_dir: str,
    series: Series = SERIES,
    threshold: float = TOLERANCE,
) -> DataStreamWriter:
    """Join the forecast and measurement streams and rescore each affected series and day.

    Both sides are stored in the `values` table, where measurements have a null `forecaster`, so
    either side may arrive first, with any delay. Rejects an output directory initialized with
    different keys, target or threshold.
    """
    spark = log.sparkSession
    keys = series.keys
    key_schema = get_schema_ddl(hours, series.keys)
    pin_settings(
        spark, output_dir, keys=keys, target=series.target, threshold=float(threshold)
    )
    scorecards = scorecard_table(spark, output_dir, key_schema)
    group_keys = [*keys, "forecaster"]
    schema = f"{key_schema}, forecaster string, ts timestamp_ntz, value double"
    values_table = KeyedTable(
        spark, join_path(output_dir, "values"), schema, [*group_keys, "ts"], "ts"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if values_table.latest_version() < batch_id - 1:
            raise ValueError(
                f"{values_table.path} lacks the values of earlier batches; use a new folder"
            )
        with touched_rows(
            values_table, batch_df, date_of(), batch_id, keys
        ) as existing_df:
            combined_df = existing_df.unionByName(batch_df)
            is_measurement = F.col("forecaster").isNull()
            predictions_df = combined_df.filter(~is_measurement).withColumnRenamed(
                "value", "prediction"
            )
            by_hour = combined_df.filter(is_measurement).groupBy("ts", *keys)
            residuals_df = residuals(
                predictions_df, by_hour.agg(F.max("value").alias(series.target)), series
            )
            run_concurrently(
                spark,
                partial(
                    scorecards.upsert,
                    score_days(residuals_df, group_keys, threshold),
                    batch_id,
                ),
                partial(values_table.upsert, batch_df.distinct(), batch_id),
            )

    forecasts_df = log.select(
        *group_keys, "ts", F.col("prediction").alias("value")
    ).dropna()
    measurements_df = hours.select(*keys, "ts", F.col(series.target).alias("value"))
    return foreach_batch_writer(
        forecasts_df.unionByName(measurements_df, allowMissingColumns=True),
        output_dir,
        process_batch,
    )
