"""Production job that publishes next-hour forecasts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.learning.forecasting import forecast_next_hour, get_latest_segments
from stationcast.learning.models import SharedModel
from stationcast.settings import TRAINING_CONFIG, TrainingConfig
from stationcast.sources.folders import cached, join_path, store_all
from stationcast.sources.keyed_table import KeyedTable

_FORECAST_SCHEMA = (
    "ts timestamp_ntz, model_id bigint, prediction double, gap_free boolean"
)


def published_table(
    spark: SparkSession, output_dir: str, key_schema: str = "station_id bigint"
) -> KeyedTable:
    """Return the table that `publish_forecasts` maintains for the given series key schema."""
    keys = [*StructType.fromDDL(key_schema).names, "ts"]
    schema = f"{key_schema}, {_FORECAST_SCHEMA}"
    return KeyedTable(spark, join_path(output_dir, "forecasts"), schema, keys, "ts")


def publish_forecasts(
    hours: DataFrame,
    station_models: DataFrame,
    shared: SharedModel | None,
    output_dir: str,
    recipe: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Upsert each station's next-hour forecast into `forecasts`, and return those stored rows.

    All models must accept the inputs defined by `recipe`. Stations without their own model fall
    back to the shared model, if provided. Unchanged forecasts are not rewritten, and forecasts from
    earlier runs remain in the table but are not returned. Also writes this run's forecasts to
    `issued`, and stations with too few rows to forecast to `short_series`.
    """
    with cached(get_latest_segments(hours, recipe)) as latest_segments:
        segment_lengths = latest_segments.select(
            *recipe.keys, F.size("steps").alias("hours")
        )
        tables = {
            "issued": forecast_next_hour(
                latest_segments, station_models, shared, recipe
            ),
            "short_series": segment_lengths.filter(F.col("hours") < recipe.window),
        }
        forecasts = store_all(tables, output_dir)["issued"]
    key_schema = forecasts.select(*recipe.keys).schema.toDDL()
    table = published_table(hours.sparkSession, output_dir, key_schema)
    forecast_hours = forecasts.selectExpr(*recipe.keys, "ts AS period")
    read_published = partial(table.read_among, forecast_hours, F.col("ts"))
    changed = forecasts.subtract(read_published())
    if not changed.isEmpty():
        table.upsert(changed)
    return read_published()
