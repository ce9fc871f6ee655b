"""DuckDB SQL equivalents of the streaming jobs' output once all data has been processed."""

from stationcast.plans.accuracy_sql import DAILY_SCORECARD, SCORECARD_MEASURES
from stationcast.plans.feed_sql import WITH_FIRST_MESSAGES
from stationcast.plans.logger_files_sql import PREPROCESS_LOGGER_FILES
from stationcast.plans.scoring_sql import forecast

STREAM_LOGGER_FILES = PREPROCESS_LOGGER_FILES

STREAM_DAILY_SCORECARD = DAILY_SCORECARD

STREAM_DEDUPE_READINGS = f"""{WITH_FIRST_MESSAGES}
SELECT station_id, ts, reading_id, received_at, air_temp, radiation FROM kept"""

STREAM_HOURLY_MEANS = f"{WITH_FIRST_MESSAGES} SELECT * EXCLUDE (any_late) FROM hourly"

STREAM_HOURS_WITH_HUMIDITY = f"""{WITH_FIRST_MESSAGES}
SELECT station_id, date_trunc('hour', ts) AS ts, avg(air_temp) AS air_temp,
       greatest(avg(radiation), 0) AS radiation, avg(humidity) AS humidity,
       count(air_temp) AS temp_values, count(radiation) AS radiation_values,
       count(humidity) AS humidity_values
FROM kept GROUP BY 1, 2 HAVING least(temp_values, radiation_values, humidity_values) > 0"""

STREAM_SCALER_RANGES = """
SELECT station_id, channel, count(*) AS hours, min(value) AS lo, max(value) AS hi,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM station_hours UNPIVOT (value FOR channel IN (air_temp, radiation)) GROUP BY ALL"""


def _next_hour_forecasts_sql(hourly_relation: str) -> str:
    return f"""
WITH issuing AS (
    SELECT station_id, ts, air_temp, min(ts) OVER latest AS first_ts,
           list(air_temp) OVER latest AS temps, list(radiation) OVER latest AS radiations
    FROM {hourly_relation}
    WINDOW latest AS (PARTITION BY station_id ORDER BY ts ROWS 23 PRECEDING)
    QUALIFY count(*) OVER latest = 24
), current_model AS (SELECT * FROM shared_models WHERE model_name = 'current')
SELECT station_id, ts + INTERVAL 1 HOUR AS ts, first_ts, prediction, air_temp AS persistence
FROM {forecast("issuing, current_model")}"""


STREAM_NEXT_HOUR_FORECASTS = (
    f"SELECT * EXCLUDE (first_ts) FROM ({_next_hour_forecasts_sql('station_hours')})"
)

STREAM_FEED_TO_FORECASTS = _next_hour_forecasts_sql(f"({STREAM_HOURLY_MEANS})")

STREAM_LIVE_SCORECARD = f"""
WITH pairs AS (
    SELECT station_id, ts::DATE AS date, abs(prediction - air_temp) AS abs_error
    FROM ({STREAM_FEED_TO_FORECASTS}) JOIN ({STREAM_HOURLY_MEANS}) USING (station_id, ts)
)
SELECT station_id, date, {SCORECARD_MEASURES} FROM pairs GROUP BY ALL"""
