"""DuckDB SQL equivalents of the hourly time series queries."""

_CHANNEL_VALUES = "station_hours UNPIVOT (value FOR channel IN (air_temp, radiation))"
_HOURS_WITH_LAGS = "(SELECT *, unnest(range(1, 25))::INT AS lag FROM station_hours)"

EXPORT_HOURLY_CSV = """
SELECT *, 1 + row_number() OVER (PARTITION BY station_id ORDER BY ts) AS line_no
FROM station_hours"""

SERIES_EXTENT = """
SELECT station_id, count(*) AS hours, min(ts) AS first_ts, max(ts) AS last_ts,
       min(air_temp) AS min_temp, max(air_temp) AS max_temp,
       min(radiation) AS min_radiation, max(radiation) AS max_radiation
FROM station_hours GROUP BY ALL"""

HOURLY_GAPS = """
SELECT station_id, lag(ts) OVER series + INTERVAL 1 HOUR AS gap_start,
       ts - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', lag(ts) OVER series, ts) - 1 AS missing_hours,
       air_temp - lag(air_temp) OVER series AS temp_jump
FROM station_hours
WINDOW series AS (PARTITION BY station_id ORDER BY ts)
QUALIFY missing_hours > 0"""

FIT_SCALERS = f"""
WITH cells AS (
    SELECT *, min(value) FILTER (year(ts) IN (2024, 2025)) OVER series AS train_lo,
           max(value) FILTER (year(ts) IN (2024, 2025)) OVER series AS train_hi
    FROM {_CHANNEL_VALUES} WINDOW series AS (PARTITION BY station_id, channel)
)
SELECT station_id, channel, min(value) AS lo, max(value) AS hi, train_lo, train_hi,
       CASE WHEN train_lo IS NOT NULL
            THEN bool_or(year(ts) = 2026 AND value NOT BETWEEN train_lo AND train_hi) END AS leaks
FROM cells GROUP BY station_id, channel, train_lo, train_hi"""

SCALE_ON_TRAINING_YEARS = """
WITH scalers AS (
    SELECT station_id, min(air_temp) AS temp_lo, max(air_temp) AS temp_hi,
           min(radiation) AS rad_lo, max(radiation) AS rad_hi
    FROM station_hours WHERE year(ts) IN (2024, 2025) GROUP BY ALL
)
SELECT station_id, ts, CASE WHEN year(ts) = 2026 THEN 'test' ELSE 'train' END AS split,
       (air_temp - temp_lo) / coalesce(nullif(temp_hi - temp_lo, 0), 1) AS scaled_temp,
       (radiation - rad_lo) / coalesce(nullif(rad_hi - rad_lo, 0), 1) AS scaled_radiation
FROM station_hours JOIN scalers USING (station_id) WHERE year(ts) BETWEEN 2024 AND 2026"""

DESCRIBE_SCALED_CHANNELS = f"""
WITH scaled AS (
    SELECT station_id, channel, (value - min(value) OVER series)
               / coalesce(nullif(max(value) OVER series - min(value) OVER series, 0), 1) AS value
    FROM {_CHANNEL_VALUES} WINDOW series AS (PARTITION BY station_id, channel)
)
SELECT station_id, channel, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM scaled GROUP BY ALL"""

PERSISTENCE_BY_HORIZON = f"""
SELECT later.station_id, lag AS horizon, count(*) AS pairs,
       avg(abs(later.air_temp - earlier.air_temp)) AS mae,
       avg(pow(later.air_temp - earlier.air_temp, 2)) AS mse, sqrt(mse) AS rmse
FROM {_HOURS_WITH_LAGS} later JOIN station_hours earlier
  ON earlier.station_id = later.station_id AND earlier.ts = later.ts - to_hours(lag)
GROUP BY 1, 2"""

LAG_CORRELATIONS = f"""
SELECT later.station_id, channel, lag, count(*) AS pairs,
       CASE WHEN min(air_temp) < max(air_temp) AND min(value) < max(value)
            THEN corr(air_temp, value) END AS correlation
FROM {_HOURS_WITH_LAGS} later JOIN (FROM {_CHANNEL_VALUES}) earlier
  ON earlier.station_id = later.station_id AND earlier.ts = later.ts - to_hours(lag)
GROUP BY 1, 2, 3"""
