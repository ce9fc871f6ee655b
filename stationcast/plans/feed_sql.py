"""DuckDB reference SQL for the feed queries."""

# Shared CTEs: `messages` maps NaN to NULL; `kept` is the first message per station and timestamp.
WITH_FIRST_MESSAGES = """
WITH messages AS (
    SELECT reading_id, station_id, ts, received_at, received_at > ts + INTERVAL 1 HOUR AS late,
           if(isnan(air_temp), NULL, air_temp) AS air_temp,
           if(isnan(radiation), NULL, radiation) AS radiation,
           if(isnan(humidity), NULL, humidity) AS humidity,
           if(isnan(wind_speed), NULL, wind_speed) AS wind_speed,
           if(isnan(pressure), NULL, pressure) AS pressure
    FROM readings
), kept AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id) = 1
), hourly AS (
    SELECT station_id, date_trunc('hour', ts) AS ts, avg(air_temp) AS air_temp,
           greatest(avg(radiation), 0) AS radiation, count(air_temp) AS temp_values,
           count(radiation) AS radiation_values, bool_or(late) AS any_late
    FROM kept GROUP BY 1, 2 HAVING temp_values > 0 AND radiation_values > 0
)"""

PREPROCESS_READING_FEED = f"""{WITH_FIRST_MESSAGES}
SELECT station_id, ts, air_temp, radiation FROM hourly"""

MERGE_LATE_READINGS = f"""{WITH_FIRST_MESSAGES}, punctual AS (
    SELECT * FROM messages WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id) = 1
), first_hours AS (
    SELECT station_id, date_trunc('hour', ts) AS ts, true AS existed
    FROM punctual GROUP BY 1, 2 HAVING count(air_temp) > 0 AND count(radiation) > 0
)
SELECT station_id, ts, air_temp, radiation,
       CASE WHEN existed IS NULL THEN 'insert' WHEN any_late THEN 'update' ELSE 'keep' END AS action
FROM hourly LEFT JOIN first_hours USING (station_id, ts)"""

HOURLY_REVISIONS_BY_DELAY = f"""{WITH_FIRST_MESSAGES}, banded AS (
    SELECT *, CASE WHEN received_at >= ts + INTERVAL 7 DAY THEN 10080
                   WHEN received_at >= ts + INTERVAL 1 DAY THEN 1440
                   WHEN received_at >= ts + INTERVAL 1 HOUR THEN 60 ELSE 0 END AS band
    FROM messages
), known AS (
    SELECT * FROM banded JOIN (SELECT DISTINCT band AS minutes_late FROM banded)
        ON band <= minutes_late
    QUALIFY row_number() OVER (PARTITION BY minutes_late, station_id, ts ORDER BY reading_id) = 1
), states AS (
    SELECT station_id, minutes_late, date_trunc('hour', ts) AS hour,
           bool_or(band = minutes_late) AS touched,
           count(air_temp) > 0 AND count(radiation) > 0 AS has,
           lag(has, 1, false) OVER (PARTITION BY station_id, hour ORDER BY minutes_late) AS had
    FROM known GROUP BY 1, 2, 3
)
SELECT station_id, minutes_late, count(*) FILTER (NOT had) AS inserted,
       count(*) FILTER (had AND has) AS revised, count(*) FILTER (NOT has) AS removed
FROM states WHERE touched AND (had OR has) GROUP BY ALL"""

DEDUPE_READINGS = f"""{WITH_FIRST_MESSAGES}, repeats AS (
    SELECT station_id, ts, count(*) AS copies, count(DISTINCT [air_temp, radiation]) > 1 AS conflict
    FROM messages GROUP BY ALL
)
SELECT station_id, ts, reading_id, air_temp, radiation, copies, conflict
FROM kept JOIN repeats USING (station_id, ts)"""

CLEANING_LOSSES = f"""{WITH_FIRST_MESSAGES}
SELECT station_id,
       (SELECT count(*) FROM readings r WHERE r.station_id = kept.station_id) AS raw_rows,
       (SELECT count(*) FROM readings r WHERE r.station_id = kept.station_id) - count(*)
           AS duplicate_rows,
       count(*) FILTER (air_temp IS NULL) AS missing_temp,
       count(*) FILTER (radiation IS NULL) AS missing_radiation,
       count(*) FILTER (radiation < 0) AS negative_radiation,
       (SELECT count(*) FROM hourly h WHERE h.station_id = kept.station_id) AS hours_kept,
       count(DISTINCT date_trunc('hour', ts))
           - (SELECT count(*) FROM hourly h WHERE h.station_id = kept.station_id) AS hours_dropped
FROM kept GROUP BY station_id"""

DAILY_CHANNEL_MEANS = f"""{WITH_FIRST_MESSAGES}
SELECT station_id, ts::DATE AS date, channel, count(*) AS n, avg(value) AS mean,
       min(value) AS min_value, max(value) AS max_value
FROM kept UNPIVOT (value FOR channel IN (air_temp, radiation, humidity, wind_speed, pressure))
GROUP BY ALL"""

NATIVE_RATE_WINDOWS = f"""{WITH_FIRST_MESSAGES}, complete AS (
    SELECT *, CASE WHEN year(ts) = 2026 THEN 'test' ELSE 'train' END AS split FROM kept
    WHERE air_temp IS NOT NULL AND radiation IS NOT NULL AND year(ts) BETWEEN 2024 AND 2026
)
SELECT station_id, ts, split, min(ts) OVER inputs AS first_ts,
       flatten(list([air_temp, radiation]) OVER inputs) AS features, air_temp AS y
FROM complete
WINDOW inputs AS (
    PARTITION BY station_id, split ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER inputs = 24"""
