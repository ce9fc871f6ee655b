"""DuckDB SQL equivalents of the sliding window queries."""


def scaled(value: str, prefix: str) -> str:
    """Return SQL that min-max scales `value` using the bounds `<prefix>_lo` and `<prefix>_hi`."""
    return (
        f"({value} - {prefix}_lo) / coalesce(nullif({prefix}_hi - {prefix}_lo, 0), 1)"
    )


# Scale a row's `temps` and `radiations` lists and interleave them into a feature vector.
SCALED_INPUTS = f"""flatten(list_transform(list_zip(temps, radiations),
    lambda step: [{scaled("step[1]", "temp")}, {scaled("step[2]", "rad")}]))"""

# Common table expressions for all labeled `windows` and the per-station `scalers`.
WITH_WINDOWS = """
WITH split_hours AS (
    SELECT *, CASE WHEN year(ts) = 2026 THEN 'test' ELSE 'train' END AS split
    FROM station_hours WHERE year(ts) BETWEEN 2024 AND 2026
), windows AS (
    SELECT station_id, ts, split, air_temp AS actual,
           min(ts) OVER inputs AS first_ts, max(ts) OVER inputs AS last_ts,
           list(air_temp) OVER inputs AS temps, list(radiation) OVER inputs AS radiations
    FROM split_hours
    WINDOW inputs AS (
        PARTITION BY station_id, split ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER inputs = 24
), scalers AS (
    SELECT station_id, min(air_temp) AS temp_lo, max(air_temp) AS temp_hi,
           min(radiation) AS rad_lo, max(radiation) AS rad_hi
    FROM station_hours GROUP BY ALL
)"""

PREPARE_TRAINING_WINDOWS = f"""{WITH_WINDOWS}
SELECT station_id, ts, split, {SCALED_INPUTS} AS features, {scaled("actual", "temp")} AS y
FROM windows JOIN scalers USING (station_id)"""

SPLIT_COUNTS = f"""{WITH_WINDOWS}
SELECT station_id, split, count(*) AS hours, count(actual) AS windows,
       count(*) FILTER (ts = first_ts + INTERVAL 24 HOURS) AS gap_free_windows,
       (count(actual) + 31) // 32 AS batches
FROM split_hours LEFT JOIN windows USING (station_id, split, ts) GROUP BY ALL"""

GAP_FREE_WINDOWS = f"""{WITH_WINDOWS}
SELECT station_id, ts, split, temps, radiations, actual AS y
FROM windows WHERE ts = first_ts + INTERVAL 24 HOURS"""

WINDOW_MOMENTS = f"""{WITH_WINDOWS}, cells AS (
    SELECT station_id, {scaled("unnest(temps)", "temp")} AS air_temp,
           {scaled("unnest(radiations)", "rad")} AS radiation
    FROM windows JOIN scalers USING (station_id) WHERE split = 'test'
)
SELECT station_id, channel, count(*) AS cells, avg(value) AS mean, stddev_pop(value) AS std
FROM cells UNPIVOT (value FOR channel IN (air_temp, radiation)) GROUP BY ALL"""

PERSISTENCE_FORECAST = f"""{WITH_WINDOWS}
SELECT station_id, ts, actual, temps[24] AS prediction, date_diff('hour', last_ts, ts) AS age_hours,
       abs(prediction - actual) AS abs_error
FROM windows WHERE split = 'test'"""
