"""DuckDB SQL reference implementations of the accuracy queries."""


def accuracy(threshold: str = "0.5") -> str:
    """Build SQL for the percentage of rows with `abs_error` below `threshold`, rounded half to even."""
    return f"round_even(1e4 * count(*) FILTER (abs_error < {threshold}) / count(*), 0) / 100"


ERROR_METRICS = """avg(abs_error) AS mae, avg(abs_error * abs_error) AS mse,
       sqrt(avg(abs_error * abs_error)) AS rmse"""

SCORECARD_MEASURES = f"""{ERROR_METRICS}, max(abs_error) AS max_error,
       count(*) FILTER (abs_error < 0.5) AS good_pred, count(*) AS number_pred,
       {accuracy()} AS accuracy"""

# The `pairs` CTE joins each deduplicated forecast to its measurement.
WITH_PAIRS = """
WITH measured AS (
    SELECT *, lag(air_temp) OVER (PARTITION BY station_id ORDER BY ts) AS persistence
    FROM station_hours
), pairs AS (
    SELECT station_id, forecaster, ts, air_temp AS actual, prediction, persistence, radiation,
           abs(prediction - air_temp) AS abs_error, ts::DATE AS date,
           CASE WHEN hour(ts) BETWEEN 7 AND 19 THEN 'day' ELSE 'night' END AS period
    FROM (SELECT DISTINCT * FROM forecasts) JOIN measured USING (station_id, ts)
    WHERE prediction IS NOT NULL
)"""

_WITH_DAYS = f"""{WITH_PAIRS}, daily AS (
    SELECT station_id, forecaster, date, {SCORECARD_MEASURES} FROM pairs GROUP BY ALL
), extremes AS (
    SELECT station_id, forecaster, 'best' AS kind,
           row_number() OVER (PARTITION BY station_id, forecaster ORDER BY accuracy DESC, date)::INT
               AS rank,
           * EXCLUDE (station_id, forecaster)
    FROM daily QUALIFY rank <= 3
    UNION ALL
    SELECT station_id, forecaster, 'worst',
           row_number() OVER (PARTITION BY station_id, forecaster ORDER BY accuracy, date)::INT
               AS rank,
           * EXCLUDE (station_id, forecaster)
    FROM daily QUALIFY rank <= 3
)"""

FORECAST_RESIDUALS = f"""{WITH_PAIRS}
SELECT station_id, forecaster, ts, actual, prediction, abs_error, date, hour(ts)::INT AS hour,
       month(ts)::INT AS month, monthname(ts) AS month_name, period
FROM pairs"""

OVERALL_SCORECARD = f"""{WITH_PAIRS}
SELECT station_id, forecaster, {SCORECARD_MEASURES} FROM pairs GROUP BY ALL"""

DAILY_SCORECARD = f"{_WITH_DAYS} SELECT * FROM daily"

DAY_NIGHT_SCORECARD = f"""{WITH_PAIRS}
SELECT station_id, forecaster, period, {SCORECARD_MEASURES} FROM pairs GROUP BY ALL"""

BEST_AND_WORST_DAYS = f"{_WITH_DAYS} SELECT * FROM extremes"

DRILL_DOWN_DAYS = f"""{_WITH_DAYS}
SELECT station_id, forecaster, kind, ts, rank, actual, prediction, mae AS day_mae,
       accuracy AS day_accuracy
FROM pairs JOIN extremes USING (station_id, forecaster, date)"""

MONTHLY_ACCURACY_HISTOGRAM = f"""{_WITH_DAYS}
SELECT station_id, forecaster, month(date)::INT AS month, bin,
       printf('%d-%d%%', 10 * bin - 10, 10 * bin) AS bin_label,
       count(*) FILTER (accuracy > 10 * bin - 10 AND accuracy <= 10 * bin) AS days
FROM (SELECT *, unnest(range(1, 11))::INT AS bin FROM daily) GROUP BY ALL"""

MONTHLY_ACCURACY_QUARTILES = f"""{_WITH_DAYS}
SELECT station_id, forecaster, month(date)::INT AS month, count(*) AS days,
       quantile_cont(accuracy, 0.25) AS p25, quantile_cont(accuracy, 0.5) AS p50,
       quantile_cont(accuracy, 0.75) AS p75
FROM daily GROUP BY ALL"""

FORECAST_PREVIEW = f"""{WITH_PAIRS}
SELECT station_id, forecaster,
       row_number() OVER (PARTITION BY station_id, forecaster ORDER BY ts)::INT AS position,
       ts, actual, prediction
FROM pairs QUALIFY position <= 120"""

ACCURACY_BY_THRESHOLD = f"""{WITH_PAIRS}
SELECT station_id, forecaster, threshold, count(*) FILTER (abs_error < threshold) AS good_pred,
       count(*) AS number_pred, {accuracy("threshold")} AS accuracy
FROM (SELECT *, unnest([0.25, 0.5, 1, 2])::DOUBLE AS threshold FROM pairs) GROUP BY ALL"""

ERROR_BY_MONTH_AND_HOUR = f"""{WITH_PAIRS}
SELECT forecaster, month(ts)::INT AS month, hour(ts)::INT AS hour, count(*) AS pairs,
       count(DISTINCT station_id) AS stations, avg(prediction - actual) AS bias, {ERROR_METRICS}
FROM pairs GROUP BY ALL"""

_POOLED_METRICS = f"count(*) AS pairs, {ERROR_METRICS}, {accuracy()} AS accuracy FROM owned GROUP BY ALL"

PROVIDER_ROLLUP_SCORECARD = f"""{WITH_PAIRS}, owned AS (
    SELECT pairs.*, coalesce(nullif(lower(trim(provider, ' ')), ''), 'unknown') AS provider
    FROM pairs LEFT JOIN stations USING (station_id)
)
SELECT forecaster, 'station' AS level, provider, station_id, {_POOLED_METRICS}
UNION ALL SELECT forecaster, 'provider', provider, NULL, {_POOLED_METRICS}
UNION ALL SELECT forecaster, 'fleet', NULL, NULL, {_POOLED_METRICS}"""

FORECAST_COVERAGE = """
WITH log AS (SELECT DISTINCT * FROM forecasts), counted AS (
    SELECT station_id, forecaster, count(*) AS logged,
           count(*) FILTER (prediction IS NULL) AS failed,
           count(prediction + air_temp) AS scored,
           count(prediction) FILTER (air_temp IS NULL) AS unmeasured,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM log LEFT JOIN station_hours USING (station_id, ts) GROUP BY ALL
), skipped AS (
    SELECT station_id, forecaster, count(*) AS unforecast
    FROM counted JOIN station_hours USING (station_id)
    ANTI JOIN log USING (station_id, forecaster, ts)
    WHERE ts BETWEEN first_ts AND last_ts GROUP BY ALL
)
SELECT station_id, forecaster, logged, failed, scored, unmeasured,
       coalesce(unforecast, 0) AS unforecast
FROM counted LEFT JOIN skipped USING (station_id, forecaster)"""
