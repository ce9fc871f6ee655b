"""DuckDB reference SQL for the comparison queries."""

from stationcast.plans.accuracy_sql import WITH_PAIRS, accuracy

ALIGN_FORECASTS = f"""{WITH_PAIRS}
SELECT station_id, ts, a.actual, a.prediction AS live, b.prediction AS noised, a.persistence
FROM pairs a JOIN pairs b USING (station_id, ts)
WHERE a.forecaster = 'live' AND b.forecaster = 'noised' AND a.persistence IS NOT NULL"""

BASELINE_REPORT = f"""{WITH_PAIRS}, means AS (
    SELECT station_id, forecaster, count(*) AS pairs, avg(abs_error) AS mae,
           avg(pow(abs_error, 2)) AS mse, avg(abs(persistence - actual)) AS naive_mae,
           avg(pow(persistence - actual, 2)) AS naive_mse
    FROM pairs WHERE persistence IS NOT NULL GROUP BY ALL
), metrics AS (
    SELECT station_id, forecaster, unnest(['mae', 'mse', 'rmse']) AS metric, pairs,
           unnest([mae, mse, sqrt(mse)]) AS model,
           unnest([naive_mae, naive_mse, sqrt(naive_mse)]) AS persistence
    FROM means
)
SELECT *, model - persistence AS difference FROM metrics"""

SKILL_BY_TEMPERATURE_CHANGE = f"""{WITH_PAIRS}
SELECT forecaster,
       CASE WHEN change >= 2 THEN '2+' WHEN change >= 1 THEN '1-2' WHEN change >= 0.5 THEN '0.5-1'
            ELSE '0-0.5' END AS band,
       count(*) AS pairs, avg(abs_error) AS model_mae, avg(change) AS persistence_mae,
       count(*) FILTER (abs_error < change) AS model_wins
FROM (SELECT *, abs(actual - persistence) AS change FROM pairs)
WHERE change IS NOT NULL GROUP BY ALL"""

ERROR_BY_RADIATION_CHANGE = f"""{WITH_PAIRS}, swings AS (
    SELECT pairs.*, abs(pairs.radiation - earlier.radiation) AS swing
    FROM pairs JOIN station_hours earlier
      ON earlier.station_id = pairs.station_id AND earlier.ts = pairs.ts - INTERVAL 1 HOUR
)
SELECT forecaster, period,
       CASE WHEN swing >= 150 THEN '150+' WHEN swing >= 50 THEN '50-150'
            WHEN swing >= 10 THEN '10-50'
            ELSE '0-10' END AS band,
       count(*) AS pairs, avg(abs_error) AS mae, {accuracy()} AS accuracy
FROM swings GROUP BY ALL"""

SHADOW_VERSUS_LIVE = f"""{WITH_PAIRS}
SELECT station_id, count(*) AS hours, avg(a.abs_error) AS live_mae, avg(b.abs_error) AS shadow_mae,
       count(*) FILTER (a.abs_error < b.abs_error) AS live_wins,
       count(*) FILTER (a.abs_error > b.abs_error) AS shadow_wins,
       hours - live_wins - shadow_wins AS ties
FROM pairs a JOIN pairs b USING (station_id, ts)
WHERE a.forecaster = 'live' AND b.forecaster = 'shadow' GROUP BY station_id"""
