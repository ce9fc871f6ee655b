"""DuckDB reference SQL for the scoring queries."""

from stationcast.plans.accuracy_sql import ERROR_METRICS, SCORECARD_MEASURES
from stationcast.plans.windows_sql import SCALED_INPUTS, WITH_WINDOWS, scaled


def forecast(relation: str) -> str:
    """Build a subquery that adds `prediction` to rows holding `temps`, `radiations` and a model."""
    return f"""(
    WITH inputs AS (SELECT *, {SCALED_INPUTS} AS x FROM {relation}),
    hidden1 AS (SELECT *, list_transform(w1,
        lambda unit, i: greatest(list_dot_product(unit, x) + b1[i], 0)) AS h1 FROM inputs),
    hidden2 AS (SELECT *, list_transform(w2,
        lambda unit, i: greatest(list_dot_product(unit, h1) + b2[i], 0)) AS h2 FROM hidden1)
    SELECT * EXCLUDE (w1, w2, w3, b1, b2, b3, x, h1, h2),
           list_dot_product(w3[1], h2) + b3[1] AS scaled_prediction,
           scaled_prediction * coalesce(nullif(temp_hi - temp_lo, 0), 1) + temp_lo AS prediction
    FROM hidden2)"""


_WITH_MODELS = f"""{WITH_WINDOWS}, own AS (
    SELECT * EXCLUDE (saved_at) FROM station_models
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY saved_at DESC, model_id DESC) = 1
), current_model AS (
    SELECT * EXCLUDE (model_name, saved_at) FROM shared_models WHERE model_name = 'current'
), serving AS (
    SELECT * FROM own
    UNION ALL BY NAME
    SELECT * FROM (SELECT station_id FROM scalers ANTI JOIN own USING (station_id)), current_model
), held_out AS (SELECT * FROM windows WHERE split = 'test')"""

SCORE_SHARED_MODEL = f"""{_WITH_MODELS}
SELECT station_id, ts, actual, scaled_prediction, prediction
FROM {forecast("held_out, current_model")}"""

SCORE_STATION_MODELS = f"""{_WITH_MODELS}
SELECT station_id, ts, actual, model_id, prediction
FROM {forecast("held_out JOIN serving USING (station_id)")}"""

EVALUATE_STORED_MODEL = f"""{_WITH_MODELS}, errors AS (
    SELECT station_id, abs(prediction - actual) AS abs_error,
           unnest(['all', 'period', 'date']) AS level,
           unnest(['all', CASE WHEN hour(ts) BETWEEN 7 AND 19 THEN 'day' ELSE 'night' END,
                   strftime(ts, '%Y-%m-%d')]) AS bucket
    FROM {forecast("held_out, current_model")}
)
SELECT station_id, level, bucket, {SCORECARD_MEASURES} FROM errors GROUP BY ALL"""

RANK_SHARED_MODELS = f"""{_WITH_MODELS}, errors AS (
    SELECT station_id, model_name, abs(prediction - actual) AS abs_error
    FROM {forecast("held_out, shared_models")}
), scores AS (
    SELECT station_id, model_name, count(*) AS windows, {ERROR_METRICS} FROM errors GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY mae, model_name)::INT AS rank
FROM scores"""

PUBLISH_NEXT_HOUR_FORECASTS = f"""{_WITH_MODELS}, latest AS (
    SELECT * FROM station_hours
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) <= 24
), last_windows AS (
    SELECT station_id, max(ts) + INTERVAL 1 HOUR AS coming,
           max(ts) = min(ts) + INTERVAL 23 HOURS AS gap_free,
           list(air_temp ORDER BY ts) AS temps, list(radiation ORDER BY ts) AS radiations
    FROM latest GROUP BY station_id HAVING count(*) = 24
)
SELECT station_id, coming AS ts, model_id, prediction, gap_free
FROM {forecast("last_windows JOIN serving USING (station_id)")}"""

INPUTS_OUTSIDE_MODEL_RANGE = f"""{_WITH_MODELS}, cells AS (
    SELECT station_id, date_trunc('month', ts)::DATE AS month_start,
           unnest(['air_temp', 'radiation']) AS channel, unnest([air_temp, radiation]) AS value,
           unnest([temp_lo, rad_lo]) AS own_lo, unnest([temp_hi, rad_hi]) AS own_hi
    FROM station_hours JOIN serving USING (station_id)
)
SELECT station_id, month_start, channel, count(*) AS hours,
       count(*) FILTER (value < own_lo) AS below, count(*) FILTER (value > own_hi) AS above,
       min({scaled("value", "own")}) AS min_scaled, max({scaled("value", "own")}) AS max_scaled
FROM cells GROUP BY ALL"""

SCALED_AND_DEGREE_ERRORS = f"""{_WITH_MODELS}, errors AS (
    SELECT station_id, model_id, unnest(['scaled', 'degrees']) AS unit,
           abs(unnest([scaled_prediction - {scaled("actual", "temp")}, prediction - actual]))
               AS abs_error
    FROM {forecast("held_out JOIN serving USING (station_id)")}
)
SELECT station_id, model_id, unit, count(*) AS windows, {ERROR_METRICS} FROM errors GROUP BY ALL"""

ERROR_BY_WINDOW_GAP = f"""{_WITH_MODELS}, errors AS (
    SELECT *, abs(prediction - actual) AS abs_error FROM {forecast("held_out, current_model")}
)
SELECT station_id,
       CASE WHEN date_diff('hour', first_ts, ts) = 24 THEN 'none'
            WHEN date_diff('hour', last_ts, ts) = 1 THEN 'in_inputs' ELSE 'before_label' END AS gap,
       count(*) AS windows, {ERROR_METRICS}, avg(abs(temps[24] - actual)) AS persistence_mae
FROM errors GROUP BY ALL"""
