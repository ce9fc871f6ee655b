"""DuckDB reference SQL for the logger file queries."""

from stationcast.plans.feed_sql import WITH_FIRST_MESSAGES


def _fields(line: str) -> str:
    return rf"""list_transform(
        regexp_extract_all({line} || ',', '((?:[^,"]|"[^"]*")*),', 1),
        lambda field: regexp_replace(
            replace(regexp_replace(field, '^\s*"(.*)"\s*$', '\1'), '""', '"'),
            '^\s+|\s+$', '', 'g'))"""


def _parse_number_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


_MISSING_TOKENS_SQL = "('', 'NAN', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null', 'None')"

_WITH_FILES = rf"""
WITH data_files AS (
    SELECT *, string_split(content, chr(10)) AS texts
    FROM logger_files
    WHERE regexp_full_match(path, 'data/[^/]*/[^/]*/[^/]*msgg10m\.dat')
), headers AS (
    SELECT station_id, path, delivered_at, regexp_matches(texts[2], '\S') AS has_names,
           {_fields("texts[2]")} AS names, {_fields("texts[3]")} AS units
    FROM data_files
), all_lines AS (
    SELECT station_id, path, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
    FROM data_files
), data_lines AS (
    SELECT station_id, path, line_no, {_fields("text")} AS fields
    FROM all_lines
    WHERE line_no >= 5 AND regexp_matches(text, '\S')
), picked AS (
    SELECT *, fields[list_position(names, 'TIMESTAMP')] AS time_text,
           fields[list_position(names, 'AirTC_2_Avg')] AS temp_text,
           fields[list_position(names, 'SWUpper_Avg')] AS rad_text
    FROM data_lines JOIN headers USING (station_id, path)
), typed AS (
    SELECT *,
           CASE WHEN strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text
                THEN try_cast(time_text AS TIMESTAMP) END AS ts,
           {_parse_number_sql("temp_text")} AS air_temp, {_parse_number_sql("rad_text")} AS radiation
    FROM picked
), faults AS (
    SELECT station_id, path, count(*) AS data_lines,
           min(line_no) FILTER (ts IS NULL) AS bad_time,
           min(line_no) FILTER (air_temp IS NULL AND temp_text NOT IN {_MISSING_TOKENS_SQL}
                                OR radiation IS NULL AND rad_text NOT IN {_MISSING_TOKENS_SQL}) AS bad_value
    FROM typed GROUP BY ALL
), verdicts AS (
    SELECT station_id, path, coalesce(data_lines, 0) AS data_lines,
           CASE WHEN names IS NULL
                  OR NOT list_has_all(names, ['TIMESTAMP', 'AirTC_2_Avg', 'SWUpper_Avg'])
                THEN 'missing_column'
                WHEN bad_time IS NOT NULL THEN 'bad_timestamp'
                WHEN bad_value IS NOT NULL THEN 'bad_number'
                ELSE 'ok' END AS status,
           CASE status WHEN 'bad_timestamp' THEN bad_time WHEN 'bad_number' THEN bad_value END
               AS first_bad_line
    FROM headers LEFT JOIN faults USING (station_id, path)
), sound AS (
    SELECT typed.* FROM typed JOIN verdicts USING (station_id, path) WHERE status = 'ok'
), kept AS (
    SELECT * FROM sound
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY path, line_no) = 1
), hourly AS (
    SELECT station_id, date_trunc('hour', ts) AS ts, avg(air_temp) AS air_temp,
           greatest(avg(radiation), 0) AS radiation, count(*) AS lines,
           max(delivered_at) AS last_delivered_at
    FROM kept GROUP BY 1, 2 HAVING count(air_temp) > 0 AND count(radiation) > 0
)"""

PREPROCESS_LOGGER_FILES = (
    f"{_WITH_FILES} SELECT station_id, ts, air_temp, radiation FROM hourly"
)

UPSERT_HOURLY_FROM_FILES = f"{_WITH_FILES} SELECT * FROM hourly"

LAND_LOGGER_READINGS = f"""{_WITH_FILES}
SELECT station_id, path, line_no, ts, air_temp, radiation FROM sound"""

VALIDATE_LOGGER_FILES = f"{_WITH_FILES} SELECT * FROM verdicts"

LOGGER_FOLDER_COVERAGE = f"""{_WITH_FILES}
SELECT station_id, path, status, first_bad_line, data_lines, max(line_no) AS last_line,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM verdicts LEFT JOIN sound USING (station_id, path) GROUP BY ALL"""

LOGGER_FILE_MANIFEST = f"""{_WITH_FILES}
SELECT station_id, path, row_number() OVER (PARTITION BY station_id ORDER BY path) AS position,
       strlen(content) AS size_bytes, count(*) OVER (PARTITION BY station_id) AS station_files
FROM data_files"""

LOGGER_COLUMN_CATALOG = f"""{_WITH_FILES}, used AS (
    SELECT *, count(*) OVER (PARTITION BY station_id) AS station_files FROM headers WHERE has_names
), places AS (
    SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM used
)
SELECT station_id, column_name, count(*) AS files, station_files,
       min(place)::INT AS min_position, max(place)::INT AS max_position,
       list_sort(list_distinct(list(nullif(units[place], '')))) AS units
FROM places GROUP BY station_id, column_name, station_files"""

HOURLY_ALL_LOGGER_CHANNELS = f"""{_WITH_FILES}, cells AS (
    SELECT station_id, ts, unnest(names) AS channel, unnest(fields) AS text FROM kept
), numbers AS (
    SELECT *, {_parse_number_sql("text")} AS value FROM cells
    WHERE channel NOT IN ('TIMESTAMP', 'RECORD', 'NOTE')
)
SELECT station_id, date_trunc('hour', ts) AS ts, channel, count(*) AS n, avg(value) AS mean
FROM numbers WHERE value IS NOT NULL GROUP BY 1, 2, 3"""

UNION_READING_SOURCES = f"""{_WITH_FILES}
SELECT 'file' AS source, station_id, ts, air_temp, radiation FROM sound
UNION ALL
SELECT 'feed', station_id, ts,
       if(isnan(air_temp), NULL, air_temp), if(isnan(radiation), NULL, radiation)
FROM readings"""

LOGGER_FILE_CONTRIBUTIONS = f"""{_WITH_FILES}
SELECT station_id, path, count(*) AS data_lines, count(winner.ts) AS kept,
       count(*) FILTER (winner.ts IS NULL) AS displaced
FROM sound LEFT JOIN kept winner USING (station_id, path, line_no) GROUP BY ALL"""

# Hourly training data for `study_with_extra_channels`.
HOURS_WITH_HUMIDITY = f"""{_WITH_FILES}, both_sources AS (
    SELECT 'file' AS source, station_id, ts, air_temp, radiation,
           {_parse_number_sql("fields[list_position(names, 'RH_Avg')]")} AS humidity
    FROM kept
    UNION ALL
    ({WITH_FIRST_MESSAGES} SELECT 'feed', station_id, ts, air_temp, radiation, humidity FROM kept)
)
SELECT source, station_id, date_trunc('hour', ts) AS ts, avg(air_temp) AS air_temp,
       greatest(avg(radiation), 0) AS radiation, avg(humidity) AS humidity
FROM both_sources GROUP BY 1, 2, 3
HAVING least(count(air_temp), count(radiation), count(humidity)) > 0"""
