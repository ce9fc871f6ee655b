"""Validate and parse the text of logger files.

One malformed line invalidates the whole file. Lines are therefore parsed as an array within the
file's row, which produces the validation status and the readings in one pass without a shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.logger_text import (
    clean_column_names,
    extract_numeric_fields,
    normalize_lines,
)
from stationcast.settings import CHANNELS, LOGGER_FORMAT, LoggerFormat

# Logger columns that do not contain measurements.
METADATA_COLUMNS = ("TIMESTAMP", "RECORD", "NOTE")

STATUS_OK = "ok"

# File validation statuses in order of precedence. The first that applies is reported.
STATUSES = (
    "unknown_station",
    "unreadable",
    "missing_column",
    "bad_timestamp",
    "bad_number",
    STATUS_OK,
)

_LINES_SQL = """array_compact(transform(
    transform(reduced, line -> split(line, ',')),
    (fields, index) -> IF(index >= {header_lines} AND size(fields) > 1, struct(
        index + 1L AS line_no, try_cast(fields[0] AS TIMESTAMP_NTZ) AS ts, {values}), NULL)))"""

# The one-element array makes Spark split the content once per file rather than once per line.
_LINES_WITH_TEXT_SQL = (
    rf"transform(array(split(content, '\n')), texts -> {_LINES_SQL})[0]"
)

# Values that overflow a double are parsed as infinity.
_FIRST_ERROR_EXPRS = (
    "get(filter(lines, line -> line.ts IS NULL), 0).line_no AS bad_timestamp",
    """get(filter(lines, line -> line.junk
        OR greatest(abs(line.air_temp), abs(line.radiation)) = double('inf')), 0).line_no
        AS bad_number""",
)

# Emitting the status from a generator blocks predicate pushdown of later filters on it, which
# would otherwise re-evaluate the parsing expressions.
_STATUS_SQL = f"""inline(array(CASE
    WHEN station_id IS NULL THEN ('unknown_station' AS status, bigint(NULL) AS first_bad_line)
    WHEN content IS NULL THEN ('unreadable' AS status, bigint(NULL) AS first_bad_line)
    WHEN exists(slice(places, 1, {1 + len(CHANNELS)}), place -> place IS NULL)
        THEN ('missing_column' AS status, bigint(NULL) AS first_bad_line)
    WHEN bad_timestamp IS NOT NULL THEN ('bad_timestamp' AS status, bad_timestamp AS first_bad_line)
    WHEN bad_number IS NOT NULL THEN ('bad_number' AS status, bad_number AS first_bad_line)
    ELSE ('{STATUS_OK}' AS status, bigint(NULL) AS first_bad_line) END))"""


class NoDataFilesError(FileNotFoundError):
    """Raised when no data files are found, usually because the wrong directory was given."""

    def __init__(self, location: str, logger_format: LoggerFormat = LOGGER_FORMAT):
        super().__init__(f"no file in {location} matches {logger_format.pattern}")


def data_files(
    files_df: DataFrame, logger_format: LoggerFormat = LOGGER_FORMAT
) -> DataFrame:
    """Keep files whose `path`, relative to the station directory, matches the data file glob."""
    pattern = (
        re.escape(logger_format.pattern)
        .replace(r"\*\*", "(?s:.*)")
        .replace(r"\*", "[^/]*")
    )
    return files_df.filter(F.col("path").rlike(rf"^{pattern}\z"))


def header_line(line_no: int) -> Column:
    """Return a header line (1-based) of `content`, or null if the file is too short."""
    return F.get(F.split("content", "\n", line_no + 1), line_no - 1)


def parse_files(
    files_df: DataFrame,
    logger_format: LoggerFormat = LOGGER_FORMAT,
    with_text: bool = False,
) -> DataFrame:
    """Parse each file's `content`, adding column `names`, data `lines` and validation results.

    The validation columns are `status` (one of `STATUSES`), `first_bad_line` and `data_lines`.
    Only invalid files keep their `content`. `with_text` adds each line's raw `text` so that
    additional columns can be extracted.
    """

    def find_column_index(aliases: Sequence[str]) -> Column:
        positions = [F.nullifzero(F.array_position("names", name)) for name in aliases]
        return F.coalesce(*positions) - 1

    ts_index, *value_indices = (
        F.zeroifnull(F.col("places")[i]) for i in range(len(logger_format.columns))
    )
    normalized = normalize_lines(
        F.col("content"),
        ts_index,
        value_indices,
        logger_format.missing_tokens,
        len(CHANNELS),
    )
    return (
        files_df.withColumn(
            "names", clean_column_names(header_line(logger_format.names_line))
        )
        .withColumn("places", F.array(*map(find_column_index, logger_format.columns)))
        .withColumn("reduced", F.split(normalized, "\n"))
        .withColumn("lines", _typed_lines(logger_format, with_text))
        .selectExpr("*", *_FIRST_ERROR_EXPRS)
        .selectExpr(
            *files_df.columns,
            "names",
            "lines",
            "bigint(size(lines)) AS data_lines",
            _STATUS_SQL,
        )
        .withColumn("content", F.expr(f"IF(status = '{STATUS_OK}', NULL, content)"))
    )


def explode_valid_lines(
    parsed_df: DataFrame, values: Sequence[str] = CHANNELS, also: Sequence[str] = ()
) -> DataFrame:
    """Explode valid files into one row per data line, keeping the source and `also` columns."""
    file_cols = ["station_id", "path", *also]
    lines_df = parsed_df.select(
        *file_cols, F.inline(F.when(F.col("status") == STATUS_OK, F.col("lines")))
    )
    return lines_df.select(*file_cols, "line_no", "ts", *values)


def unpivot_measurements(lines_df: DataFrame) -> DataFrame:
    """Unpivot lines with `text` and `names` into a (`channel`, `value`) row per finite number."""
    fields = F.arrays_zip(
        F.col("names").alias("channel"),
        extract_numeric_fields(F.col("text")).alias("value"),
    )
    unpivoted_df = lines_df.select("station_id", "ts", F.inline(fields))
    measurements_df = unpivoted_df.filter(
        ~F.col("channel").isin(*METADATA_COLUMNS) & (F.col("value") != "")
    )
    numeric_value = F.col("value").try_cast("double")
    return measurements_df.withColumn("value", numeric_value).filter(
        F.abs("value") < float("inf")
    )


def select_invalid_files(parsed_df: DataFrame) -> DataFrame:
    """Return a quarantine record per invalid file, with its raw content and failure reason."""
    invalid_df = parsed_df.filter(F.col("status") != STATUS_OK)
    return invalid_df.select(
        "station_id", "path", "status", "first_bad_line", "content"
    )


def _typed_lines(logger_format: LoggerFormat, with_text: bool) -> Column:
    field_exprs = []
    for field_idx, channel in enumerate(logger_format.channels, 1):
        value_sql = f"double(nullif(fields[{field_idx}], ''))"
        if channel not in CHANNELS:
            is_valid_sql = (
                f"places[{field_idx}] IS NOT NULL AND abs({value_sql}) < double('inf')"
            )
            value_sql = f"IF({is_valid_sql}, {value_sql}, NULL)"
        field_exprs.append(f"{value_sql} AS {channel}")
    field_exprs.append(f"fields[{len(field_exprs) + 1}] != '' AS junk")
    if with_text:
        field_exprs.append("texts[index] AS text")
    sql_template = _LINES_WITH_TEXT_SQL if with_text else _LINES_SQL
    return F.expr(
        sql_template.format(
            header_lines=logger_format.header_lines, values=", ".join(field_exprs)
        )
    )
