"""Read and write hourly series as CSV in two layouts.

The partitioned layout is for end users and has one file per station under `station_id=<id>`. The
fleet layout is for passing data between jobs: files are unordered and start with a `station_id`
column, so no task has to hold or write an entire station. A file with neither a station partition
nor a station column is treated as single-station input.

Series with other keys or channels use the same layouts. Keys other than `station_id` are strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.ordering import with_position
from stationcast.operators.partitioning import task_count
from stationcast.settings import (
    CHANNELS,
    LOGGER_COLUMN_NAMES,
    SINGLE_STATION_ID,
    SERIES,
    STATION_KEYS,
    Series,
)
from stationcast.sources.folders import get_overwrite_writer

_CSV_OPTIONS = {
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sort_series(hours: DataFrame, series: Series = SERIES) -> DataFrame:
    """Repartition by series key and sort each series by ascending timestamp.

    Each file is written by a single task, but the sort spills to disk and the writer streams rows,
    so series length is not limited by memory.
    """
    partitioned_df = hours.repartition(task_count(hours.sparkSession), *series.keys)
    return partitioned_df.sortWithinPartitions(*series.keys, "ts")


def write_series_csv(hours: DataFrame, path: str, series: Series = SERIES) -> None:
    """Write one time-ordered CSV with a header per series, overwriting existing output."""
    output_df = sort_series(hours.select(*series.columns), series).withColumnsRenamed(
        LOGGER_COLUMN_NAMES
    )
    writer = get_overwrite_writer(output_df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=0
    )
    writer.partitionBy(*series.keys).csv(path)


def write_fleet_csv(hours: DataFrame, path: str, series: Series = SERIES) -> None:
    """Write all series with their key columns and no shuffle, overwriting existing output."""
    output_df = hours.select(*series.columns).withColumnsRenamed(LOGGER_COLUMN_NAMES)
    get_overwrite_writer(output_df, path).options(**_CSV_OPTIONS).csv(path)


def read_series_csv(
    spark: SparkSession, path: str, series: Series = SERIES, line_numbers: bool = False
) -> DataFrame:
    """Read either CSV layout, failing on a header mismatch, malformed line or missing value.

    Files containing only the standard channels must list them in the standard order. Otherwise,
    channels are selected by name and every file must have the same header as the first.

    If `line_numbers` is set, add each row's line number in its file as `line_no` (the header is 1).
    """
    key_fields = [
        f"{key} {'bigint' if key in STATION_KEYS else 'string'}" for key in series.keys
    ]
    header = "".join(row.value for row in spark.read.text(path).take(1))
    file_channels = header.partition(f"{LOGGER_COLUMN_NAMES['ts']},")[2].split(",")
    requested = [
        LOGGER_COLUMN_NAMES.get(channel, channel) for channel in series.channels
    ]
    is_standard = series.channels == CHANNELS and len(file_channels) == len(CHANNELS)
    channels = (
        file_channels
        if set(requested) <= set(file_channels) and not is_standard
        else requested
    )
    value_fields = [
        f"{LOGGER_COLUMN_NAMES['ts']} timestamp_ntz",
        *(f"`{name}` double" for name in channels),
    ]
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    df = reader.schema(", ".join(value_fields)).csv(path)
    if series.keys == STATION_KEYS and "station_id" in df.columns:
        df = df.withColumn("station_id", F.col("station_id").cast("bigint"))
    elif series.keys == STATION_KEYS and not header.startswith("station_id,"):
        df = df.withColumn("station_id", F.lit(SINGLE_STATION_ID).cast("bigint"))
    else:
        df = reader.schema(", ".join(key_fields + value_fields)).csv(path)
    validated_columns = [
        _require_value(column, series).alias(column) for column in series.columns
    ]
    if not line_numbers:
        return df.select(*validated_columns)
    with_metadata_df = df.select(
        *validated_columns,
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
    )
    file_keys = [*series.keys, "file_name"]
    numbered_df = with_position(
        with_metadata_df, file_keys, F.col("file_block_start"), "read_order"
    )
    return numbered_df.select(*series.columns, (F.col("position") + 1).alias("line_no"))


def _require_value(column: str, series: Series) -> Column:
    name = LOGGER_COLUMN_NAMES.get(column, column)
    value = F.col(name)
    series_id = F.concat_ws("/", *series.keys)
    is_valid = (
        F.abs(value) < float("inf") if column in series.channels else value.isNotNull()
    )
    error_message = F.format_string(
        f"hourly CSV of series %s lacks a value of {name}", series_id
    )
    return F.when(is_valid, value).otherwise(F.raise_error(error_message))
