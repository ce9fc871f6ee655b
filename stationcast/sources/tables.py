"""Read and validate the fleet's input tables, stored as `<name>.parquet` in one data directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators.scaling import BOUNDS
from stationcast.settings import CHANNELS, SERIES, Series
from stationcast.sources.folders import join_path

_ID, _TIME = "bigint", "timestamp_ntz"
_SERIES_COLUMNS = {"station_id": _ID, "ts": _TIME} | dict.fromkeys(CHANNELS, "double")
_MODEL_COLUMNS = dict.fromkeys(BOUNDS, "double") | {
    "w1": "array<array<double>>",
    "b1": "array<double>",
}

# Required columns and types for each table. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "stations": {"station_id": _ID, "provider": "string"},
    "logger_files": {
        "station_id": _ID,
        "path": "string",
        "delivered_at": _TIME,
        "content": "string",
    },
    "readings": {"reading_id": _ID, "received_at": _TIME} | _SERIES_COLUMNS,
    "station_hours": _SERIES_COLUMNS,
    "serviced_hours": _SERIES_COLUMNS,
    "forecasts": {
        "station_id": _ID,
        "forecaster": "string",
        "ts": _TIME,
        "prediction": "double",
    },
    "shared_models": {"model_name": "string"} | _MODEL_COLUMNS,
    "station_models": {"model_id": _ID, "station_id": _ID, "saved_at": _TIME}
    | _MODEL_COLUMNS,
    "batch_losses": {
        "run_id": _ID,
        "epoch": "int",
        "batch_no": "int",
        "loss": "double",
    },
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, failing fast if a required column is missing or has the wrong type."""
    df = spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))
    return require_columns(df, REQUIRED_COLUMNS[table_name], table_name)


def require_columns(
    df: DataFrame, required_types: Mapping[str, str], table_name: str
) -> DataFrame:
    """Return `df` unchanged, or raise a `SchemaError` listing every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} must be {dtype} but is {actual_types.get(column, 'absent')}"
        for column, dtype in required_types.items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df


def declared_columns(table_name: str, series: Series = SERIES) -> dict[str, str]:
    """Return a table's required columns plus any extra series keys (string) and channels (double)."""
    series_types = dict.fromkeys(series.keys, "string") | dict.fromkeys(
        series.channels, "double"
    )
    return REQUIRED_COLUMNS[table_name] | {
        column: series_types[column]
        for column in series_types
        if column not in _SERIES_COLUMNS
    }


def declared_schema(table_name: str, series: Series = SERIES) -> str:
    """Return `declared_columns` as a DDL string for readers that must not infer a schema."""
    return ", ".join(
        f"{column} {dtype}"
        for column, dtype in declared_columns(table_name, series).items()
    )


def get_schema_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the DDL schema of the given columns of a batch or streaming DataFrame."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in df.select(*columns).dtypes
    )
