"""Helpers for reading tables as streams and replaying historical data through a streaming job."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from itertools import pairwise, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stationcast.functions.clock import year_start
from stationcast.settings import SERIES, STATION_KEYS, Series
from stationcast.sources.folders import join_path, run_concurrently, make_folder
from stationcast.sources.tables import declared_columns, declared_schema, read_table

NUM_REPLAY_BATCHES = 3

# Maximum total file size per micro-batch. Files are read oldest first, at least one per batch.
BATCH_BYTES = 1 << 30

# The file source ignores files older than this. Files delivered with their original modification
# time must still be processed.
_MAX_FILE_AGE = "36500d"

# The column that defines arrival order for each table.
_ARRIVAL_TIME_COLUMNS = {
    "readings": "received_at",
    "station_hours": "ts",
    "forecasts": "logged_at",
}


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    batch_bytes: int | None = BATCH_BYTES,
    series: Series = SERIES,
) -> DataFrame:
    """Stream Parquet files from `<landing_dir>/<table_name>` using the table's declared schema.

    Columns missing from a file are read as null. A null in any series key beyond the station keys
    fails the stream, because distinct series would otherwise be merged into one.
    """
    make_folder(spark, join_path(landing_dir, table_name))
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    df = reader.schema(declared_schema(table_name, series)).parquet(
        join_path(landing_dir, table_name)
    )
    for key in set(series.keys) - set(STATION_KEYS):
        df = df.withColumn(
            key, F.coalesce(key, F.raise_error(f"a row of {table_name} has no {key}"))
        )
    return df


def foreach_batch_writer(
    stream: DataFrame, output_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a checkpointed writer that calls `process_batch` with each micro-batch and its ID."""
    writer = stream.writeStream.option(
        "checkpointLocation", join_path(output_dir, "checkpoint")
    )
    return writer.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def arrival_cutoff_conditions(
    df: DataFrame,
    arrival_column: str,
    parts: int = NUM_REPLAY_BATCHES,
    longest: timedelta | None = None,
) -> list[Column]:
    """Return one predicate per batch cutoff, true for rows that arrived before it.

    Batches contain roughly equal numbers of distinct arrival times, so a bulk load cannot collapse
    cutoffs into one. Extra cutoffs are added where a batch could otherwise span more than `longest`.
    """
    epoch_seconds = (F.col(arrival_column) - year_start(1970)).cast("long")
    quantiles = [i / parts for i in range(1, parts)]
    arrival_times = df.select(epoch_seconds.alias("second")).distinct()
    cutoffs = (
        arrival_times.agg(
            F.percentile_approx(F.col("second") + 1, quantiles, 100)
        ).first()[0]
        or []
    )
    if longest:
        span_start = epoch_seconds - F.pmod(
            epoch_seconds, F.lit(int(longest.total_seconds()))
        )
        cutoffs += sorted(
            start for (start,) in df.select(span_start).distinct().collect()
        )[1:]
    # Comparing against a constant avoids per-row date arithmetic and allows predicate pushdown.
    cutoff_times = [
        year_start(1970) + F.lit(timedelta(seconds=cutoff))
        for cutoff in sorted(set(cutoffs))
    ]
    return [F.col(arrival_column) < cutoff_time for cutoff_time in cutoff_times]


def split_by_arrival(
    df: DataFrame,
    arrival_column: str,
    parts: int = NUM_REPLAY_BATCHES,
    longest: timedelta | None = None,
) -> list[DataFrame]:
    """Split all rows into batches in arrival order, using `arrival_cutoff_conditions`."""
    conditions = [
        F.lit(False),
        *arrival_cutoff_conditions(df, arrival_column, parts, longest),
        F.lit(True),
    ]
    return [
        df.filter(before_end & ~before_start)
        for before_start, before_end in pairwise(conditions)
    ]


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    landing_dir: str,
    job: Callable[..., DataStreamWriter],
    longest: timedelta | None = None,
    series: Series = SERIES,
) -> None:
    """Replay full tables through a streaming job in batches, restarting it between batches.

    Files within a batch are not in time order, so each batch is read as a single micro-batch.
    """
    writer = job(
        *[
            read_table_stream(spark, landing_dir, name, None, series)
            for name in table_names
        ]
    )

    def build_write_tasks(name: str) -> list[Callable[[], None]]:
        batches = split_by_arrival(
            read_table(spark, data_dir, name),
            _ARRIVAL_TIME_COLUMNS[name],
            longest=longest,
        )
        columns = declared_columns(name, series)
        batch_writers = [
            batch_df.select(*columns).write.mode("append") for batch_df in batches
        ]
        return [
            partial(batch_writer.parquet, join_path(landing_dir, name))
            for batch_writer in batch_writers
        ]

    for write_tasks in zip_longest(*map(build_write_tasks, table_names)):
        run_concurrently(spark, *filter(None, write_tasks))
        run_available_now(writer)
