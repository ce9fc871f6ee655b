"""List, read and write raw logger files stored as `<root>/<station_id>/data/<month>/<day>/<name>`.

The root may also be a single station's directory, with `data` directly under it. Directories are
listed into a manifest, which is an ordinary table, and tasks read the files it references. Mounted
directories are accessed directly; all others go through Spark's file systems and credentials.
"""

import posixpath
import uuid
from collections.abc import Iterator
from types import ModuleType

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.logger_parsing import data_files, parse_files
from stationcast.operators.logger_pieces import merge_chunk_statuses, parse_chunks
from stationcast.settings import LOGGER_FORMAT, SINGLE_STATION_ID, LoggerFormat
from stationcast.sources import mounted_files, spark_files
from stationcast.sources.folders import (
    make_folder,
    qualify_path,
    new_scratch_path,
    store,
)

# `location` is relative to the root, `path` to the station directory. `modified` is in nanoseconds.
MANIFEST = (
    "station_id bigint, path string, location string, size bigint, modified bigint"
)

# Lines per chunk of a large file (about 1 MB).
PIECE_LINES = 4096

Batches = Iterator[pa.RecordBatch]


def list_logger_files(
    spark: SparkSession, root: str, logger: LoggerFormat = LOGGER_FORMAT
) -> DataFrame:
    """Return a manifest of all data files under the root, including empty files.

    Files in a non-numeric station directory have a null `station_id` and keep that directory in
    their `path`. Names starting with a dot or an underscore are skipped.
    """
    uri = qualify_path(spark, root)
    files_df = _get_file_backend(uri).list_files(spark, uri)
    top_dir = F.substring_index("location", "/", 1)
    is_single_station = (top_dir == F.col("location")) | (
        top_dir == logger.pattern.split("/")[0]
    )
    station_id = F.when(is_single_station, SINGLE_STATION_ID).otherwise(
        top_dir.try_cast("bigint")
    )
    path = F.when(is_single_station, F.col("location")).otherwise(
        F.substr("location", F.length(top_dir) + 2)
    )
    manifest_df = data_files(
        files_df.select(station_id.alias("station_id"), path.alias("path"), "*"), logger
    )
    return manifest_df.withColumn("path", F.nvl2("station_id", "path", "location"))


def read_listed_files(manifest_df: DataFrame, root: str) -> DataFrame:
    """Read each file of a materialized manifest in full, as `station_id`, `path` and `content`."""
    uri = qualify_path(manifest_df.sparkSession, root)
    files_df = manifest_df.select("station_id", "path", "location", "size")
    return (
        _get_file_backend(uri)
        .read_files(files_df, uri)
        .select("station_id", "path", "content")
    )


def parse_listed_files(
    manifest_df: DataFrame, root: str, logger: LoggerFormat = LOGGER_FORMAT
) -> DataFrame:
    """Parse the files of a materialized manifest into the output format of `parse_files`.

    Files larger than `logger.split_bytes` are read and parsed in parallel chunks, yielding the same
    lines, line numbers and status. Such a file has multiple rows if valid and no `content` if corrupt.
    """
    spark = manifest_df.sparkSession
    is_large = F.zeroifnull("size") > logger.split_bytes
    parsed_small_df = parse_files(
        read_listed_files(manifest_df.filter(~is_large), root), logger
    )
    large_files_df = manifest_df.filter(is_large)
    if large_files_df.isEmpty():
        return parsed_small_df
    uri = qualify_path(spark, root)
    file_keys_df = large_files_df.select("station_id", "path", "location")
    chunks_df = spark_files.read_in_pieces(
        large_files_df, uri, PIECE_LINES, logger.header_lines
    )
    parsed_chunks_df = store(
        parse_chunks(file_keys_df, chunks_df, logger),
        new_scratch_path(spark, "parsed-pieces"),
    )
    return parsed_small_df.unionByName(
        merge_chunk_statuses(parsed_chunks_df).drop("location"),
        allowMissingColumns=True,
    )


def write_logger_files(files_df: DataFrame, root: str) -> None:
    """Restore archived files (`station_id`, `path`, `content`) to their station directories.

    Tasks write to a hidden temporary file and then rename it, so listings never see partial files
    and retries are idempotent. Spark's writers cannot control file names, so the root must be on
    a file system that PyArrow can open.
    """
    make_folder(files_df.sparkSession, root)
    uri = qualify_path(files_df.sparkSession, root)

    def write_partition(batches: Batches) -> Batches:
        file_system, base = _resolve_filesystem(uri)
        for station_id, path, content in _iter_rows(batches):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"{path!r} leaves the folder of station {station_id}")
            target_path = f"{base}/{station_id}/{path}"
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.encode())
            file_system.move(temp_path, target_path)
        return iter(())

    write_df = files_df.select("station_id", "path", "content").mapInArrow(
        write_partition, "path string"
    )
    write_df.write.format("noop").mode("append").save()


def _iter_rows(batches: Batches) -> Iterator[list]:
    """Convert one row at a time, since Python strings take up to 4x the memory of Arrow strings."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield [cell.as_py() for cell in row]


def _get_file_backend(uri: str) -> ModuleType:
    return mounted_files if uri.startswith(mounted_files.SCHEME) else spark_files


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
