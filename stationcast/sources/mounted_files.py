"""List and read files on the executors, from a directory mounted on every node.

A mounted directory needs none of the session's file system configuration. Paths bypass Spark's file
index, so listing and reading scale with the number of executors regardless of file count.
"""

import os
import posixpath
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice
from math import ceil, inf
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.partitioning import spread, task_count

SCHEME = "file:"

# Target input size per task, and the estimated cost of opening a file, both in bytes.
_TASK_BYTES, _OPENING_BYTES = 64 << 20, 16 << 10
_BATCH_ENTRIES, _BATCH_BYTES = 10_000, 8 << 20

# Schema of a listing entry. A null size marks a directory that has not been listed yet.
_ENTRY = pa.schema(
    {"location": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)

Batches = Iterator[pa.RecordBatch]


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List non-hidden files with their relative `location`, `size` and `modified` time in ns."""
    base = uri.removeprefix(SCHEME)
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS location", "bigint(NULL) AS size", "bigint(NULL) AS modified"
    )
    # Repartition at the station and month levels so that a very large station does not cause skew.
    stations_df = spread(_expand_folders(root_df, base, levels=1))
    return _expand_folders(
        spread(_expand_folders(stations_df, base, levels=2)), base, levels=inf
    )


def read_files(listed: DataFrame, uri: str) -> DataFrame:
    """Add `content` to a materialized listing, or null if a file is missing or access is denied."""
    base = uri.removeprefix(SCHEME)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for count, location in enumerate(batch["location"].to_pylist(), 1):
                contents.append(_try_read_bytes(f"{base}/{location}"))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or count == len(batch):
                    batch_slice = batch[count - len(contents) : count]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    total_bytes = listed.agg(F.sum(F.col("size") + _OPENING_BYTES)).first()[0] or 0
    num_partitions = max(
        task_count(listed.sparkSession), ceil(total_bytes / _TASK_BYTES)
    )
    return (
        listed.repartition(num_partitions)
        .mapInArrow(read_partition, f"{listed.schema.toDDL()}, content binary")
        .withColumn("content", F.col("content").cast("string"))
    )


def _expand_folders(entries_df: DataFrame, base: str, levels: float) -> DataFrame:
    """Replace each directory with its files up to `levels` deep and the directories at that depth."""

    def walk(entry: dict, depth: float) -> Iterator[dict]:
        if entry["size"] is not None or not depth:
            yield entry
            return
        for child in os.scandir(f"{base}/{entry['location']}"):
            if child.name.startswith((".", "_")):
                continue
            # An uploader may move an entry during the listing or leave a broken symlink.
            with suppress(FileNotFoundError):
                location, stat_result = (
                    posixpath.join(entry["location"], child.name),
                    child.stat(),
                )
                size = None if child.is_dir() else stat_result.st_size
                child_entry = {
                    "location": location,
                    "size": size,
                    "modified": stat_result.st_mtime_ns,
                }
                yield from walk(child_entry, depth - 1)

    def expand_partition(batches: Batches) -> Batches:
        input_entries = (entry for batch in batches for entry in batch.to_pylist())
        listing = (child for entry in input_entries for child in walk(entry, levels))
        while batch_entries := list(islice(listing, _BATCH_ENTRIES)):
            yield pa.RecordBatch.from_pylist(batch_entries, _ENTRY)

    return entries_df.mapInArrow(
        expand_partition, "location string, size bigint, modified bigint"
    )


def _try_read_bytes(path: str) -> bytes | None:
    try:
        return Path(path).read_bytes()
    except (FileNotFoundError, PermissionError):
        return None
