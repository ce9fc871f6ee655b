"""Utilities for directories and Parquet tables on the cluster's shared file system."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import filterfalse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# Spark writes this file last, once all tasks of a write have been committed.
SUCCESS_MARKER = "_SUCCESS"

# Entries Spark creates in a table directory: data files, partitions, markers and checksums.
_TABLE_ENTRY_PATTERN = re.compile(r"\.?(part-|\w+=|_SUCCESS|_temporary|spark-staging-)")

# Spark reads thousands of Parquet rows per batch regardless of size, but only within one row group.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 256}


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path with the scheme and authority of the file system Spark resolves it to."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed write."""
    return exists(spark, join_path(path, SUCCESS_MARKER))


def list_entry_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """List a directory's entry names non-recursively. A missing directory yields nothing."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return (entry.getPath().getName() for entry in entries)


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """List the numeric suffixes of a directory's `<prefix><number>` entries in descending order."""
    names = [
        name for name in list_entry_names(spark, folder) if name.startswith(prefix)
    ]
    return sorted((int(name.removeprefix(prefix)) for name in names), reverse=True)


def list_completed_numbers(
    spark: SparkSession, folder: str, prefix: str
) -> Iterator[int]:
    """List the numeric suffixes of fully written `<prefix><number>` tables in descending order."""
    numbers = list_entry_numbers(spark, folder, prefix)
    return (
        number
        for number in numbers
        if is_complete(spark, join_path(folder, f"{prefix}{number}"))
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path below `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationcast-"))
        root = sc.getCheckpointDir()
    return join_path(root, f"{prefix}-{uuid.uuid4().hex}")


def get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the whole table. Raise if the path has non-table entries."""
    unexpected_names = filterfalse(
        _TABLE_ENTRY_PATTERN.match, list_entry_names(rows.sparkSession, path)
    )
    if name := next(unexpected_names, None):
        raise FileExistsError(
            f"{path} holds {name}, which is no part of a table; not replacing it"
        )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    large_rows: bool = False,
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back.

    Set `large_rows` when rows hold thousands of values; small row groups then limit reader memory.
    """
    writer = get_overwrite_writer(rows, path).options(
        **_SMALL_ROW_GROUP_OPTIONS if large_rows else {}
    )
    writer.partitionBy(*partition_by).parquet(path)
    return _read_with_same_schema(rows, path)


def materialize_once(rows: DataFrame, path: str) -> DataFrame:
    """Write a table like `store`, but reuse a complete one. A partial write is overwritten."""
    return (
        _read_with_same_schema(rows, path)
        if is_complete(rows.sparkSession, path)
        else store(rows, path)
    )


def store_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned by the year and month of `ts`.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    year_month_df = rows.withColumns({"year": F.year("ts"), "month": F.month("ts")})
    stored_df = store(
        year_month_df.hint("rebalance", "year", "month"), path, ["year", "month"]
    )
    return stored_df.drop("year", "month")


def store_all(
    tables: Mapping[str, DataFrame], folder: str, large_rows: bool = False
) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to a subdirectory named after it."""
    spark = next(iter(tables.values())).sparkSession
    write_table = partial(store, large_rows=large_rows)
    write_actions = [
        partial(write_table, df, join_path(folder, name)) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_actions)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _read_with_same_schema(rows: DataFrame, path: str) -> DataFrame:
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(
        *["`" + name.replace("`", "``") + "`" for name in rows.columns]
    )


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
