"""List and read files through Spark's file sources, using the session's credentials.

A scan keeps all its paths in one file index, which cannot hold an entire fleet's files. Paths are
therefore processed in bounded batches, each materialized under `spark.checkpoint.dir` before the
next starts. Data already read then also survives executor loss and source files being moved.
"""

from collections.abc import Callable, Iterable
from itertools import count, islice

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.sources.folders import (
    join_path,
    list_entry_names,
    exists,
    make_folder,
    new_scratch_path,
)

# A station has a few thousand files, so both batch limits keep the index well under a million.
FOLDERS_PER_WAVE, FILES_PER_WAVE = 128, 100_000

_SCAN_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreMissingFiles": True,
    # Treat paths as literals rather than glob patterns, even if they contain brackets.
    "__globPaths__": False,
    # Hadoop's checksummed local file system cannot open file names containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_SCHEME_AND_AUTHORITY = "^[^/]*(//[^/]*)?"


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List non-hidden files with their relative `location`, `size` and `modified` time in ns."""

    def list_batch(paths: list[str]) -> DataFrame | None:
        if (scan_df := _scan(spark, "binaryFile", paths)) is None:
            return None
        # The scan returns no rows for empty files, but its file index includes them.
        file_paths = pa.table(
            {"file_path": pa.array(scan_df.inputFiles(), pa.string())}
        )
        indexed_df = spark.createDataFrame(file_paths).select(
            _relative_path("file_path", uri)
        )
        nonempty_df = scan_df.select(
            _relative_path("_metadata.file_path", uri),
            F.col("length").alias("size"),
            (1000 * F.unix_micros("modificationTime")).alias("modified"),
        )
        return indexed_df.join(nonempty_df, "location", "left").fillna(0)

    if not exists(spark, uri):
        raise FileNotFoundError(uri)
    entries = (join_path(uri, name) for name in list_entry_names(spark, uri))
    files_df = _read_in_batches(
        spark, entries, FOLDERS_PER_WAVE, list_batch, "size bigint, modified bigint"
    )
    return files_df.filter(~F.col("location").rlike("(^|/)[._]"))


def read_files(listed: DataFrame, uri: str) -> DataFrame:
    """Add `content` to a materialized listing, or null if a file is missing."""
    spark = listed.sparkSession

    def read_contents(paths: list[str]) -> DataFrame | None:
        scan_df = _scan(spark, "binaryFile", paths)
        return scan_df and scan_df.select(
            _relative_path("_metadata.file_path", uri), "content"
        )

    contents_df = _read_in_batches(
        spark,
        _iter_nonempty_paths(listed, uri),
        FILES_PER_WAVE,
        read_contents,
        "content binary",
    )
    content = F.coalesce(
        F.col("content").cast("string"), F.when(F.col("size") == 0, "")
    )
    return listed.join(contents_df, "location", "left").withColumn("content", content)


def read_in_pieces(
    listed: DataFrame, uri: str, piece_lines: int, head_lines: int
) -> DataFrame:
    """Read large text files in chunks of at most `piece_lines` lines, one task per input split.

    Each row has the file's `location`, a chunk ID that sorts in file order (`piece`), the line count
    (`length`), the lines (`texts`), and a copy of the first `head_lines` lines (`head`).
    """
    spark = listed.sparkSession

    def read_chunks(paths: list[str]) -> DataFrame | None:
        if (scan_df := _scan(spark, "text", paths)) is None:
            return None
        # IDs follow line order within a split and are deterministic across task retries.
        lines_df = scan_df.select(
            "_metadata.*", "value", F.monotonically_increasing_id().alias("order")
        )
        chunk_id = F.expr(
            f"struct(file_block_start AS start, order DIV {piece_lines} AS run)"
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct("order", "value")))["value"]
        chunks_df = lines_df.groupBy("file_path", chunk_id.alias("piece")).agg(
            sorted_lines.alias("texts")
        )
        return chunks_df.select(
            _relative_path("file_path", uri),
            "piece",
            F.size("texts").alias("length"),
            "texts",
            F.slice("texts", 1, head_lines).alias("head"),
        )

    columns = """piece struct<start: bigint, run: bigint>, length int, texts array<string>,
        head array<string>"""
    return _read_in_batches(
        spark, _iter_nonempty_paths(listed, uri), FILES_PER_WAVE, read_chunks, columns
    )


def _read_in_batches(
    spark: SparkSession,
    paths: Iterable[str],
    wave_size: int,
    read: Callable[[list[str]], DataFrame | None],
    columns: str,
) -> DataFrame:
    """Materialize `read` for each batch of paths and return the combined `location` and `columns`."""
    scratch_dir = new_scratch_path(spark, "files")
    paths = iter(paths)
    make_folder(spark, scratch_dir)
    for batch_index in count():
        if not (batch_paths := list(islice(paths, wave_size))):
            break
        if batch_df := read(batch_paths):
            batch_df.write.parquet(join_path(scratch_dir, f"wave-{batch_index}"))
    reader = spark.read.schema(f"location string, {columns}")
    return reader.parquet(scratch_dir, recursiveFileLookup=True)


def _iter_nonempty_paths(listed: DataFrame, uri: str) -> Iterable[str]:
    """Iterate over the paths of non-empty files, fetching one partition at a time."""
    locations = listed.filter("NOT size <=> 0").select("location").toLocalIterator()
    return (join_path(uri, location) for (location,) in locations)


def _scan(spark: SparkSession, kind: str, paths: list[str]) -> DataFrame | None:
    """Load the paths that still exist, or return None if none do."""
    reader = spark.read.format(kind).options(**_SCAN_OPTIONS, lineSep="\n")
    try:
        return reader.load(paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    existing_paths = [path for path in paths if exists(spark, path)]
    return reader.load(existing_paths) if existing_paths else None


def _relative_path(url_column: str, root: str) -> Column:
    """Decode a percent-encoded URL and return its path relative to `root`."""
    path = F.regexp_replace(url_column, _SCHEME_AND_AUTHORITY, "")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    prefix = F.regexp_replace(F.lit(join_path(root, "")), _SCHEME_AND_AUTHORITY, "")
    return F.substr(decoded, F.length(prefix) + 1).alias("location")
